"""Token counting with byte-pair encoding (BPE) merges vectorised across pre-tokens.

The pre-tokens of a batch are concatenated into one symbol array. In each iteration, every pre-token
merges all occurrences of its lowest-ranked pair, and those with no mergeable pair are removed. The
number of symbols remaining is the token count. The ``tokenizers`` library is only used for
normalisation and pre-tokenisation.
"""

import json
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cellkpi.llm.chunk_memory import ChunkCache, merge_by_mask
from cellkpi.llm.documents import map_texts
from cellkpi.llm.text_arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_counts,
    row_sums,
)
from cellkpi.llm.tokenizing import ChunkedTokenizer, make_worker_loader

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, UTF-8 ``n_bytes`` and ``n_tokens`` for each document.

    ``tokenizer_file`` is a BPE ``tokenizers`` file. No special tokens are added and there is no
    truncation or padding; a special token that appears in the text counts as one token. Returns one
    row per input row, including duplicates and null ids, without a shuffle. A null or empty text
    has 0 bytes and 0 tokens.
    """
    get_counter = make_worker_loader(docs.sparkSession, tokenizer_file, TokenCounter)
    return map_texts(
        docs,
        lambda texts: (pc.binary_length(texts), get_counter().count(texts)),
        "n_bytes long, n_tokens long",
        keep,
    )


class MergeTable:
    """The merge rules of a BPE model, stored as arrays for vectorised lookup."""

    def __init__(self, model: dict):
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ValueError(
                f"Only BPE without {', '.join(_UNSUPPORTED_OPTIONS)} is supported."
            )
        self._vocabulary = vocabulary = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left, right, self._merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._no_pair = len(merges)
        ranks = np.arange(len(merges), dtype=np.int32)
        creation_rank = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(creation_rank, self._merged, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError(
                "Every merge must rank after those that make its two symbols."
            )
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(self._no_pair))

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the number of symbols in each pre-token after applying all merges."""
        symbols, counts = self._spell(pre_tokens)
        active_rows = np.flatnonzero(counts)
        lengths = counts[active_rows]
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(lengths) - 1] = True
        ranks = self._rank_at(np.arange(len(symbols)), symbols, is_last)
        while len(active_rows):
            offsets = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < self._no_pair
            counts[active_rows] = lengths
            keep_mask = np.repeat(can_merge, lengths)
            positions = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == min_ranks.repeat(lengths)))
            )
            symbols[positions], is_last[positions] = (
                self._merged[ranks[positions]],
                is_last[positions + 1],
            )
            ranks[positions] = -1
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_last = is_last[keep_mask]
            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged, np.maximum(merged - 1, 0)])
            ranks[changed] = self._rank_at(changed, symbols, is_last)
            lengths = (lengths - np.diff(np.searchsorted(positions, offsets)))[
                can_merge
            ]
            active_rows = active_rows[can_merge]
        return counts

    def _spell(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return character-level symbol ids and counts per pre-token. Drops unknown characters."""
        offsets = lengths_to_offsets(
            np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        )
        codepoints = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        is_word_end = (
            np.diff(offsets_to_row_indices(offsets), append=len(pre_tokens)) > 0
        )
        unique_codes, inverse = np.unique(
            2 * codepoints + is_word_end, return_inverse=True
        )
        tokens = [
            chr(code // 2) + self._word_end * (code % 2)
            for code in unique_codes.tolist()
        ]
        symbols = np.array(
            [self._vocabulary.get(token, -1) for token in tokens], np.int32
        )[inverse]
        return symbols[symbols >= 0], row_counts(symbols >= 0, offsets)

    def _rank_at(
        self, positions: np.ndarray, symbols: np.ndarray, is_last: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        keys = _pair_keys(symbols[positions], symbols.take(positions + 1, mode="clip"))
        key_indices = np.searchsorted(self._keys, keys)
        is_pair = (self._keys[key_indices] == keys) & ~is_last[positions]
        return np.where(is_pair, self._ranks[key_indices], np.int32(self._no_pair))


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run, since ``a a a`` merges left to right into ``aa a``."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) % 2 == 0]


class TokenCounter(ChunkedTokenizer):
    """Computes token counts that match ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        if any(
            t.normalized or t.single_word or t.lstrip or t.rstrip for t in self.added
        ):
            raise ValueError(
                "Only added tokens that are matched literally are supported."
            )
        longest_first = sorted(
            (token.content for token in self.added), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._merges = MergeTable(json.loads(tokenizer_json)["model"])
        self._memory = ChunkCache(width=1)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks = self.chunks(texts)
        count_lists = self._memory.recall(chunks.vocabulary, self._count_chunks)
        counts = row_sums(count_lists.values.to_numpy(), count_lists.offsets.to_numpy())
        return row_sums(counts[chunks.codes], chunks.offsets)

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        is_plain, pre_tokens = self.plain_words(chunks)
        n_words = len(pre_tokens)
        offsets = list(range(n_words + 1))
        special_counts = [0] * n_words
        for chunk in chunks.filter(~is_plain).to_pylist():
            segments = self._special.split(chunk)
            for segment in filter(None, segments):
                pre_tokens += self.pre_tokens(segment)
            offsets.append(len(pre_tokens))
            special_counts.append(len(segments) - 1)
        counts = (
            row_sums(self._merges.count(pre_tokens), np.array(offsets)) + special_counts
        )
        counts = pa.ListArray.from_arrays(
            np.arange(len(offsets)), counts.astype(np.int32)
        )
        return merge_by_mask(is_plain, counts[:n_words], counts[n_words:])

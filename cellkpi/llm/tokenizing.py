"""Encoding texts as token ids with a ``tokenizers`` file, tokenising each distinct word once.

Words repeat across a corpus, and a tokenizer never merges across a pre-token boundary. Texts are
therefore split into chunks at those boundaries, and only chunks missing from the worker's cache are
tokenised. Most of those are plain words, which are passed directly to the tokenizer's model.
"""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from cellkpi.llm.chunk_memory import ChunkCache, merge_by_mask
from cellkpi.llm.text_arrays import (
    CharClass,
    Pieces,
    Utf8,
    char_class,
    lengths_to_offsets,
)

# A chunk is cached only if it has at most this many token ids.
MAX_CACHED_IDS = 10

WORDS_PER_CALL = 256

# Plain words consist of the cased letters below this code point: Latin, Greek and Cyrillic.
_ALPHABET_CODEPOINT_LIMIT = 0x530

# Punctuation that ends a pre-token after a letter, and a probe text that covers every split rule.
_SPLIT_PUNCTUATION = b"!#$%&*,.:;?"
_PROBE_TEXT = "It's 12 o'clock,  they said.\n\nOf the U.S.\nMcDonald (x.com): naïve \n 3.5,ok!\n Да; a "

Built = TypeVar("Built")


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_worker_loader(
    spark: SparkSession, path: str, factory: Callable[[str], Built]
) -> Callable[[], Built]:
    """Return a loader that calls ``factory`` on the file's contents once per Python worker.

    The file is read on the driver and broadcast, so executors do not need a local copy.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"text": Path(path).read_text(encoding="utf-8")}
    )

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["text"])
        return state["built"]

    return get_or_create


class ChunkedTokenizer:
    """Wraps a tokenizer, disabling truncation and padding and detecting which fast paths are safe.

    A probe text checks whether chunks can be encoded independently; if not, each text stays one
    chunk. It also checks whether plain words can be pre-tokenised with a per-character mapping; if
    not, no word is treated as plain.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = list(self.tokenizer.get_added_tokens_decoder().values())
        probe = " ".join(
            [_PROBE_TEXT, *(token.content for token in self.added), _PROBE_TEXT]
        )
        chunks = _split_chunks(pa.array([probe]))
        chunked_ids = encode_texts(self.tokenizer, chunks.vocabulary.to_pylist()).take(
            chunks.codes
        )
        self._can_cut = (
            chunked_ids.values == encode_texts(self.tokenizer, [probe]).values
        )
        self._spellings = self._letter_spellings()
        is_plain, actual = self.plain_words(chunks.vocabulary)
        expected = map(self.pre_tokens, chunks.vocabulary.filter(is_plain).to_pylist())
        if not self._can_cut or [[word] for word in actual] != list(expected):
            self._spellings = {}

    def chunks(self, texts: pa.Array) -> Pieces:
        """Split each text into chunks, or keep it as one chunk if splitting is unsafe."""
        return (
            _split_chunks(texts)
            if self._can_cut
            else Pieces.of(texts, np.arange(len(texts) + 1))
        )

    def pre_tokens(self, text: str) -> list[str]:
        """Normalise and pre-tokenise a text that contains no special tokens."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def plain_words(self, chunks: pa.Array) -> tuple[np.ndarray, list[str]]:
        """Return a mask of the chunks that are plain words, and the pre-token of each.

        A plain word is a run of supported letters with at most one leading space.
        """
        letters = "".join(map(chr, self._spellings)).strip()
        if not letters:
            return np.zeros(len(chunks), bool), []
        is_plain = pc.match_substring_regex(chunks, f"^ ?[{letters}]+$")
        lines = "\n".join([*chunks.filter(is_plain).to_numpy(zero_copy_only=False), ""])
        return np.array(is_plain), lines.translate(self._spellings).split("\n")[:-1]

    def _letter_spellings(self) -> dict[int, str]:
        """Build a translation table from a leading space and each letter to its pre-token form."""
        char_map = {ord(" "): "".join(self.pre_tokens(" a"))[:-1]}
        for codepoint in range(_ALPHABET_CODEPOINT_LIMIT):
            if char_class(chr(codepoint)) <= CharClass.UPPER:
                if len(pre_tokens := self.pre_tokens(f"a{chr(codepoint)}a")) == 1:
                    char_map[codepoint] = pre_tokens[0][1:-1]
        return (
            {}
            if any(token.content.strip().isalpha() for token in self.added)
            else char_map
        )


class Encoder(ChunkedTokenizer):
    """Produces token ids identical to ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._memory = ChunkCache(MAX_CACHED_IDS)
        self._model = Tokenizer(self.tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        vocabulary = self._model.get_vocab()
        self._token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._word_end = len(
            getattr(self._model.model, "end_of_word_suffix", None) or ""
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and the text offsets."""
        chunks = self.chunks(texts)
        ids = self._memory.recall(chunks.vocabulary, self._encode_chunks).take(
            chunks.codes
        )
        offsets = ids.offsets.to_numpy()[chunks.offsets]
        return np.insert(
            ids.values.to_numpy(), offsets[1:], end_id
        ), lengths_to_offsets(np.diff(offsets) + 1)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks, batching plain words and recovering word boundaries from token lengths."""
        is_plain, words = self.plain_words(chunks)
        batch_starts = range(0, len(words), WORDS_PER_CALL)
        batches = [
            " ".join(words[start : start + WORDS_PER_CALL]) for start in batch_starts
        ]
        ids = encode_texts(self._model, batches).values
        token_ends = lengths_to_offsets(self._token_lengths[ids])
        word_ends = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64) + self._word_end
        )
        offsets = np.searchsorted(token_ends, word_ends)
        if token_ends[-1] != word_ends[-1] or not np.array_equal(
            token_ends[offsets], word_ends
        ):
            return encode_texts(self.tokenizer, chunks.to_pylist())
        non_plain_ids = encode_texts(
            self.tokenizer, chunks.filter(~is_plain).to_pylist()
        )
        return merge_by_mask(
            is_plain, pa.ListArray.from_arrays(offsets, ids), non_plain_ids
        )


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    """Encode each text directly with ``tokenizer``, without adding special tokens."""
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def _split_chunks(texts: pa.Array) -> Pieces:
    """Split texts into chunks at pre-token boundaries.

    A chunk starts at a space or newline after a visible character, at split punctuation after an
    ASCII letter, and at an ASCII letter directly after such a newline.
    """
    utf8 = Utf8.of(texts)
    char_classes = utf8.classes()
    is_ascii_letter = (char_classes <= CharClass.UPPER.value) & (utf8.data < 0x80)
    follows_visible = utf8.previous(char_classes <= CharClass.SYMBOL.value)
    is_line_end = follows_visible & (utf8.data == ord("\n"))
    is_word_end = (follows_visible & (utf8.data == ord(" "))) | (
        utf8.previous(is_ascii_letter) & utf8.is_any_of(_SPLIT_PUNCTUATION)
    )
    return utf8.cut(
        is_word_end | is_line_end | (utf8.previous(is_line_end) & is_ascii_letter)
    )

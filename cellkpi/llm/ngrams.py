"""Hashed binary features for token n-grams and word shape n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cellkpi.llm.text_arrays import Pieces, offsets_to_row_indices, split_tokens

# The Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SHAPE_TESTS = (pc.utf8_is_alnum, pc.utf8_is_title, pc.utf8_is_upper, pc.utf8_is_digit)


@dataclass(frozen=True)
class NGrams:
    """Feature hashing settings: maximum token and shape n-gram lengths, and hash width in bits.

    A word's shape encodes its capitalisation and digits; each punctuation mark is its own shape.
    Shapes also flag a token that repeats the previous one, so they capture layout independently of
    vocabulary.
    """

    tokens: int = 2
    shapes: int = 4
    bits: int = 20

    def indicators(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature indices, concatenated, and their row indices."""
        cased = split_tokens(texts)
        lowered = cased.lowered()
        row_indices = offsets_to_row_indices(cased.offsets)
        hashes = np.fromiter(map(xxh3_64_intdigest, lowered.spellings()), np.uint64)[
            lowered.codes
        ]
        keys = []
        for unigrams, max_n in (
            (hashes, self.tokens),
            (_word_shapes(cased, hashes), self.shapes),
        ):
            ngrams = np.zeros(len(unigrams) + 1, np.uint64)
            for offset in range(max_n):
                ngrams = (
                    ngrams[:-1] ^ ngrams[:-1] >> np.uint64(29) ^ unigrams[offset:]
                ) * _HASH_MULTIPLIER
                features = (ngrams >> np.uint64(64 - self.bits)).view(np.int64)
                same_row = row_indices[offset:] == row_indices[: len(ngrams)]
                keys.append(
                    _unique_keys(
                        (row_indices[offset:] << self.bits | features)[same_row]
                    )
                )
        keys = _unique_keys(np.concatenate(keys))
        return (keys & (1 << self.bits) - 1).astype(np.int32), keys >> self.bits


def _word_shapes(cased: Pieces, hashes: np.ndarray) -> np.ndarray:
    flags = [
        test(cased.vocabulary).to_numpy(zero_copy_only=False) for test in _SHAPE_TESTS
    ]
    word_shapes = np.packbits(flags, axis=0)[0][cased.codes]
    shapes = np.where(word_shapes > 0, word_shapes, ~hashes)
    shapes[1:] += hashes[1:] == hashes[:-1]
    return shapes


def _unique_keys(keys: np.ndarray) -> np.ndarray:
    keys.sort()
    return keys[np.diff(keys, prepend=-1) > 0]

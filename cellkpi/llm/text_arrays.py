"""Vectorized splitting of text batches into characters, words and tokens."""

import unicodedata
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# ASCII punctuation used in prose. Other ASCII marks, such as # and %, are classified as symbols.
PROSE_PUNCTUATION = "!\"'(),-.:;?"


class CharClass(IntEnum):
    """Ordered character classes: word characters up to ``DIGIT``, visible ones up to ``SYMBOL``."""

    LOWER = 0
    UPPER = 1
    CASELESS = 2
    DIGIT = 3
    PUNCTUATION = 4
    SYMBOL = 5
    SPACE = 6
    NEWLINE = 7
    CONTROL = 8


_CLASS_OF_CATEGORY = {
    "Ll": CharClass.LOWER,
    "Lu": CharClass.UPPER,
    "Lt": CharClass.UPPER,
    "L": CharClass.CASELESS,
    "M": CharClass.CASELESS,
    "N": CharClass.DIGIT,
    "P": CharClass.PUNCTUATION,
    "S": CharClass.SYMBOL,
    "C": CharClass.CONTROL,
}


def char_class(char: str) -> CharClass:
    """Classify a single character."""
    if char.isspace():
        return CharClass.NEWLINE if char == "\n" else CharClass.SPACE
    category = unicodedata.category(char)
    if category[0] == "P" and char.isascii() and char not in PROSE_PUNCTUATION:
        return CharClass.SYMBOL
    return _CLASS_OF_CATEGORY.get(category, _CLASS_OF_CATEGORY[category[0]])


_ASCII_CLASSES = bytes(char_class(chr(code % 128)) for code in range(256))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def row_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row of a ragged array."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded tokens: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> "Pieces":
        """Dictionary-encode the tokens so that expensive operations run once per distinct token."""
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def spellings(self) -> list[bytes]:
        """Return the vocabulary as UTF-8 byte strings."""
        return (
            self.vocabulary.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def respelt(self, replacements: pa.Array) -> "Pieces":
        """Return a copy with each vocabulary entry replaced, merging any resulting duplicates."""
        merged = Pieces.of(replacements, self.offsets)
        return Pieces(merged.vocabulary, merged.codes[self.codes], self.offsets)

    def lowered(self) -> "Pieces":
        """Return a copy with all tokens lowercased."""
        return self.respelt(pc.utf8_lower(self.vocabulary))

    def places_in(self, entries: list[str]) -> np.ndarray:
        """Return each token's index in ``entries``, or -1 if it is not found."""
        indices = pc.index_in(self.vocabulary, pa.array(entries, self.vocabulary.type))
        return indices.fill_null(-1).to_numpy()[self.codes]


@dataclass(frozen=True)
class Utf8:
    """Texts in a contiguous UTF-8 buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Utf8":
        """Create a view of an Arrow string array, which must not contain nulls."""
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def char_starts(self) -> np.ndarray:
        """Return a mask of the bytes that start a character."""
        return self.data & 0xC0 != 0x80

    def blanks(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def is_any_of(self, ascii_chars: bytes) -> np.ndarray:
        """Return a mask of the bytes that appear in ``ascii_chars``."""
        return reduce(np.logical_or, (self.data == char for char in ascii_chars))

    def classes(self) -> np.ndarray:
        """Return the ``CharClass`` of the character that each byte belongs to."""
        classes = np.frombuffer(
            bytearray(self.data).translate(_ASCII_CLASSES), np.uint8
        )
        non_ascii = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        unique_code_points, inverse = np.unique(code_points, return_inverse=True)
        class_lookup = np.array(
            [char_class(chr(code_point)) for code_point in unique_code_points], np.uint8
        )
        classes[non_ascii] = np.repeat(
            class_lookup[inverse], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        return classes

    def previous(self, mask: np.ndarray) -> np.ndarray:
        """Return the previous byte's mask value for each byte, or false at the start of a text."""
        shifted = np.concatenate([[False], mask])
        shifted[self.offsets] = False
        return shifted[:-1]

    def following(self, mask: np.ndarray) -> np.ndarray:
        """Return the next byte's mask value for each byte, or false at the end of a text."""
        shifted = np.concatenate([mask, [False]])
        shifted[self.offsets] = False
        return shifted[1:]

    def cut(self, start_mask: np.ndarray, skipping: np.ndarray | None = None) -> Pieces:
        """Split before each byte in ``start_mask``, dropping tokens that start in ``skipping``."""
        is_boundary = np.append(start_mask, True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        tokens = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        if skipping is not None:
            keep_mask = ~skipping[starts]
            tokens = tokens.filter(keep_mask)
            starts = starts[keep_mask]
        return Pieces.of(tokens, np.searchsorted(starts, self.offsets))


def split_words(texts: Utf8) -> Pieces:
    """Split texts into words on ASCII whitespace."""
    is_whitespace = texts.blanks()
    return texts.cut(
        is_whitespace != texts.previous(is_whitespace), skipping=is_whitespace
    )


def split_tokens(texts: pa.Array) -> Pieces:
    """Tokenize texts into alphanumeric words, single punctuation marks or symbols, and newlines.

    Apostrophes inside a word are kept as part of it.
    """
    utf8 = Utf8.of(pc.replace_substring(texts, "\N{RIGHT SINGLE QUOTATION MARK}", "'"))
    classes = utf8.classes()
    in_word = classes <= CharClass.DIGIT.value
    in_word |= (
        (utf8.data == ord("'")) & utf8.previous(in_word) & utf8.following(in_word)
    )
    start_mask = utf8.char_starts() & ~(in_word & utf8.previous(in_word))
    return utf8.cut(start_mask, skipping=classes == CharClass.SPACE.value)

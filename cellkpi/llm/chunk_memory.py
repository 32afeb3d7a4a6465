"""A fixed-size cache mapping short strings to integer lists, with vectorized lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cellkpi.llm.text_arrays import Utf8, lengths_to_offsets

SLOT_BITS = 20
KEY_BYTES = 24

# Odd multipliers for hashing a key's three 64-bit words: the first three XXH64 primes.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


class ChunkCache:
    """Direct-mapped cache. Each slot holds the last chunk stored in it and up to ``width`` values.

    Keys are compared in full. Storing keys bit-inverted and values plus 1 reserves 0 for padding.
    """

    def __init__(self, width: int):
        self._keys = np.zeros((1 << SLOT_BITS, len(_HASH_MULTIPLIERS)), np.uint64)
        self._values = np.zeros((1 << SLOT_BITS, width), np.int32)

    def recall(
        self, chunks: pa.Array, compute_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the int32 list for each chunk, passing only cache misses to ``compute_fn``."""
        utf8 = Utf8.of(chunks)
        width = self._values.shape[1]
        keys = _pad_rows(~utf8.data, utf8.offsets, KEY_BYTES).view(np.uint64)
        slots = (keys @ _HASH_MULTIPLIERS >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        fits_key = np.diff(utf8.offsets) <= KEY_BYTES
        is_hit = fits_key & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        rows = self._values.take(slots[is_hit], axis=0)
        cached = pa.ListArray.from_arrays(
            lengths_to_offsets((rows > 0).sum(axis=1)), rows[rows > 0] - 1
        )

        (miss_indices,) = np.nonzero(~is_hit)
        computed = compute_fn(chunks.take(miss_indices))
        values = computed.values.to_numpy()
        offsets = computed.offsets.to_numpy()
        (cacheable,) = np.nonzero(fits_key[miss_indices] & (np.diff(offsets) <= width))
        write_slots, first_indices = np.unique(
            slots[miss_indices[cacheable]], return_index=True
        )
        self._keys[write_slots] = keys[miss_indices[cacheable[first_indices]]]
        self._values[write_slots] = _pad_rows(values + 1, offsets, width)[
            cacheable[first_indices]
        ]
        return merge_by_mask(is_hit, cached, computed)


def merge_by_mask(mask: np.ndarray, if_true: pa.Array, if_false: pa.Array) -> pa.Array:
    """Merge two arrays that were split by ``mask``, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(if_true) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([if_true, if_false]).take(indices)


def _pad_rows(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad each row of a ragged array to ``width``."""
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    return rows * (np.arange(width) < np.diff(offsets)[:, None])

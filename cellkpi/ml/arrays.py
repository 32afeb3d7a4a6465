"""Moving Arrow list columns into and out of NumPy inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lists_to_numpy(lists: pa.Array | pa.ChunkedArray, *shape: int) -> np.ndarray:
    """Nested lists of one ``shape`` as an array with a leading row axis. Null becomes NaN."""
    values = pc.list_flatten(lists, recursive=True)
    return values.to_numpy(zero_copy_only=False).reshape(len(lists), *shape)


def to_list_array(values: np.ndarray, owners: np.ndarray, rows: int) -> pa.ListArray:
    """One list per row, from values that are sorted by ``owners``, their row numbers."""
    offsets = np.searchsorted(owners, np.arange(rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

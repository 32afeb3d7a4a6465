"""Feature binning by split threshold, so that one lookup evaluates many tree splits."""

from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np

ROWS_PER_BLOCK = 128


class Bins:
    """Per-feature bins: one below all thresholds, one starting at each, and one for nulls."""

    def __init__(self, splits: Iterable[tuple[int, float]], width: int) -> None:
        splits = set(splits)
        self.edges = [
            np.sort([threshold for feature, threshold in splits if feature == i])
            for i in range(width)
        ]
        # A representative value per bin. Every split routes it the same way as the rest of its bin.
        self.examples = [np.array([-np.inf, *edges, np.nan]) for edges in self.edges]

    def places(self, feature: int, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value of a feature."""
        return np.searchsorted(self.edges[feature], values, "right") + np.isnan(values)

    def look_up(
        self, tables: Sequence[np.ndarray], columns: np.ndarray, combine: np.ufunc
    ) -> np.ndarray:
        """Look up the entries for each row's bins and reduce them across features with ``combine``.

        ``tables`` holds one (bins, entries) array per feature. The result has shape (entries, rows).
        """
        bins = [self.places(feature, values) for feature, values in enumerate(columns)]
        result = np.empty((tables[0].shape[1], columns.shape[1]), tables[0].dtype)
        for start in range(0, columns.shape[1], ROWS_PER_BLOCK):
            block = slice(start, start + ROWS_PER_BLOCK)
            entries = (
                table.take(indices[block], axis=0)
                for table, indices in zip(tables, bins)
            )
            result[:, block] = reduce(combine, entries).T
        return result

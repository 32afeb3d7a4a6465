"""A k-d tree (Bentley, 1975) that partitions space across tasks and a task's points into blocks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BLOCK_POINTS = 96

# Search radii are scaled by this factor so that rounding never excludes a point on the boundary.
_DISTANCE_TOLERANCE_FACTOR = 1 + 1e-9


class Tree(NamedTuple):
    """A k-d tree stored as arrays indexed by node, with the root at index 0.

    Points below a node's split ``value`` on its ``axis`` go to child ``lower`` and the rest to
    ``lower + 1``. For a leaf, ``lower`` is 0.
    """

    axis: np.ndarray
    value: np.ndarray
    lower: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int, min_leaf_size: int) -> "Tree":
        """Build a tree by median splits down to about ``leaf_size``, never below ``min_leaf_size``."""
        leaf = (0, 0.0, 0)
        nodes, stack = [leaf], [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) > leaf_size and (
                split := _find_median_split(node_points, min_leaf_size)
            ):
                axis, value, lower = nodes[node] = (*split, len(nodes))
                nodes += [leaf, leaf]
                is_below = node_points[:, axis] < value
                stack += [
                    (lower, node_points[is_below]),
                    (lower + 1, node_points[~is_below]),
                ]
        return cls(*map(np.array, zip(*nodes)))

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.zeros(len(points), np.int32)
        while len(rows := np.flatnonzero(self.lower[nodes])):
            parents = nodes[rows]
            nodes[rows] = self.lower[parents] + (
                points[rows, self.axis[parents]] >= self.value[parents]
            )
        return nodes

    def members(self, points: np.ndarray) -> dict[int, np.ndarray]:
        """Map each non-empty leaf to the indices of its points."""
        leaves = self.leaves(points)
        order = np.argsort(leaves)
        unique_leaves, offsets = np.unique(leaves[order], return_index=True)
        return dict(zip(unique_leaves.tolist(), np.split(order, offsets[1:])))

    def touched(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf in range with the indices of the queries whose search radius overlaps it.

        ``sq_dists`` holds the per-axis squared distance from a query to a node's bounding box.
        """
        sq_radii = (radii * _DISTANCE_TOLERANCE_FACTOR) ** 2
        stack = [(0, np.arange(len(queries)), np.zeros_like(queries))]
        while stack:
            node, query_idx, sq_dists = stack.pop()
            axis = self.axis[node]
            lower = int(self.lower[node])
            if not lower:
                yield node, query_idx
                continue
            offset = queries[query_idx, axis] - self.value[node]
            far_sq_dists = sq_dists.copy()
            far_sq_dists[:, axis] = offset**2
            crosses_split = far_sq_dists.sum(axis=1) <= sq_radii[query_idx]
            for child, is_near in ((lower, offset < 0), (lower + 1, offset >= 0)):
                if (mask := is_near | crosses_split).any():
                    child_sq_dists = np.where(
                        is_near[mask, None], sq_dists[mask], far_sq_dists[mask]
                    )
                    stack.append((child, query_idx[mask], child_sq_dists))


class Matches(NamedTuple):
    """Parallel arrays of query index, matched point id and the distance between the two."""

    queries: np.ndarray
    ids: np.ndarray
    distances: np.ndarray


def find_k_nearest(
    points: np.ndarray,
    point_ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    radii: np.ndarray,
    k: int,
) -> Matches:
    """Find each query's ``k`` nearest other points within its radius, ordered by distance and id."""
    if not len(queries):
        return Matches(np.zeros(0, int), query_ids, radii)
    tree = Tree.grow(points, BLOCK_POINTS, k + 1)
    blocks = tree.members(points)

    # The points in a query's own block give an upper bound on its search radius.
    radii = radii.copy()
    for leaf, query_idx in tree.members(queries).items():
        if len(blocks[leaf]) > k:
            distances = _distances(queries[query_idx], points[blocks[leaf]])
            radii[query_idx] = np.minimum(
                radii[query_idx], np.partition(distances, k)[:, k]
            )

    candidates = []
    for leaf, query_idx in tree.touched(queries, radii):
        ids = point_ids[blocks[leaf]]
        distances = _distances(queries[query_idx], points[blocks[leaf]])
        is_match = (distances <= radii[query_idx, None]) & (
            ids != query_ids[query_idx, None]
        )
        rows, columns = np.nonzero(is_match)
        candidates.append(
            Matches(query_idx[rows], ids[columns], distances[rows, columns])
        )
    return _top_k_matches(Matches(*map(np.concatenate, zip(*candidates))), k)


def _top_k_matches(matches: Matches, k: int) -> Matches:
    order = np.lexsort((matches.ids, matches.distances, matches.queries))
    queries = matches.queries[order]
    rank_in_query = np.arange(len(order)) - np.searchsorted(queries, queries)
    return Matches(*[field[order[rank_in_query < k]] for field in matches])


def _find_median_split(
    points: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Return the most balanced (axis, value) split on the highest-variance axis that allows one."""
    for axis in np.argsort(-points.var(axis=0)):
        values = np.sort(points[:, axis])
        split_idx = 1 + np.flatnonzero(values[1:] > values[:-1])
        split_idx = split_idx[
            (split_idx >= min_leaf_size) & (split_idx <= len(values) - min_leaf_size)
        ]
        if len(split_idx):
            return int(axis), float(
                values[split_idx[np.abs(2 * split_idx - len(values)).argmin()]]
            )
    return None


def _distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances, summing axis by axis for bitwise reproducibility."""
    total = np.zeros((len(queries), len(points)))
    for query_coords, point_coords in zip(queries.T, np.ascontiguousarray(points.T)):
        diffs = query_coords[:, None] - point_coords
        total += np.square(diffs, out=diffs)
    return np.sqrt(total, out=total)

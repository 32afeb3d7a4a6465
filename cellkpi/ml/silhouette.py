"""Approximate Euclidean silhouette scores (Rousseeuw, 1987) for all points in linear time.

The exact score needs all pairwise distances. MLlib's evaluator avoids that by using squared
distances, which gives a different metric. Here each cluster is summarised as a few hundred
micro-clusters, each with a count, mean and variance, and every point is compared with those. Small
clusters get one micro-cluster per point and are exact; otherwise the mean score is off by a few
thousandths.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellkpi.ml.arrays import lists_to_numpy
from cellkpi.ml.coresets import build_coresets, squared_distances

LANDMARKS_PER_GROUP = 256
RINGS_PER_LANDMARK = 16
POINTS_PER_BLOCK = 512

# Mean distances below this are floating-point error between identical standardised points.
_DISTANCE_EPSILON = 1e-6


class _Landmarks:
    """Sampled points that partition a cluster by nearest landmark.

    Points far beyond a landmark are split into rings that double in distance from the cluster
    centre. Otherwise one extreme outlier would inflate the variance of a whole micro-cluster.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.points = np.unique(points, axis=0)
        self.middle = np.median(self.points, axis=0)
        radii = np.linalg.norm(self.points - self.middle, axis=1)
        self.radii = np.maximum(radii, max(np.median(radii), _DISTANCE_EPSILON))

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return the micro-cluster ID of each point."""
        nearest = squared_distances(points, self.points).argmin(axis=1)
        radius_ratio = (
            np.linalg.norm(points - self.middle, axis=1) / self.radii[nearest]
        )
        ring = np.log2(np.clip(radius_ratio, 1, 2 ** (RINGS_PER_LANDMARK - 1))).astype(
            int
        )
        return nearest * RINGS_PER_LANDMARK + ring


class _MicroClusters(NamedTuple):
    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def mean_distance(self, points: np.ndarray) -> np.ndarray:
        """Estimate each point's mean distance to the cluster's members.

        Variance orthogonal to the direction from a point to a centroid increases the distance.
        """
        squared = squared_distances(
            points, self.means, self.variances * (1 - 1 / points.shape[1])
        )
        return (
            np.sqrt(np.abs(squared, out=squared), out=squared)
            @ self.counts
            / self.counts.sum()
        )


class _NeighborCluster:
    """A cluster's micro-clusters, plus a coarser set that gives a lower bound on mean distance."""

    def __init__(self, micro_clusters: _MicroClusters) -> None:
        centroid = (
            micro_clusters.counts @ micro_clusters.means / micro_clusters.counts.sum()
        )
        orthants = np.unique(
            micro_clusters.means > centroid, axis=0, return_inverse=True
        )[1].ravel()
        counts = np.bincount(orthants, micro_clusters.counts)
        means = [
            np.bincount(orthants, micro_clusters.counts * coords) / counts
            for coords in micro_clusters.means.T
        ]
        self.cells = micro_clusters
        self.merged = _MicroClusters(counts, np.column_stack(means), 0 * counts)


def compute_silhouette_scores(
    points: DataFrame, num_features: int, num_fits: int = 1
) -> DataFrame:
    """Compute ``readings`` and mean ``silhouette`` per ``cluster`` and overall (null cluster).

    Input rows have an ``id`` and a standardised ``point``. Several clusterings can be scored at
    once: a point has one row per ``fit``, with its ``cluster`` in that fit. Both are zero-based.
    A fit with only one cluster scores null.
    """
    members = points.withColumn(
        "group", (F.col("cluster") * num_fits + F.col("fit")).cast("int")
    )
    micro_clusters = _build_micro_clusters(members, num_features)
    clusters = {
        group_id: _NeighborCluster(summary)
        for group_id, summary in micro_clusters.items()
    }
    neighbors = {
        group_id: [
            clusters[other_id]
            for other_id in micro_clusters
            if other_id != group_id and other_id % num_fits == group_id % num_fits
        ]
        for group_id in micro_clusters
    }

    @F.arrow_udf("double")
    def score_points(groups: pa.Array, vectors: pa.Array) -> pa.Array:
        scores = _compute_in_blocks(
            groups,
            lists_to_numpy(vectors, num_features),
            lambda group_id, block: _compute_point_silhouettes(
                block, micro_clusters[group_id], neighbors[group_id]
            ),
        )
        return pa.array(scores, from_pandas=True)

    return (
        members.withColumn("score", score_points("group", "point"))
        .groupingSets([["fit", "cluster"], ["fit"]], "fit", "cluster")
        .agg(F.count("*").alias("readings"), F.avg("score").alias("silhouette"))
    )


def _build_micro_clusters(
    members: DataFrame, num_features: int
) -> dict[int, _MicroClusters]:
    """Aggregate each group's points into micro-clusters around its landmarks."""
    landmarks = {
        group_id: _Landmarks(coreset.points)
        for group_id, coreset in build_coresets(
            members, num_features, LANDMARKS_PER_GROUP
        ).items()
    }

    @F.arrow_udf("long")
    def assign_micro_clusters(groups: pa.Array, vectors: pa.Array) -> pa.Array:
        points = lists_to_numpy(vectors, num_features)
        assignments = _compute_in_blocks(
            groups, points, lambda group_id, block: landmarks[group_id].cells(block)
        )
        return pa.array(assignments.astype(np.int64))

    coords = [F.col("point")[axis] for axis in range(num_features)]
    stats_df = (
        members.withColumn("cell", assign_micro_clusters("group", "point"))
        .groupBy("group", "cell")
        .agg(F.count("*"), F.array(*map(F.avg, coords)), sum(map(F.var_pop, coords)))
    )
    stats_by_group = {group_id: [] for group_id in landmarks}
    for group_id, _, *stats in sorted(stats_df.collect()):
        stats_by_group[group_id].append(stats)
    return {
        group_id: _MicroClusters(*[np.array(values, float) for values in zip(*rows)])
        for group_id, rows in stats_by_group.items()
    }


def _compute_in_blocks(
    groups: pa.Array,
    points: np.ndarray,
    compute: Callable[[int, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute one value per point, processing each group in blocks that fit the CPU cache."""
    group_ids = groups.to_numpy()
    result = np.empty(len(points))
    for group_id in np.unique(group_ids).tolist():
        row_indices = np.flatnonzero(group_ids == group_id)
        for block in np.split(
            row_indices, range(POINTS_PER_BLOCK, len(row_indices), POINTS_PER_BLOCK)
        ):
            result[block] = compute(group_id, points[block])
    return result


def _compute_point_silhouettes(
    points: np.ndarray, cluster: _MicroClusters, neighbors: Sequence[_NeighborCluster]
) -> np.ndarray:
    size = cluster.counts.sum()
    if not neighbors or size == 1:
        return np.full(len(points), 0.0 if neighbors else np.nan)
    intra_distance = cluster.mean_distance(points) * size / (size - 1)
    inter_distance = _nearest_cluster_distance(points, neighbors)
    max_distance = np.maximum(intra_distance, inter_distance)
    return (inter_distance - intra_distance) / np.where(
        max_distance > _DISTANCE_EPSILON, max_distance, np.inf
    )


def _nearest_cluster_distance(
    points: np.ndarray, neighbors: Sequence[_NeighborCluster]
) -> np.ndarray:
    """Return each point's mean distance to the nearest other cluster.

    The cluster with the smallest lower bound is checked first, then any that could still be nearer.
    """
    lower_bounds = (
        np.array([neighbor.merged.mean_distance(points) for neighbor in neighbors])
        - _DISTANCE_EPSILON
    )
    has_lowest_bound = lower_bounds.argmin(axis=0) == np.arange(len(neighbors))[:, None]
    min_distance = np.full(len(points), np.inf)
    for candidate_masks in (has_lowest_bound, ~has_lowest_bound):
        for neighbor, is_candidate, bound in zip(
            neighbors, candidate_masks, lower_bounds
        ):
            if len(indices := np.flatnonzero(is_candidate & (bound < min_distance))):
                min_distance[indices] = np.minimum(
                    min_distance[indices], neighbor.cells.mean_distance(points[indices])
                )
    return min_distance

"""K-means that fits multiple models in each pass over the data.

Choosing among five values of k with ten initializations each means fifty fits. Run sequentially,
they would scan the data about a thousand times. Here each fit is initialized on a coreset, and one
aggregation over all points then updates the centres of every fit that has not yet converged.

Points are rows with a unique ``id`` and a ``point``, an array of doubles.
"""

from collections.abc import Iterator, Sequence
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellkpi.functions.draws import SEED
from cellkpi.functions.literals import constant
from cellkpi.ml.arrays import lists_to_numpy
from cellkpi.ml.coresets import Coreset, build_coresets, squared_distances
from cellkpi.runtime.partitions import cached

CORESET_POINTS = 4_096
MAX_ITERATIONS = 300
POINTS_PER_BLOCK = 5_000

# A fit has converged when the sum of its squared centre shifts is at most this value.
TOLERANCE = 1e-4


class Clustering(NamedTuple):
    """Cluster centres with each cluster's size, mean and sum of squared distances."""

    centers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray

    @property
    def move(self) -> float:
        """The sum of squared centre shifts that one more iteration would produce."""
        return ((self.means - self.centers) ** 2).sum()


def with_nearest(points: DataFrame, centers: Sequence[Sequence[float]]) -> DataFrame:
    """Add the index of the nearest centre as ``cluster``, along with its ``squared_distance``.

    Ties go to the lowest index. The distance is NaN for a point with a null coordinate.
    """
    return _assign_cluster(
        points, [[f"double('{value}')" for value in row] for row in centers]
    )


def with_nearest_of_each(
    points: DataFrame, center_sets: Sequence[np.ndarray]
) -> DataFrame:
    """Like ``with_nearest`` for several sets of centres, with one row per point and ``fit``."""
    max_k = max(map(len, center_sets))
    width = center_sets[0].shape[1]
    center_cols = [
        [f"_c{center}_{axis}" for axis in range(width)] for center in range(max_k)
    ]
    names = [name for center in center_cols for name in center]
    # Pad smaller sets by repeating their centres. Ties go to the lowest index, so the padding is
    # never selected.
    padded = [dict(zip(names, cycle(centers.ravel()))) for centers in center_sets]
    centers_lit = constant(
        padded, f"array<struct<{', '.join(f'{name}: double' for name in names)}>>"
    )
    exploded_df = points.select("*", F.posexplode(centers_lit).alias("fit", "_centers"))
    return _assign_cluster(
        exploded_df.select(*points.columns, "fit", "_centers.*"), center_cols
    ).drop(*names)


def _assign_cluster(
    points: DataFrame, center_exprs: Sequence[Sequence[str]]
) -> DataFrame:
    """Assign each point to its nearest centre, with the centres given as SQL expressions.

    Coordinates are unpacked once, with NaN for null. That keeps the generated code small enough
    for the JVM to compile.
    """
    coords = {f"_x{axis}": f"point[{axis}]" for axis in range(len(center_exprs[0]))}
    distances = {
        f"_to{index}": " + ".join(
            f"pow({x} - {expr}, 2)" for x, expr in zip(coords, center)
        )
        for index, center in enumerate(center_exprs)
    }
    cases = " ".join(
        f"WHEN {name} THEN {index}L" for index, name in enumerate(distances)
    )
    return (
        points.selectExpr(
            "*", *[f"nvl({x}, double('NaN')) AS {name}" for name, x in coords.items()]
        )
        .selectExpr(
            "*", *[f"{distance} AS {name}" for name, distance in distances.items()]
        )
        .withColumn("squared_distance", F.expr(f"least({', '.join(distances)}, NULL)"))
        .withColumn("cluster", F.expr(f"CASE squared_distance {cases} ELSE 0L END"))
        .drop(*coords, *distances)
    )


def refine(
    points: DataFrame,
    starts: Sequence[np.ndarray],
    iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> list[Clustering]:
    """Run Lloyd's algorithm to convergence from each start. Empty clusters keep their centres."""
    active, fits = dict(enumerate(starts)), {}
    with cached(_pack_blocks(points)) as blocks_df:
        for _ in range(iterations):
            if not active:
                break
            fits.update(
                zip(active, _compute_cluster_stats(blocks_df, list(active.values())))
            )
            active = {
                run: fits[run].means for run in active if fits[run].move > tolerance
            }
    return list(fits.values())


def _pack_blocks(points: DataFrame) -> DataFrame:
    """Pack points into binary (axis, point) arrays, so Spark processes one row per block."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), POINTS_PER_BLOCK):
                block = lists_to_numpy(
                    batch["point"][start : start + POINTS_PER_BLOCK], -1
                )
                yield pa.record_batch({"block": [block.T.astype("<f8").tobytes()]})

    return points.select("point").mapInArrow(pack, "block binary")


def _compute_cluster_stats(
    blocks_df: DataFrame, center_sets: Sequence[np.ndarray]
) -> list[Clustering]:
    """Compute cluster sizes, means and costs for every set of centres in a single pass."""
    width = center_sets[0].shape[1]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((sum(map(len, center_sets)), width + 2))
        for batch in batches:
            for block in batch["block"]:
                coords = np.frombuffer(block.as_buffer(), "<f8").reshape(width, -1)
                partial_sums += np.vstack(list(_cluster_sums(coords, center_sets)))
        yield pa.record_batch(
            {"place": np.arange(partial_sums.size), "summed": partial_sums.ravel()}
        )

    partial_sums_df = blocks_df.mapInArrow(
        aggregate_partition, "place long, summed double"
    )
    totals = np.zeros((sum(map(len, center_sets)), width + 2))
    for index, total in partial_sums_df.groupBy("place").sum("summed").collect():
        totals.flat[index] = total
    clusterings = []
    for centers, sums in zip(
        center_sets, np.split(totals, np.cumsum(list(map(len, center_sets))))
    ):
        sizes = sums[:, :1]
        means = np.divide(
            sums[:, 2:], sizes, out=centers.astype(float), where=sizes > 0
        )
        clusterings.append(
            Clustering(centers, sums[:, 0].astype(int), means, sums[:, 1])
        )
    return clusterings


def _cluster_sums(
    coords: np.ndarray, center_sets: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield a block's per-cluster point count, cost and coordinate sums for each set of centres.

    Distances are summed axis by axis, so that ties are broken exactly as in ``with_nearest``.
    """
    point_stats = np.vstack([np.ones((2, coords.shape[1])), coords])
    min_sq_dists = point_stats[1]
    diffs = np.empty_like(coords)
    for centers in center_sets:
        min_sq_dists.fill(np.inf)
        is_member = np.zeros((len(centers), coords.shape[1]), bool)
        for index, center in enumerate(centers):
            np.subtract(coords, center[:, None], out=diffs)
            sq_dists = np.square(diffs, out=diffs).sum(axis=0)
            is_member[index] = sq_dists < min_sq_dists if index else True
            is_member[:index] &= ~is_member[index]
            np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
        yield is_member.astype(float) @ point_stats.T


def fit_kmeans(
    points: DataFrame,
    width: int,
    k_values: Sequence[int],
    starts: int = 10,
    seed: int = SEED,
) -> list[Clustering]:
    """Return the lowest-cost of ``starts`` fits for each k, with centres in ascending order.

    Each k is capped at the number of distinct points.
    """
    coresets = build_coresets(
        points.withColumn("group", F.lit(0)), width, CORESET_POINTS, seed
    )
    if not coresets:
        return []
    coreset = _ensure_distinct_points(coresets[0], points, max(k_values))
    num_distinct = len(np.unique(coreset.points, axis=0))
    initial_centers = {}
    for k in sorted({min(k, num_distinct) for k in k_values}):
        for run in range(starts):
            centers = _init_centers(coreset, k, np.random.default_rng([seed, k, run]))
            # Deduplicate runs that reached the same centres on the coreset to avoid redundant work.
            initial_centers.setdefault(np.unique(centers, axis=0).tobytes(), centers)

    best_by_k = {}
    for fit in sorted(
        refine(points, list(initial_centers.values())), key=lambda fit: fit.costs.sum()
    ):
        order = np.lexsort(fit.centers.T[::-1])
        best_by_k.setdefault(
            len(fit.centers), Clustering(*[field[order] for field in fit])
        )
    return [best_by_k[k] for k in sorted(best_by_k)]


def _ensure_distinct_points(
    coreset: Coreset, points: DataFrame, min_distinct: int
) -> Coreset:
    """Add distinct points if the coreset has too few, as can happen with heavily duplicated data."""
    if len(np.unique(coreset.points, axis=0)) >= min_distinct:
        return coreset
    extra = [
        row.point
        for row in points.select("point").distinct().orderBy("point").take(min_distinct)
    ]
    return Coreset(
        np.vstack([coreset.points, extra]),
        np.append(coreset.weights, np.ones(len(extra))),
    )


def _init_centers(coreset: Coreset, k: int, rng: np.random.Generator) -> np.ndarray:
    """Seed with greedy k-means++ (Arthur and Vassilvitskii, 2007), then refine on the coreset."""
    points, weights = coreset
    chosen = []
    min_sq_dists = np.full(len(points), np.inf)
    for _ in range(k):
        sampling_weights = weights * min_sq_dists if chosen else weights
        candidates = points[
            rng.choice(len(points), size=3, p=sampling_weights / sampling_weights.sum())
        ]
        candidate_sq_dists = np.minimum(
            min_sq_dists, ((points - candidates[:, None]) ** 2).sum(axis=2)
        )
        best = (candidate_sq_dists @ weights).argmin()
        chosen.append(candidates[best])
        min_sq_dists = candidate_sq_dists[best]

    centers, labels = np.array(chosen), None
    for _ in range(MAX_ITERATIONS):
        prev_labels, labels = labels, squared_distances(points, centers).argmin(axis=1)
        cluster_weights = np.bincount(labels, weights, k)
        if np.array_equal(prev_labels, labels) or not cluster_weights.all():
            break
        sums = np.column_stack(
            [np.bincount(labels, weights * coords) for coords in points.T]
        )
        centers = sums / cluster_weights[:, None]
    return centers

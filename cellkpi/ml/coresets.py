"""Lightweight coresets: small weighted samples approximating groups of points (Bachem et al., 2018).

A point's sampling probability is half uniform and half proportional to its squared distance from
the group mean, so rare outliers are not missed. Coresets are only used for initialisation; every
result that the library returns is computed from the full dataset.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellkpi.functions.draws import SEED, uniform
from cellkpi.functions.literals import constant
from cellkpi.functions.reuse import prevent_filter_pushdown
from cellkpi.ml.arrays import lists_to_numpy
from cellkpi.runtime.local import collect_bounded

MAX_GROUPS = 1_000

_MOMENTS_SCHEMA = "array<struct<members: long, mean: array<double>, variance: double>>"


class Coreset(NamedTuple):
    """Sampled points, each weighted by the number of points it represents in its group."""

    points: np.ndarray
    weights: np.ndarray


def build_coresets(
    points_df: DataFrame, n_features: int, size: int, seed: int = SEED
) -> dict[int, Coreset]:
    """Sample about ``size`` points per ``group``. Rows need an ``id``, and group ids start at 0."""
    coords = [F.col("point")[dim] for dim in range(n_features)]
    moments_df = points_df.groupBy("group").agg(
        F.count("*").alias("members"),
        F.array(*map(F.avg, coords)).alias("mean"),
        sum(map(F.var_pop, coords)).alias("variance"),
    )
    groups = {
        row.group: row.asDict()
        for row in collect_bounded(moments_df, MAX_GROUPS, "groups")
    }
    moments_lookup = [
        groups.get(group_id) for group_id in range(max(groups, default=0) + 1)
    ]
    moments = F.get(constant(moments_lookup, _MOMENTS_SCHEMA), "group")
    squared_distance = sum(
        (coord - moments["mean"][dim]) ** 2 for dim, coord in enumerate(coords)
    )
    distance_ratio = F.coalesce(
        F.try_divide(squared_distance, moments["variance"]), F.lit(1.0)
    )
    probability = F.least(
        size * (1 + distance_ratio) / (2 * moments["members"]), F.lit(1.0)
    )
    sample = (
        points_df.select(
            "id", "group", "point", prevent_filter_pushdown(probability).alias("chance")
        )
        .filter(uniform("id", "coreset", seed) < F.col("chance"))
        .toArrow()
        .sort_by("id")
    )
    points = lists_to_numpy(sample["point"], n_features)
    weights = 1 / sample["chance"].to_numpy()
    group_ids = sample["group"].to_numpy()
    return {
        group: Coreset(points[group_ids == group], weights[group_ids == group])
        for group in groups
    }


def squared_distances(
    points: np.ndarray, targets: np.ndarray, bias: np.ndarray | float = 0.0
) -> np.ndarray:
    """Compute squared distances from each point to a small set of ``targets``.

    ``bias`` is added per target within the same matrix multiplication.
    """
    left = np.column_stack([points, (points**2).sum(axis=1), np.ones(len(points))])
    right = np.vstack(
        [-2 * targets.T, np.ones(len(targets)), (targets**2).sum(axis=1) + bias]
    )
    return left @ right

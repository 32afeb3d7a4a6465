"""Distributed k-nearest-neighbour search within each class, without an all-pairs comparison.

A k-d tree built on a sample partitions each class into cells of bounded size. A first pass searches
every row's own cell, which gives an upper bound on its search radius. A second pass replicates the
row only to the other cells within that radius. The exact search does not depend on the sample.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cellkpi.functions.draws import uniform
from cellkpi.ml import kdtree
from cellkpi.ml.arrays import to_list_array, lists_to_numpy
from cellkpi.operators.joins import lookup_join, union_by_name
from cellkpi.runtime.partitions import choose_partition_count, choose_task_count
from cellkpi.runtime.workspace import checkpoint

ROWS_PER_TASK = (2_000, 250_000)

# The cell count depends only on the row count, so an approximate search returns the same results
# on every cluster.
ROWS_PER_CELL = (330, 40_000)
TARGET_CELLS = 48
MAX_CELLS = 200_000
SAMPLES_PER_CELL = 24

_MATCHES_SCHEMA = "id long, label string, ids array<long>, distances array<double>"
_LOCAL_MATCHES_SCHEMA = (
    f"{_MATCHES_SCHEMA}, point array<double>, cell int, visits array<int>"
)


def nearest_neighbors(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    k: int = 3,
    thoroughness: float = 1.0,
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours in its class, by Euclidean distance and then key.

    Returns ``key``, ``neighbor_no``, ``label``, ``neighbor_id`` and ``distance``. A row is never
    its own neighbour. Features must not be null. A ``thoroughness`` below 1 makes the search
    approximate by skipping cells beyond that fraction of a row's search radius: far fewer rows are
    shuffled, but a true nearest neighbour is occasionally missed.
    """
    points_df = rows.select(
        F.col(key).alias("id"),
        F.col(label).alias("label"),
        F.array(*features).alias("point"),
    )
    capped_df = checkpoint(_cap_duplicates(points_df, k))
    neighbors_df = _search(
        capped_df.select(*points_df.columns), len(features), k, thoroughness
    )
    return union_by_name(
        [neighbors_df, _match_excess_duplicates(points_df, capped_df)]
    ).select(
        F.col("id").alias(key),
        (F.col("place") + 1).cast("long").alias("neighbor_no"),
        F.col("label").alias(label),
        "neighbor_id",
        "distance",
    )


def _cap_duplicates(points_df: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` + 1 copies of each point, storing the first ``k`` ids on copy ``k`` + 1.

    No tree split can separate duplicates, and only these copies can be selected as neighbours.
    Spark also applies the limit before the shuffle, so no task receives all the copies. The hash
    column makes sorting cheap.
    """
    window = Window.partitionBy("digest", "label", "point").orderBy("id")
    first_ids = F.array(
        *[F.lag("id", offset).over(window) for offset in range(k, 0, -1)]
    )
    return (
        points_df.withColumn("digest", F.xxhash64("point"))
        .withColumn("copy_no", F.row_number().over(window))
        .filter(F.col("copy_no") <= k + 1)
        .select(
            *points_df.columns,
            F.when(F.col("copy_no") > k, first_ids).alias("first_ids"),
        )
    )


def _match_excess_duplicates(points_df: DataFrame, capped_df: DataFrame) -> DataFrame:
    """Match each duplicate excluded from the search to the first copies of the same point."""
    duplicates_df = capped_df.filter(F.isnotnull("first_ids")).withColumnRenamed(
        "id", "last_searched"
    )
    return (
        lookup_join(points_df, duplicates_df, ["label", "point"], spread_by="id")
        .filter(F.col("id") > F.col("last_searched"))
        .select("id", "label", F.posexplode("first_ids").alias("place", "neighbor_id"))
        .withColumn("distance", F.lit(0.0))
    )


def _search(points_df: DataFrame, width: int, k: int, thoroughness: float) -> DataFrame:
    num_rows = points_df.count()
    num_cells = min(
        choose_partition_count(num_rows, ROWS_PER_CELL, TARGET_CELLS), MAX_CELLS
    )
    num_tasks = min(
        choose_task_count(points_df.sparkSession, num_rows, ROWS_PER_TASK), num_cells
    )
    is_sampled = uniform("id", "cells") * num_rows < num_cells * SAMPLES_PER_CELL
    cell_index = _CellIndex(
        points_df.filter(is_sampled).toArrow().sort_by("id"), width, k, thoroughness
    )

    def group_by_cell(df: DataFrame) -> GroupedData:
        return df.repartition(num_tasks, "cell", "label").groupBy("cell", "label")

    @F.arrow_udf("int")
    def assign_cell(label: pa.Array, point: pa.Array) -> pa.Array:
        return cell_index.homes(label, point)

    local_df = checkpoint(
        group_by_cell(
            points_df.withColumn("cell", assign_cell("label", "point"))
        ).applyInArrow(
            lambda cell_rows: cell_index.search_at_home(cell_rows),
            _LOCAL_MATCHES_SCHEMA,
        )
    )
    radius = F.array_max("distances").alias("radius")
    queries_df = local_df.select(
        "id", "label", "point", radius, F.explode("visits").alias("cell")
    )
    candidates_df = local_df.select(
        [F.col(name).alias(name) for name in ("id", "label", "point", "cell")]
    )
    cross_cell_df = (
        group_by_cell(queries_df)
        .cogroup(group_by_cell(candidates_df))
        .applyInArrow(
            lambda queries, cell_rows: cell_index.search_away(queries, cell_rows),
            _MATCHES_SCHEMA,
        )
    )

    def explode_matches(matches_df: DataFrame) -> DataFrame:
        exploded_df = matches_df.select(
            "*", F.posexplode("ids").alias("place", "neighbor_id")
        )
        distance = F.get("distances", "place").alias("distance")
        return exploded_df.select("id", "label", "place", "neighbor_id", distance)

    is_local_only = F.size("visits") == 0
    rank_window = Window.partitionBy("id").orderBy("distance", "neighbor_id")
    merged_df = (
        union_by_name(
            [
                explode_matches(local_df.filter(~is_local_only)),
                explode_matches(cross_cell_df),
            ]
        )
        .withColumn("place", F.row_number().over(rank_window) - 1)
        .filter(F.col("place") < k)
    )
    return union_by_name([explode_matches(local_df.filter(is_local_only)), merged_df])


class _CellIndex:
    """A per-class spatial index that assigns rows to cells and searches one cell at a time."""

    def __init__(
        self, sample: pa.Table, width: int, k: int, thoroughness: float
    ) -> None:
        self.width = width
        self.count = k
        self.thoroughness = thoroughness
        labels = sample["label"].to_numpy()
        points = lists_to_numpy(sample["point"], width)
        # Every cell holds more than ``k`` sampled rows, so the local search always bounds the radius.
        self.trees = {
            label: kdtree.Tree.grow(points[labels == label], SAMPLES_PER_CELL, k + 1)
            for label, num_sampled in Counter(labels).items()
            if num_sampled > k
        }

    def homes(self, label: pa.Array, point: pa.Array) -> pa.Array:
        """Return each row's cell id. A class too small to be partitioned has only cell 0."""
        labels = label.to_numpy(zero_copy_only=False)
        points = lists_to_numpy(point, self.width)
        cell_ids = np.zeros(len(labels), np.int32)
        for name, tree in self.trees.items():
            in_class = labels == name
            cell_ids[in_class] = tree.leaves(points[in_class])
        return pa.array(cell_ids)

    def search_at_home(self, cell_rows: pa.Table) -> pa.Table:
        """Find each row's neighbours within its own cell and list the other cells to search."""
        num_rows = len(cell_rows)
        tree = self.trees.get(cell_rows["label"][0].as_py())
        matches = self._matches(cell_rows, cell_rows, np.full(num_rows, np.inf))
        rows = np.zeros(0, int)
        cell_ids = np.zeros(0, np.int32)
        if tree is not None:
            radii = (
                self.thoroughness
                * lists_to_numpy(matches["distances"], self.count)[:, -1]
            )
            rows_by_cell = dict(
                tree.touched(lists_to_numpy(cell_rows["point"], self.width), radii)
            )
            rows = np.concatenate(list(rows_by_cell.values()))
            cell_ids = np.repeat(
                np.array(list(rows_by_cell), np.int32),
                list(map(len, rows_by_cell.values())),
            )
        order = np.argsort(rows)
        order = order[cell_ids[order] != cell_rows["cell"][0].as_py()]
        location = {"point": cell_rows["point"], "cell": cell_rows["cell"]}
        return pa.table(
            {
                **matches,
                **location,
                "visits": to_list_array(cell_ids[order], rows[order], num_rows),
            }
        )

    def search_away(self, queries: pa.Table, cell_rows: pa.Table) -> pa.Table:
        """Find neighbours in this cell for query rows from other cells."""
        return pa.table(self._matches(queries, cell_rows, queries["radius"].to_numpy()))

    def _matches(
        self, queries: pa.Table, cell_rows: pa.Table, radii: np.ndarray
    ) -> dict:
        matches = kdtree.find_k_nearest(
            lists_to_numpy(cell_rows["point"], self.width),
            cell_rows["id"].to_numpy(),
            lists_to_numpy(queries["point"], self.width),
            queries["id"].to_numpy(),
            radii,
            self.count,
        )
        return {
            "id": queries["id"],
            "label": queries["label"],
            "ids": to_list_array(matches.ids, matches.queries, len(queries)),
            "distances": to_list_array(
                matches.distances, matches.queries, len(queries)
            ),
        }

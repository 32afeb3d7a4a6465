"""Window functions over a whole table or a very large group, without a single-partition sort.

Rows are range-partitioned on the sort key into ranges of similar size. The boundaries are sampled
and then fixed as literals, so a retried task sees the same ranges. Each range is sorted
independently, and values needed from earlier ranges are looked up in another literal. The sample
only affects load balancing: results are exact and never depend on it.

Keys sort ascending with nulls first. The input is scanned more than once, so it must be
deterministic; checkpoint it first if it is expensive to compute or contains sums of doubles.
Passing ``at_most``, an upper bound on the row count, skips the scan that counts the rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cellkpi.functions.draws import uniform
from cellkpi.functions.literals import constant
from cellkpi.runtime.partitions import choose_task_count

# A task holds a whole range while sorting and numbering it, so the upper bound sets its memory use.
ROWS_PER_RANGE = (500, 250_000)
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 32

# The low bits of ``monotonically_increasing_id`` are the 0-based row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1

_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class _Ranges:
    """Range partitioner: range ``i`` covers ``boundary[i - 1] < key <= boundary[i]``."""

    key: StructType
    cuts_as_json: list[str]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order: Sequence[str],
        unique: str | None = None,
        at_most: int | None = None,
    ) -> "_Ranges":
        """Compute boundaries by sampling on the ``unique`` column, or on the full key if omitted."""
        key_schema = rows.select(*order).schema
        num_rows = rows.count() if at_most is None else at_most
        num_ranges = min(
            choose_task_count(rows.sparkSession, num_rows, ROWS_PER_RANGE), MAX_RANGES
        )
        if num_ranges <= 1:
            return cls(key_schema, [])
        # Unlike ``sample``, a filter is pushed down below any expensive computation of the key.
        random_value = uniform(unique or F.struct(*order), "ranges")
        sample = rows.filter(random_value < num_ranges * SAMPLES_PER_RANGE / num_rows)
        sorted_keys = sample.agg(
            F.sort_array(F.collect_list(F.struct(*order))).alias("keys")
        )
        json_keys = F.transform(
            "keys", lambda value: F.to_json(value, _LOSSLESS_TIMESTAMP_OPTIONS)
        )
        (sampled,) = sorted_keys.select(json_keys).first()
        indices = (
            [len(sampled) * i // num_ranges for i in range(1, num_ranges)]
            if sampled
            else []
        )
        return cls(key_schema, [sampled[index] for index in indices])

    @property
    def count(self) -> int:
        return len(self.cuts_as_json) + 1

    def cuts(self, first: int = 0, step: int = 1) -> Column:
        """Return the range boundaries as an array of structs."""
        boundaries_json = f"[{','.join(self.cuts_as_json[first::step])}]"
        return F.from_json(
            F.lit(boundaries_json), ArrayType(self.key), _LOSSLESS_TIMESTAMP_OPTIONS
        )

    def place(self, rows: DataFrame) -> DataFrame:
        """Assign each row a ``_range`` id by binary search, resolving one bit per step."""
        bucketed = rows.withColumns(
            {"_key": F.struct(*self.key.names), "_range": F.lit(0)}
        )
        for bit in reversed(range((self.count - 1).bit_length())):
            above_boundary = F.get(
                self.cuts(2**bit - 1, 2 ** (bit + 1)), "_range"
            ) < F.col("_key")
            next_bit = F.when(above_boundary, 1).otherwise(0)
            bucketed = bucketed.withColumn("_range", 2 * F.col("_range") + next_bit)
        return bucketed.drop("_key")

    def one_per_task(self, bucketed: DataFrame) -> DataFrame:
        return bucketed.repartitionById(self.count, "_range")


def _range_offset(bucketed: DataFrame, weight: Column, num_ranges: int) -> Column:
    """Return the total weight of all ranges preceding the row's range."""
    totals = (
        dict(bucketed.groupBy("_range").agg(F.sum(weight)).collect())
        if num_ranges > 1
        else {}
    )
    offsets = accumulate(
        (totals.get(index, 0) for index in range(num_ranges - 1)), initial=0
    )
    return F.get(constant(list(offsets), "array<bigint>"), "_range")


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, at_most: int | None = None
) -> DataFrame:
    """Add consecutive 1-based row numbers, sorted by ``order``, which must be unique."""
    ranges = _Ranges.of(rows, order, at_most=at_most)
    bucketed = ranges.place(rows)
    local_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    row_number = _range_offset(bucketed, F.lit(1), ranges.count) + local_index + 1
    sorted_rows = ranges.one_per_task(bucketed).sortWithinPartitions(*order)
    return sorted_rows.withColumn(name, row_number).drop("_range")


def join_and_number(
    rows: DataFrame, lookup: DataFrame, key: str, name: str
) -> DataFrame:
    """Number rows by a unique key and join the columns of ``lookup`` in the same shuffle.

    ``lookup`` must have exactly one row per key. Both sides are co-partitioned by range, so each
    is shuffled once with only its own columns, and the merge join runs in the numbering stage.
    """
    ranges = _Ranges.of(rows, [key])
    bucketed = ranges.place(rows)
    lookup_cols = lookup.drop(key).columns
    bucketed_lookup = ranges.place(
        lookup.select(key, F.struct(*lookup_cols).alias("_more"))
    )
    window = Window.partitionBy("_range").orderBy(key)
    row_number = _range_offset(bucketed, F.lit(1), ranges.count) + F.row_number().over(
        window
    )
    lookup_row = F.when(~F.lag(key).over(window).eqNullSafe(F.col(key)), F.col("_more"))
    lookup_row = F.coalesce(lookup_row, F.raise_error(f"A {key} has no row to join."))
    return (
        ranges.one_per_task(bucketed)
        .join(
            ranges.one_per_task(bucketed_lookup).hint("merge"), ["_range", key], "left"
        )
        .withColumns({"_partner": lookup_row, name: row_number})
        .select(*rows.columns, *[f"_partner.{column}" for column in lookup_cols], name)
    )


def running_total(
    rows: DataFrame, order: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the inclusive cumulative sum of an integer column. ``order`` must be unique."""
    ranges = _Ranges.of(rows, order)
    bucketed = ranges.place(rows)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = _range_offset(bucketed, F.col(value_col), ranges.count) + F.sum(
        value_col
    ).over(window)
    return ranges.one_per_task(bucketed).withColumn(name, total).drop("_range")


def rank_rows(
    rows: DataFrame, order: Sequence[str], name: str, spread_by: str
) -> DataFrame:
    """Add a 1-based rank. Ties share a rank and leave a gap after it.

    A hot key becomes a range boundary. Rows on a boundary all have the same rank, so they get
    their own range and are distributed across partitions by the unique column ``spread_by``.
    """
    ranges = _Ranges.of(rows, order, unique=spread_by)
    on_boundary = F.get(ranges.cuts(), "_range").eqNullSafe(F.struct(*order))
    hash_partition = F.pmod(F.hash(spread_by), F.lit(ranges.count))
    bucketed = ranges.place(rows).withColumns(
        {
            "_task": F.when(on_boundary, hash_partition).otherwise(F.col("_range")),
            "_range": 2 * F.col("_range") + on_boundary.cast("int"),
        }
    )
    local_rank = F.rank().over(Window.partitionBy("_task", "_range").orderBy(*order))
    rank = _range_offset(bucketed, F.lit(1), 2 * ranges.count) + local_rank
    ranked = bucketed.repartitionById(ranges.count, "_task").withColumn(name, rank)
    return ranked.drop("_range", "_task")


def with_previous(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    at_most: int | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of ``values`` lagged by one row, null for a group's first row.

    The last column of ``order`` must be unique. A large group spans many ranges. Boundaries are
    actual rows, so a range's first row gets its lag from the lower boundary without a second pass.
    """
    ranges = _Ranges.of(rows, [*group_cols, *order, *values], order[-1], at_most)
    window = Window.partitionBy(*group_cols, "_range").orderBy(*order)

    def get_boundary_fields(names: Sequence[str]) -> Column:
        return F.struct(*[F.col("_cut")[name].alias(name) for name in names])

    is_same_group = F.isnotnull("_cut") & (
        get_boundary_fields(group_cols) == F.struct(*group_cols)
    )
    return (
        ranges.one_per_task(ranges.place(rows))
        .withColumn("previous", F.lag(F.struct(*values)).over(window))
        .withColumn("_cut", F.get(ranges.cuts(), F.col("_range") - 1))
        .withColumn(
            "previous",
            F.coalesce("previous", F.when(is_same_group, get_boundary_fields(values))),
        )
        .drop("_range", "_cut")
    )

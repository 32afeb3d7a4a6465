"""Aggregations that use map-side partial aggregation to avoid skew from large groups."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellkpi.functions.numeric import round_numeric, integer_divide
from cellkpi.operators.joins import lookup_join
from cellkpi.operators.ordering import number_rows, running_total
from cellkpi.runtime.workspace import checkpoint

SKETCH_REGISTER_BITS = 14


def aggregate_as_subquery(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a lazily evaluated scalar subquery."""
    return df.agg(aggregate).scalar()


def aggregate_as_literals(df: DataFrame, *aggregates: Column) -> list[Column]:
    """Eagerly compute global aggregates in one pass and return them as literals."""
    aggregated_df = df.agg(*aggregates)
    values_and_fields = zip(aggregated_df.first(), aggregated_df.schema)
    return [F.lit(value).cast(field.dataType) for value, field in values_and_fields]


def mean_columns(measures_by_alias: Mapping[str, str]) -> list[Column]:
    """Build an average expression for each measure, aliased to its output column name."""
    return [F.avg(measure).alias(name) for name, measure in measures_by_alias.items()]


def partial_mean_columns(measures: Iterable[str]) -> list[Column]:
    """Build each measure's sum and count, for ``finalize_mean`` to combine after regrouping."""
    return [
        aggregate
        for name in measures
        for aggregate in (
            F.sum(name).alias(f"{name}_sum"),
            F.count(name).alias(f"{name}_count"),
        )
    ]


def merge_partial_means(measures: Iterable[str]) -> list[Column]:
    """Roll up the sums and counts from ``partial_mean_columns`` to a coarser grain."""
    partial_columns = [
        f"{name}_{suffix}" for name in measures for suffix in ("sum", "count")
    ]
    return [F.sum(column).alias(column) for column in partial_columns]


def finalize_mean(measure: str) -> Column:
    """Compute a measure's mean from its ``partial_mean_columns``, or null if it has no values."""
    return F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))


def mode_from_counts(value_col: str, count_col: str) -> Column:
    """Return the mode from precomputed value counts, breaking ties by the lowest value."""
    return F.min_by(value_col, F.struct(-F.col(count_col), F.col(value_col)))


def rollup_means_and_mode(
    partials: DataFrame,
    keys: Sequence[str],
    measures_by_alias: Mapping[str, str],
    value_col: str,
) -> DataFrame:
    """Roll up partial aggregates by ``keys`` into ``readings``, means and a column's ``mode``.

    Each row of ``partials`` has ``value_col``, a ``readings`` count and ``partial_mean_columns``.
    ``measures_by_alias`` maps each output column name to the measure to average.
    """
    readings = F.sum("readings").alias("readings")
    partials_by_value = partials.groupBy(*keys, value_col).agg(
        readings, *merge_partial_means(measures_by_alias.values())
    )
    return partials_by_value.groupBy(*keys).agg(
        readings,
        *[
            finalize_mean(measure).alias(name)
            for name, measure in measures_by_alias.items()
        ],
        mode_from_counts(value_col, "readings").alias("mode"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value with its ``readings`` count and its ``share`` of all rows."""
    counts = df.groupBy(column).agg(F.count("*").alias("readings"))
    return counts.withColumn(
        "share", F.col("readings") / aggregate_as_subquery(counts, F.sum("readings"))
    )


def percent_of_group(count_col: str, keys: Sequence[str]) -> Column:
    """Return a count as a percentage of its group total. Use on small, pre-aggregated groups."""
    return round_numeric(
        100.0 * F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))
    )


def number_by_first_seen(
    df: DataFrame, columns: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Number the distinct values of ``columns`` from 1, in order of first appearance."""
    first_seen = checkpoint(df.groupBy(*columns).agg(F.min(order_col).alias("_first")))
    return number_rows(first_seen, ["_first"], output_col).drop("_first")


def estimate_distinct_count(column: str) -> Column:
    """Estimate the number of distinct non-null values to within about 1% using HyperLogLog.

    The sketch stays sparse for small groups, where ``approx_count_distinct`` would shuffle all its
    registers. Unioning the sketch with itself forces an estimate from the registers alone, so the
    result does not depend on row order.
    """
    sketch = F.hll_sketch_agg(column, SKETCH_REGISTER_BITS)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group that has non-null values.

    Spark's ``median`` collects a group's values in one task. This uses a distributed running total
    of value counts instead, and keeps the values whose rank ranges cover the group's middle ranks.
    """
    counts = checkpoint(
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative_counts = checkpoint(
        running_total(counts, [*keys, value_col], "count", "_end")
    )
    start_rank = F.col("_end") - F.col("count") + 1
    midpoints = cumulative_counts.groupBy(*keys).agg(
        (F.min(start_rank) + F.max("_end")).alias("_twice_middle")
    )
    lower_rank = integer_divide(F.col("_twice_middle"), 2)
    upper_rank = F.col("_twice_middle") - lower_rank
    return (
        lookup_join(cumulative_counts, midpoints, keys, spread_by="_end")
        .filter((start_rank <= upper_rank) & (F.col("_end") >= lower_rank))
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )

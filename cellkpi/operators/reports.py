"""Network reports built on the star schema.

Readings are pre-aggregated by foreign key before being joined to a dimension, so no report joins
or shuffles the fact table itself.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellkpi.functions.numeric import quantile_bucket, round_numeric
from cellkpi.functions.rules import handover_bucket
from cellkpi.operators.aggregates import (
    partial_mean_columns,
    rollup_means_and_mode,
    finalize_mean,
    aggregate_as_subquery,
    percent_of_group,
)
from cellkpi.operators.ordering import number_rows

# Number of tasks used for the first-stage merge of each operator's quantile sketches.
NUM_SALTS = 256
from cellkpi.schemas import CAUSE_COLUMN

# Maps each cause to its count column in the hotspot report.
ISSUE_COLUMNS = {
    "interference": "interference_issues",
    "congestion": "congestion_issues",
    "distance": "distance_issues",
    "hardware_fault": "hardware_issues",
}


def worst_towers(readings: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the towers with the lowest mean RSRP, ranked on the unrounded mean."""
    tower_stats = readings.groupBy("tower_id").agg(
        F.avg("rsrp_proxy").alias("rsrp"),
        F.avg("sinr_proxy").alias("sinr"),
        F.count("*").alias("total_readings"),
    )
    rsrp_asc = F.asc_nulls_last("rsrp")
    # Rank depends only on preceding rows, so it can be computed after the limit.
    return (
        tower_stats.orderBy(rsrp_asc, "tower_id")
        .limit(top_n)
        .select(
            "tower_id",
            round_numeric(F.col("rsrp")).alias("avg_rsrp"),
            round_numeric(F.col("sinr")).alias("avg_sinr"),
            "total_readings",
            F.rank()
            .over(Window.orderBy(rsrp_asc))
            .cast("long")
            .alias("worst_signal_rank"),
        )
        .orderBy("worst_signal_rank", "tower_id")
    )


def operator_cause_mix(readings: DataFrame, operators: DataFrame) -> DataFrame:
    """Compute each operator's reading counts and percentages by cause, across all its circles."""
    return (
        readings.groupBy("operator_id", CAUSE_COLUMN)
        .count()
        .join(operators, "operator_id")
        .groupBy("operator_name", CAUSE_COLUMN)
        .agg(F.sum("count").alias("cause_count"))
        .withColumn(
            "pct_of_operator_issues", percent_of_group("cause_count", ["operator_name"])
        )
        .orderBy("operator_name", F.desc("cause_count"), CAUSE_COLUMN)
    )


def handover_vs_cause(readings: DataFrame) -> DataFrame:
    """Compute the reading count and mean PRB utilization by handover bucket and cause."""
    return (
        readings.groupBy(
            handover_bucket(F.col("handover_rate")).alias("handover_bucket"),
            CAUSE_COLUMN,
        )
        .agg(
            F.count("*").alias("occurrences"),
            round_numeric(F.avg("prb_utilization")).alias("avg_prb_utilization"),
        )
        .orderBy("handover_bucket", F.desc("occurrences"), CAUSE_COLUMN)
    )


def get_most_congested(readings: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the readings with the highest PRB utilization and their deciles among all readings."""
    valid_readings = readings.filter(F.isnotnull("prb_utilization"))
    order = [F.desc("prb_utilization"), F.asc("reading_id")]
    position = F.row_number().over(Window.orderBy(*order))
    return (
        valid_readings.select(
            "reading_id", "tower_id", "prb_utilization", "call_duration"
        )
        .orderBy(*order)
        .limit(top_n)
        .withColumns(
            {
                "position": position,
                "total": aggregate_as_subquery(valid_readings, F.count("*")),
            }
        )
        .withColumn(
            "congestion_decile", quantile_bucket(F.col("position"), F.col("total"))
        )
        .drop("position", "total")
        .orderBy(*order)
    )


def compute_congestion_deciles(readings: DataFrame) -> DataFrame:
    """Compute exact row numbers and deciles by descending PRB utilization, excluding nulls."""
    valid_readings = readings.select(
        "reading_id", "tower_id", "prb_utilization"
    ).filter(F.isnotnull("prb_utilization"))
    with_sort_key = valid_readings.withColumn("negated", -F.col("prb_utilization"))
    return (
        number_rows(with_sort_key, ["negated", "reading_id"], "load_position")
        .withColumn("total", aggregate_as_subquery(valid_readings, F.count("*")))
        .withColumn(
            "congestion_decile", quantile_bucket(F.col("load_position"), F.col("total"))
        )
        .drop("negated", "total")
    )


def estimate_congestion_bounds(
    readings: DataFrame, sketch_size: int = 4_000
) -> DataFrame:
    """Estimate the nine PRB utilization decile boundaries per operator and overall (null id).

    Rank error is at most about 3 / ``sketch_size`` of the group's readings. KLL sketches are built
    per input split and merged in two stages so that no single task receives them all.
    """
    quantiles = [decile / 10 for decile in range(1, 10)]
    merged_sketch = F.kll_merge_agg_double("sketch", sketch_size).alias("sketch")
    partial_sketches = (
        readings.filter(F.isnotnull("prb_utilization"))
        .withColumn(
            "salt",
            F.pmod(F.hash(F.input_file_name(), F.input_file_block_start()), NUM_SALTS),
        )
        .groupBy("operator_id", "salt")
        .agg(F.kll_sketch_agg_double("prb_utilization", sketch_size).alias("sketch"))
    )
    return (
        partial_sketches.rollup("operator_id")
        .agg(merged_sketch)
        .withColumn("readings", F.kll_sketch_get_n_double("sketch"))
        .withColumn(
            "bounds", F.kll_sketch_get_quantile_double("sketch", F.lit(quantiles))
        )
        .select("*", F.posexplode("bounds").alias("place", "prb_bound"))
        .withColumn("percentile_no", (10 * (F.col("place") + 1)).cast("long"))
        .select("operator_id", "percentile_no", "readings", "prb_bound")
    )


def environment_quality(readings: DataFrame, environments: DataFrame) -> DataFrame:
    """Report mean RSRP, SINR, distance and most common cause per environment, lowest RSRP first."""
    mean_cols = {
        "avg_rsrp": "rsrp_proxy",
        "avg_sinr": "sinr_proxy",
        "avg_distance_km": "distance_to_tower",
    }
    partials = readings.groupBy("env_id", CAUSE_COLUMN).agg(
        F.count("*").alias("readings"), *partial_mean_columns(mean_cols.values())
    )
    return (
        rollup_means_and_mode(
            partials.join(environments, "env_id"),
            ["environment_type"],
            mean_cols,
            CAUSE_COLUMN,
        )
        .select(
            "environment_type",
            F.col("readings").alias("total_calls"),
            *[round_numeric(F.col(name)).alias(name) for name in mean_cols],
            F.col("mode").alias("most_common_cause"),
        )
        .orderBy(F.asc_nulls_last("avg_rsrp"), "environment_type")
    )


def weekday_trend(readings: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute mean SINR and PRB utilization per weekday, with the previous row's mean SINR.

    Weekdays are ordered by their lowest ``date_id``.
    """
    daily_partials = readings.groupBy("date_id").agg(
        F.count("*").alias("readings"),
        *partial_mean_columns(["sinr_proxy", "prb_utilization"]),
    )
    weekday_stats = (
        daily_partials.join(dates, "date_id")
        .groupBy("day_of_week")
        .agg(
            F.sum("readings").alias("total_readings"),
            round_numeric(finalize_mean("sinr_proxy")).alias("avg_sinr"),
            round_numeric(finalize_mean("prb_utilization")).alias("avg_prb"),
            F.min("date_id").alias("first_id"),
        )
    )
    # An unpartitioned window is safe here because there are at most seven rows.
    previous_sinr = F.lag("avg_sinr").over(Window.orderBy("first_id"))
    return (
        weekday_stats.withColumn("prev_day_sinr", previous_sinr)
        .orderBy("first_id")
        .drop("first_id")
    )


def circle_hotspots(
    readings: DataFrame, operators: DataFrame, top_n: int = 15
) -> DataFrame:
    """Return the (circle, operator) pairs with the most readings, with counts by cause."""
    counts = readings.groupBy("operator_id").agg(
        F.count("*").alias("total_issues"),
        *[
            F.count_if(F.col(CAUSE_COLUMN) == cause).alias(name)
            for cause, name in ISSUE_COLUMNS.items()
        ],
    )
    return (
        counts.join(operators, "operator_id")
        .groupBy("circle", "operator_name")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("total_issues", *ISSUE_COLUMNS.values())
            ]
        )
        .orderBy(F.desc("total_issues"), "circle", "operator_name")
        .limit(top_n)
    )

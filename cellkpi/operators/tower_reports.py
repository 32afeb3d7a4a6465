"""Tower-level reports and rollups. Readings are pre-aggregated before any shuffle to limit skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellkpi.functions.numeric import clip, round_for_comparison, min_max_scale
from cellkpi.functions.rules import call_drop_score, health_label
from cellkpi.functions.timestamps import start_of_hour
from cellkpi.operators.aggregates import (
    partial_mean_columns,
    rollup_means_and_mode,
    aggregate_as_literals,
)
from cellkpi.operators.ordering import rank_rows
from cellkpi.runtime.workspace import checkpoint
from cellkpi.schemas import CLUSTERING_MEANS, CAUSE_COLUMN


def build_scorecard(readings: DataFrame) -> DataFrame:
    """Return each tower's mean measures, most frequent cause, signal rank and health label."""
    partial_aggs = readings.groupBy("tower_id", CAUSE_COLUMN).agg(
        F.count("*").alias("readings"), *partial_mean_columns(CLUSTERING_MEANS.values())
    )
    tower_stats = rollup_means_and_mode(
        partial_aggs, ["tower_id"], CLUSTERING_MEANS, CAUSE_COLUMN
    )
    sort_keys = {
        "no_signal": F.isnull("avg_rsrp"),
        "signal": round_for_comparison(F.col("avg_rsrp")),
    }
    with_sort_keys = checkpoint(
        tower_stats.withColumnRenamed("mode", "main_cause").withColumns(sort_keys)
    )
    label = health_label(
        *[round_for_comparison(F.col(name)) for name in CLUSTERING_MEANS]
    )
    ranked = rank_rows(
        with_sort_keys, list(sort_keys), "signal_rank", spread_by="tower_id"
    )
    return ranked.drop(*sort_keys).withColumn("health_label", label)


def compute_drop_risk(readings: DataFrame) -> DataFrame:
    """Return each tower's mean and peak hourly call-drop score, scaling SINR across all towers."""
    hourly_means = checkpoint(
        readings.dropna(subset=["prb_utilization", "sinr_proxy"])
        .groupBy("tower_id", start_of_hour("ts").alias("hour_start"))
        .agg(F.avg("prb_utilization").alias("load"), F.avg("sinr_proxy").alias("sinr"))
    )
    scaled_sinr = min_max_scale(
        F.col("sinr"),
        *aggregate_as_literals(hourly_means, F.min("sinr"), F.max("sinr"))
    )
    return (
        hourly_means.withColumn("score", call_drop_score(F.col("load"), scaled_sinr))
        .groupBy("tower_id")
        .agg(
            F.count("*").alias("observed_hours"),
            F.avg("score").alias("avg_drop_prob"),
            F.max("score").alias("peak_drop_prob"),
            F.min_by("hour_start", F.struct(-F.col("score"), "hour_start")).alias(
                "peak_hour"
            ),
        )
    )


def handover_congestion_correlation(
    readings: DataFrame, towers: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation between tower handover and congestion rates per circle."""
    tower_stats = readings.groupBy("tower_id").agg(
        F.avg("handover_rate").alias("handover"),
        F.avg((F.col(CAUSE_COLUMN) == "congestion").cast("double")).alias("congestion"),
    )
    rate_cols = ("handover", "congestion")
    both_vary = F.least(
        *[
            round_for_comparison(F.min(name)) < round_for_comparison(F.max(name))
            for name in rate_cols
        ]
    )
    # ``corr`` would raise a divide-by-zero error on a constant column.
    pearson = F.try_divide(
        F.covar_pop(*rate_cols), F.stddev_pop(rate_cols[0]) * F.stddev_pop(rate_cols[1])
    )
    return (
        tower_stats.join(towers, "tower_id")
        .groupBy("circle")
        .agg(
            F.count("*").alias("towers"),
            F.avg("handover").alias("avg_handover"),
            F.avg("congestion").alias("avg_congestion_share"),
            F.when(both_vary, clip(pearson, -1, 1)).alias("correlation"),
        )
    )

"""Dashboard datasets: a denormalised extract, two maps and control charts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellkpi.functions.numeric import FLOAT_TOLERANCE
from cellkpi.operators.aggregates import partial_mean_columns, rollup_means_and_mode
from cellkpi.operators.joins import lookup_join
from cellkpi.schemas import CAUSE_COLUMN

# Dimension attributes to include in the extract, by join key.
EXTRACT_ATTRIBUTES = {
    "tower_id": ("latitude", "longitude", "radio"),
    "operator_id": ("operator_name", "circle"),
    "date_id": ("full_date", "day_of_week"),
    "env_id": ("environment_type",),
}


def denormalize_readings(
    readings: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Join dimension attributes onto every reading. ``dimensions`` maps join keys to tables."""
    joined_df = readings
    for key, attributes in EXTRACT_ATTRIBUTES.items():
        joined_df = lookup_join(
            joined_df, dimensions[key].select(key, *attributes), [key], "reading_id"
        )
    return joined_df.select(
        "reading_id",
        "tower_id",
        *[name for attributes in EXTRACT_ATTRIBUTES.values() for name in attributes],
        "rsrp_proxy",
        "sinr_proxy",
        "prb_utilization",
        CAUSE_COLUMN,
    )


def count_causes_by_tower(towers: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each tower's location and reading count per cause.

    A tower with no readings gets a single row with a count of 0.
    """
    counts = readings.groupBy("tower_id", CAUSE_COLUMN).count()
    return towers.join(counts, "tower_id", "left").select(
        "tower_id",
        CAUSE_COLUMN,
        "latitude",
        "longitude",
        "operator_name",
        "circle",
        F.zeroifnull("count").alias("readings"),
    )


def build_heatmap_grid(
    towers: DataFrame, readings: DataFrame, grid_degrees: float = 0.25
) -> DataFrame:
    """Aggregate tower count, reading count, mean RSRP and most frequent cause per grid cell.

    Towers with invalid coordinates are excluded.
    """
    grid_keys = ["grid_lat", "grid_lon"]
    binned_towers = towers.filter(
        (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    ).select(
        "tower_id",
        (F.floor(F.col("latitude") / grid_degrees) * grid_degrees).alias("grid_lat"),
        (F.floor(F.col("longitude") / grid_degrees) * grid_degrees).alias("grid_lon"),
    )
    partials = readings.groupBy("tower_id", CAUSE_COLUMN).agg(
        F.count("*").alias("readings"), *partial_mean_columns(["rsrp_proxy"])
    )
    binned_partials = binned_towers.join(partials, "tower_id")
    signal_stats = rollup_means_and_mode(
        binned_partials, grid_keys, {"avg_rsrp": "rsrp_proxy"}, CAUSE_COLUMN
    )
    return (
        binned_towers.groupBy(*grid_keys)
        .agg(F.count("*").alias("towers"))
        .join(signal_stats, grid_keys, "left")
        .fillna({"readings": 0})
        .withColumnRenamed("mode", "main_cause")
    )


def aggregate_daily_sinr(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the count and mean of non-null SINR values by ``keys`` and calendar day."""
    return (
        readings.filter(F.isnotnull("sinr_proxy"))
        .groupBy(*keys, F.to_date("ts").alias("full_date"))
        .agg(F.count("*").alias("readings"), F.avg("sinr_proxy").alias("avg_sinr"))
    )


def with_control_limits(
    period_means: DataFrame, mean_col: str, keys: Sequence[str] = (), sigmas: float = 3
) -> DataFrame:
    """Add a centre line, control limits and an ``out_of_control`` flag to each chart's means.

    Each window partition has one row per period, so it grows with the date range, not data volume.
    """
    chart_window = Window.partitionBy(*keys)
    center = F.avg(mean_col).over(chart_window)
    half_width = sigmas * F.stddev_samp(mean_col).over(chart_window)
    control_lines = {
        "center_line": center,
        "lower_limit": center - half_width,
        "upper_limit": center + half_width,
    }
    return period_means.withColumns(control_lines).withColumn(
        "out_of_control", is_outside_limits(F.col(mean_col))
    )


def is_outside_limits(mean: Column) -> Column:
    """Check whether a mean is beyond ``lower_limit`` or ``upper_limit``; false if both are null.

    The tolerance prevents floating-point error in the mean from flagging a constant series.
    """
    excess = F.greatest(F.col("lower_limit") - mean, mean - F.col("upper_limit"))
    return F.zeroifnull(excess) > FLOAT_TOLERANCE

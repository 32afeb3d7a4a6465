"""Dashboard extracts and data feeds."""

from pyspark.sql import DataFrame, SparkSession

from cellkpi.operators import dashboard
from cellkpi.runtime.workspace import Output
from cellkpi.schemas import DIMENSIONS, READINGS, TOWERS
from cellkpi.sources.csv_files import read_csv, write_csv
from cellkpi.sources.tables import read_table, read_tables


def export_dashboard_extract(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Denormalize the star schema to one row per reading and write it as CSV with headers."""
    readings, *dimensions = read_tables(spark, source, READINGS, *DIMENSIONS.values())
    extract = dashboard.denormalize_readings(
        readings, dict(zip(DIMENSIONS, dimensions))
    )
    csv_path = Output.of(spark, target, "dashboard").path("dashboard_extract.csv")
    write_csv(extract, csv_path)
    return read_csv(spark, csv_path, extract.schema)


def geo_cause_feed(spark: SparkSession, source: str) -> DataFrame:
    """Return each tower's location, operator and reading counts by cause for the map view."""
    return dashboard.count_causes_by_tower(
        *read_tables(spark, source, TOWERS, READINGS)
    )


def geo_heatmap_grid(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate towers into a 0.25-degree grid with mean signal strength and dominant cause."""
    return dashboard.build_heatmap_grid(*read_tables(spark, source, TOWERS, READINGS))


def sinr_control_chart(spark: SparkSession, source: str) -> DataFrame:
    """Compute network-wide daily mean SINR and flag days outside the 3-sigma control limits."""
    daily_sinr = dashboard.aggregate_daily_sinr(read_table(spark, source, READINGS))
    return dashboard.with_control_limits(daily_sinr, "avg_sinr")


def tower_control_charts(spark: SparkSession, source: str) -> DataFrame:
    """Build daily mean SINR control charts per tower to detect drift the network average masks."""
    daily_sinr = dashboard.aggregate_daily_sinr(
        read_table(spark, source, READINGS), ["tower_id"]
    )
    return dashboard.with_control_limits(daily_sinr, "avg_sinr", ["tower_id"])

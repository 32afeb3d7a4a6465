"""Tower-level reports."""

from pyspark.sql import DataFrame, SparkSession

from cellkpi.operators import tower_reports
from cellkpi.schemas import READINGS, TOWERS
from cellkpi.sources.tables import read_table, read_tables


def tower_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Report each tower's mean KPIs, dominant cause, network-wide signal rank and health label."""
    return tower_reports.build_scorecard(read_table(spark, source, READINGS))


def tower_drop_risk(spark: SparkSession, source: str) -> DataFrame:
    """Report each tower's mean and peak call-drop risk and the hour of the peak."""
    return tower_reports.compute_drop_risk(read_table(spark, source, READINGS))


def handover_congestion_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation between tower handover rates and congestion within each circle."""
    readings, towers = read_tables(spark, source, READINGS, TOWERS)
    return tower_reports.handover_congestion_correlation(readings, towers)

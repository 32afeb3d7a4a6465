"""Standard network-wide reports."""

from pyspark.sql import DataFrame, SparkSession

from cellkpi.operators import reports
from cellkpi.operators.aggregates import value_counts
from cellkpi.schemas import CAUSE_COLUMN, DATES, ENVIRONMENTS, OPERATORS, READINGS
from cellkpi.sources.tables import read_table, read_tables


def worst_towers(spark: SparkSession, source: str) -> DataFrame:
    """Report the 20 towers with the weakest mean signal."""
    return reports.worst_towers(read_table(spark, source, READINGS))


def operator_cause_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report degradation causes per operator as counts and percentages."""
    return reports.operator_cause_mix(*read_tables(spark, source, READINGS, OPERATORS))


def handover_vs_cause(spark: SparkSession, source: str) -> DataFrame:
    """Report degradation causes and PRB utilization for low, medium and high handover rates."""
    return reports.handover_vs_cause(read_table(spark, source, READINGS))


def most_congested_readings(spark: SparkSession, source: str) -> DataFrame:
    """Report the top 50 readings by PRB utilization, with their decile among all readings."""
    return reports.get_most_congested(read_table(spark, source, READINGS))


def environment_quality(spark: SparkSession, source: str) -> DataFrame:
    """Report signal quality, distance and the most frequent cause for each call environment."""
    return reports.environment_quality(
        *read_tables(spark, source, READINGS, ENVIRONMENTS)
    )


def weekday_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report SINR and PRB utilization by weekday, with the previous row's SINR for comparison."""
    return reports.weekday_trend(*read_tables(spark, source, READINGS, DATES))


def circle_hotspots(spark: SparkSession, source: str) -> DataFrame:
    """Report the 15 (circle, operator) pairs with the most degraded readings, split by cause."""
    return reports.circle_hotspots(*read_tables(spark, source, READINGS, OPERATORS))


def cause_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count readings by cause to show class imbalance."""
    return value_counts(read_table(spark, source, READINGS), CAUSE_COLUMN)


def congestion_deciles(spark: SparkSession, source: str) -> DataFrame:
    """Compute each reading's exact rank and decile by descending PRB utilization."""
    return reports.compute_congestion_deciles(read_table(spark, source, READINGS))


def approx_congestion_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Estimate PRB utilization decile boundaries per operator and overall (null operator ID)."""
    return reports.estimate_congestion_bounds(read_table(spark, source, READINGS))

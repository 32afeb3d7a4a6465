"""Jobs that analyze user mobility and handovers between serving towers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.operators import handovers
from cellkpi.operators.aggregates import estimate_distinct_count
from cellkpi.operators.calls import parse_valid_call_times
from cellkpi.schemas import CALLS
from cellkpi.sources.tables import read_table


def handover_flags(spark: SparkSession, source: str) -> DataFrame:
    """Flag calls whose serving tower differs from that of the user's previous call."""
    calls = read_table(spark, source, CALLS)
    return handovers.flag_handovers(
        parse_valid_call_times(calls), at_most=calls.count()
    )


def user_handover_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's handover rate, including their first call in the denominator."""
    calls = read_table(spark, source, CALLS)
    return handovers.handover_rates(
        parse_valid_call_times(calls), at_most=calls.count()
    )


def handover_tower_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate handover counts and signal changes by tower pair."""
    calls = read_table(spark, source, CALLS)
    return handovers.aggregate_tower_pairs(
        parse_valid_call_times(calls), at_most=calls.count()
    )


def approx_users_per_tower(spark: SparkSession, source: str) -> DataFrame:
    """Return the call count and approximate distinct user count for each serving tower."""
    return (
        parse_valid_call_times(read_table(spark, source, CALLS))
        .filter(F.isnotnull("source_tower_id"))
        .groupBy("source_tower_id")
        .agg(
            F.count("*").alias("call_count"),
            estimate_distinct_count("user_id").alias("approx_users"),
        )
    )

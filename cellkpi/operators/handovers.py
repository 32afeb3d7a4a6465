"""Detect tower handovers between a user's consecutive calls.

Input calls must have parsed timestamps. They are ordered by time, then by ``src_ord``, and one
user's calls may span many partitions. ``at_most`` is an optional upper bound on the call count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellkpi.functions.missing import nan_to_null
from cellkpi.operators.ordering import with_previous

CALL_ORDER = ("ts", "src_ord")


def is_handover(tower: Column, previous_tower: Column) -> Column:
    """Return 0 if both towers are non-null and equal, else 1. A first call counts as a handover."""
    return F.when(tower == previous_tower, 0).otherwise(1).cast("long")


def flag_handovers(calls: DataFrame, at_most: int | None = None) -> DataFrame:
    """Return the previous tower and an ``is_handover`` flag for each call with a non-null user."""
    previous_tower = F.col("previous.source_tower_id")
    return _with_previous_call(calls, ["source_tower_id"], at_most).select(
        "src_ord",
        "user_id",
        "ts",
        "source_tower_id",
        previous_tower.alias("prev_tower_id"),
        is_handover(F.col("source_tower_id"), previous_tower).alias("is_handover"),
    )


def handover_rates(calls: DataFrame, at_most: int | None = None) -> DataFrame:
    """Compute the call count, handover count and handover rate per user."""
    return (
        flag_handovers(calls, at_most)
        .groupBy("user_id")
        .agg(F.count("*").alias("call_count"), F.sum("is_handover").alias("handovers"))
        .withColumn("handover_rate", F.col("handovers") / F.col("call_count"))
    )


def aggregate_tower_pairs(calls: DataFrame, at_most: int | None = None) -> DataFrame:
    """Aggregate handovers, users and mean signal change per directed pair of non-null towers."""
    calls = calls.withColumn("signal_dbm", nan_to_null("signal_dbm"))
    from_tower = F.col("previous.source_tower_id")
    to_tower = F.col("source_tower_id")
    return (
        _with_previous_call(calls, ["source_tower_id", "signal_dbm"], at_most)
        .filter(from_tower != to_tower)
        .groupBy(from_tower.alias("from_tower_id"), to_tower.alias("to_tower_id"))
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("user_id").alias("user_count"),
            F.avg(F.col("signal_dbm") - F.col("previous.signal_dbm")).alias(
                "avg_signal_change"
            ),
        )
    )


def _with_previous_call(
    calls: DataFrame, value_cols: Sequence[str], at_most: int | None
) -> DataFrame:
    user_calls = calls.filter(F.col("user_id").isNotNull())
    return with_previous(user_calls, ["user_id"], CALL_ORDER, value_cols, at_most)

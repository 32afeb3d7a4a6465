"""Jobs that compute individual fact table features for inspection without a full build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.functions.rules import cause_rule, degradation_cause
from cellkpi.operators import calls
from cellkpi.operators.star import dim_operator
from cellkpi.operators.towers import dim_tower
from cellkpi.plans.star.towers import read_listings
from cellkpi.runtime.workspace import checkpoint
from cellkpi.schemas import (
    CALLS_WITH_TRACES,
    CAUSE_COLUMN,
    OPERATOR_CODES,
    READINGS,
    RF_SIGNALS,
)
from cellkpi.sources.tables import read_table


def sample_call_bandwidth(spark: SparkSession, source: str) -> DataFrame:
    """Sample a bandwidth for each timestamped call from the distribution in the RF readings."""
    imputed = calls.with_bandwidth(
        _read_timestamped_calls(spark, source), read_table(spark, source, RF_SIGNALS)
    )
    return imputed.select("src_ord", "donor_mean", "donor_stddev", "bandwidth")


def draw_interference_types(spark: SparkSession, source: str) -> DataFrame:
    """Sample an interference type per timestamped call, weighted by its share of RF readings."""
    rf_signals = read_table(spark, source, RF_SIGNALS)
    imputed = calls.with_interference(
        _read_timestamped_calls(spark, source), rf_signals
    )
    return imputed.select("src_ord", "interference_type")


def assign_call_towers(spark: SparkSession, source: str) -> DataFrame:
    """Assign each timestamped call a sampled tower and its operator; the sources lack a join key."""
    towers = dim_tower(
        read_listings(spark, source), read_table(spark, source, OPERATOR_CODES)
    )
    towers = checkpoint(towers.select("tower_id", "operator_name", "circle"))
    assigned_calls = calls.with_tower(
        _read_timestamped_calls(spark, source), towers, dim_operator(towers)
    )
    return assigned_calls.select("src_ord", "tower_id", "operator_id")


def estimate_prb_utilization(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each timestamped call's PRB utilization from its duration and sampled bandwidth."""
    imputed = calls.with_bandwidth(
        _read_timestamped_calls(spark, source), read_table(spark, source, RF_SIGNALS)
    )
    return calls.with_prb_utilization(imputed).select(
        "src_ord", "duration_load", "bandwidth", "prb_utilization"
    )


def label_degradation_causes(spark: SparkSession, source: str) -> DataFrame:
    """Apply the cause rules to each stored reading and flag mismatches with the stored label."""
    return read_table(spark, source, READINGS).select(
        "reading_id",
        cause_rule().cast("long").alias("rule_no"),
        degradation_cause().alias("rule_cause"),
        (F.col("rule_cause") != F.col(CAUSE_COLUMN)).alias("label_differs"),
    )


def _read_timestamped_calls(spark: SparkSession, source: str) -> DataFrame:
    return calls.parse_valid_call_times(read_table(spark, source, CALLS_WITH_TRACES))

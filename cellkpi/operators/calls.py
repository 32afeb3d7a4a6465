"""Timestamp parsing, cleaning and sampling-based feature imputation for raw call records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellkpi.functions.draws import SEED
from cellkpi.functions.free_form_times import infer_timestamp
from cellkpi.functions.missing import nan_to_null
from cellkpi.functions.numeric import clip
from cellkpi.functions.reuse import prevent_filter_pushdown
from cellkpi.functions.rules import NO_INTERFERENCE
from cellkpi.functions.timestamps import parse_timestamp
from cellkpi.operators.aggregates import aggregate_as_literals, value_counts
from cellkpi.operators.impute import impute_category, impute_foreign_key, impute_numeric
from cellkpi.operators.joins import lookup_join
from cellkpi.runtime.workspace import checkpoint
from cellkpi.schemas import TRACE_FIELDS

# Minimum and maximum channel bandwidth in Hz, and the maximum percentage points that call duration
# and low bandwidth each contribute to PRB utilisation.
BANDWIDTH_BOUNDS = (50_000, 20_000_000)
DURATION_POINTS = 70
BANDWIDTH_POINTS = 30

# Maps each raw measure column to its warehouse column name.
MEASURE_NAMES = {
    "signal_dbm": "rsrp_proxy",
    "snr": "sinr_proxy",
    "call_duration": "call_duration",
    "distance_to_tower": "distance_to_tower",
    "attenuation": "attenuation",
}


def parse_valid_call_times(calls: DataFrame, guess_formats: bool = False) -> DataFrame:
    """Parse ``ts`` using known or, optionally, inferred formats and drop unparseable calls."""
    timestamp = parse_timestamp("ts_text")
    if guess_formats:
        timestamp = F.coalesce(timestamp, infer_timestamp("ts_text")["ts"])
    return calls.withColumn("ts", prevent_filter_pushdown(timestamp)).filter(
        F.isnotnull("ts")
    )


def infer_timestamps(calls: DataFrame) -> DataFrame:
    """Add ``ts``, its ``parse_method`` and, for inferred formats, the ``guessed_order``.

    The parse method is ``listed``, ``guessed`` or ``unreadable``.
    """
    is_known_format = F.isnotnull("_listed")
    is_inferred = F.isnotnull("_guess.ts")
    parse_method = (
        F.when(is_known_format, "listed")
        .when(is_inferred, "guessed")
        .otherwise("unreadable")
    )
    return (
        calls.withColumn("_listed", parse_timestamp("ts_text"))
        .withColumn("_guess", F.when(~is_known_format, infer_timestamp("ts_text")))
        .select(
            *calls.columns,
            F.coalesce("_listed", "_guess.ts").alias("ts"),
            parse_method.alias("parse_method"),
            F.when(is_inferred, F.col("_guess.order")).alias("guessed_order"),
        )
    )


def with_warehouse_names(calls: DataFrame) -> DataFrame:
    """Add the measures under their warehouse names, converting NaN to null."""
    return calls.withColumns(
        {name: nan_to_null(raw_name) for raw_name, name in MEASURE_NAMES.items()}
    )


def clean(calls: DataFrame, guess_formats: bool = False) -> DataFrame:
    """Keep calls with valid timestamps and rename their measures to the warehouse names.

    NaN measures become null, and any trace columns are preserved.
    """
    return with_warehouse_names(parse_valid_call_times(calls, guess_formats)).select(
        "src_ord",
        "ts",
        "user_id",
        "source_tower_id",
        *MEASURE_NAMES.values(),
        "environment_type",
        "call_type",
        "call_direction",
        *[name for name in TRACE_FIELDS if name in calls.columns],
    )


def impute_trace_columns(
    calls: DataFrame, rf_signals: DataFrame, towers: DataFrame, seed: int = SEED
) -> DataFrame:
    """Impute missing tower, bandwidth and interference values by sampling, and flag them.

    Existing values are kept, even if implausible. Missing values stay null if there are no donors.
    """
    flagged_df = calls.select(
        "*",
        F.isnull("tower_id").alias("tower_drawn"),
        nan_to_null("bandwidth").isNull().alias("bandwidth_drawn"),
        F.isnull("interference_type").alias("type_drawn"),
    )
    imputed_df = with_bandwidth(flagged_df, rf_signals, seed).select(
        *flagged_df.columns
    )
    imputed_df = impute_foreign_key(imputed_df, towers, "tower_id", "src_ord", seed)
    donor_df = _interference_types(rf_signals)
    return impute_category(imputed_df, donor_df, "interference_type", "src_ord", seed)


def interference_shares(rf_signals: DataFrame) -> DataFrame:
    """Return the reading count and ``type_share`` of each interference type."""
    counts = value_counts(_interference_types(rf_signals), "interference_type")
    return counts.withColumnRenamed("share", "type_share")


def with_interference(
    calls: DataFrame, rf_signals: DataFrame, seed: int = SEED
) -> DataFrame:
    """Add an ``interference_type``, sampled in proportion to its frequency in the RF readings."""
    donor_df = _interference_types(rf_signals)
    imputed_df = impute_category(calls, donor_df, "interference_type", "src_ord", seed)
    return imputed_df.fillna({"interference_type": NO_INTERFERENCE})


def with_bandwidth(
    calls: DataFrame, rf_signals: DataFrame, seed: int = SEED
) -> DataFrame:
    """Add a ``bandwidth``, sampled from the bandwidth distribution of the RF readings."""
    return impute_numeric(
        calls, rf_signals, "bandwidth", "src_ord", BANDWIDTH_BOUNDS, seed
    )


def with_prb_utilization(calls: DataFrame) -> DataFrame:
    """Add ``prb_utilization``, which is highest for long calls on low-bandwidth channels.

    Duration and bandwidth are normalised by their maximums across all calls.
    """
    duration = nan_to_null("call_duration")
    bandwidth = F.col("bandwidth")
    max_duration, max_bandwidth = aggregate_as_literals(
        calls, F.max(duration), F.max(bandwidth)
    )
    scaled_df = calls.withColumns(
        {
            "duration_load": F.try_divide(DURATION_POINTS * duration, max_duration),
            "_channel_load": BANDWIDTH_POINTS
            * (1 - F.try_divide(bandwidth, max_bandwidth)),
        }
    )
    utilization = clip(F.col("duration_load") + F.col("_channel_load"), 0, 100)
    return scaled_df.withColumn("prb_utilization", utilization).drop("_channel_load")


def with_tower(
    calls: DataFrame, towers: DataFrame, operators: DataFrame, seed: int = SEED
) -> DataFrame:
    """Add ``tower_id``, sampled uniformly where missing, and that tower's ``operator_id``."""
    imputed_df = impute_foreign_key(calls, towers, "tower_id", "src_ord", seed)
    return with_operator(imputed_df, towers, operators)


def with_operator(
    calls: DataFrame, towers: DataFrame, operators: DataFrame
) -> DataFrame:
    """Add the ``operator_id`` of each call's ``tower_id``; null if there is no such tower."""
    tower_operators = lookup_join(
        towers, operators, ["operator_name", "circle"], spread_by="tower_id"
    )
    tower_operators = checkpoint(tower_operators.select("tower_id", "operator_id"))
    return lookup_join(calls, tower_operators, ["tower_id"], spread_by="src_ord")


def _interference_types(rf_signals: DataFrame) -> DataFrame:
    return rf_signals.select("interference_type").fillna(NO_INTERFERENCE)

"""Hourly load and SINR time series, and the sliding windows used to train the forecaster.

There is one series per value of ``keys``. A single reading with a wrong year makes a series
millions of hours long, so no task holds an entire series: gap filling and windowing are partitioned
by time block, and series-level statistics are aggregated and joined back.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellkpi.functions.numeric import min_max_scale, integer_divide
from cellkpi.functions.rules import call_drop_score
from cellkpi.functions.timestamps import add_hours, hours_between, start_of_hour
from cellkpi.operators.aggregates import partial_mean_columns, finalize_mean
from cellkpi.operators.joins import lookup_join
from cellkpi.runtime.partitions import get_shuffle_partitions
from cellkpi.runtime.workspace import checkpoint

BLOCK_HOURS = 4_096

# A series is suspect if it spans over a year and less than this fraction of its hours has readings.
SUSPECT_SPAN_HOURS = 366 * 24
SUSPECT_COVERAGE = 0.1

LOOKBACK_HOURS = 24
HORIZON_HOURS = 24

HOURLY_MEASURES = ("prb_utilization", "sinr_proxy")

# The forecaster's input features, in order, mapped to their unscaled source columns.
SCALED_COLUMNS = {
    "scaled_prb": "prb_utilization",
    "scaled_sinr": "sinr_proxy",
    "scaled_drop": "call_drop_prob",
}


def hourly_series(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resample each series to hourly mean load and SINR, from its first reading to its last.

    Missing values are imputed with the series' hour-of-day mean, falling back to its overall mean.
    """
    mean_exprs = [F.avg(name).alias(name) for name in HOURLY_MEASURES]
    by_hour = readings.groupBy(*keys, _hour_number("ts").alias("hour"))
    observed = checkpoint(by_hour.agg(F.count("*").alias("readings"), *mean_exprs))
    seasonal_means = checkpoint(_compute_seasonal_means(observed, keys))
    first_hour = F.col("first_hour")
    last_hour = F.col("last_hour")
    block_starts = (
        seasonal_means.withColumn(
            "block", F.explode(F.sequence(_block(first_hour), _block(last_hour)))
        )
        .select(
            *keys, F.greatest(first_hour, F.col("block") * BLOCK_HOURS).alias("hour")
        )
        .withColumn("readings", F.lit(0).cast("long"))
    )
    anchors = observed.unionByName(block_starts, allowMissingColumns=True)
    anchors = lookup_join(anchors, seasonal_means, keys, spread_by="hour").withColumn(
        "block", _block(F.col("hour"))
    )

    next_anchor = F.lead("hour").over(
        Window.partitionBy(*keys, "block").orderBy("hour", "readings")
    )
    block_end = F.least((F.col("block") + 1) * BLOCK_HOURS, last_hour + 1)
    is_anchor = F.col("each") == F.col("hour")
    observed_values = {name: F.when(is_anchor, F.col(name)) for name in HOURLY_MEASURES}
    imputed_values = [
        F.coalesce(
            value, F.col(f"{name}_by_hour")[F.col("each") % 24], f"{name}_mean"
        ).alias(name)
        for name, value in observed_values.items()
    ]
    return (
        _repartition_by_block(anchors, keys)
        .withColumn("until", F.coalesce(next_anchor, block_end))
        .filter(F.col("until") > F.col("hour"))
        .withColumn("each", F.explode(F.sequence("hour", F.col("until") - 1)))
        .select(
            *keys,
            add_hours(_origin(), F.col("each")).alias("hour_start"),
            F.when(is_anchor, F.col("readings")).otherwise(0).alias("readings"),
            *imputed_values,
            F.greatest(*map(F.isnull, observed_values.values())).alias("is_filled"),
        )
    )


def compute_series_spans(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' time range and observed hour count, flagging likely date outliers."""
    span_hours = hours_between("first_hour", "last_hour") + 1
    is_sparse = F.col("observed_hours") < SUSPECT_COVERAGE * span_hours
    return (
        readings.withColumn("hour", start_of_hour("ts"))
        .groupBy(*keys)
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.count_distinct("hour").alias("observed_hours"),
        )
        .withColumn("is_suspect", (span_hours > SUSPECT_SPAN_HOURS) & is_sparse)
    )


def _origin() -> Column:
    return F.lit("0001-01-01").cast("timestamp_ntz")


def _hour_number(timestamp: Column | str) -> Column:
    return hours_between(_origin(), timestamp).cast("long")


def _block(hour_number: Column) -> Column:
    return integer_divide(hour_number, BLOCK_HOURS)


def _repartition_by_block(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition with an explicit count so Spark won't coalesce small partitions before explode."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys, "block")


def _compute_seasonal_means(observed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' first and last hour, and each measure's hour-of-day and overall means."""
    span_exprs = F.min("first_hour").alias("first_hour"), F.max("last_hour").alias(
        "last_hour"
    )
    by_hour_of_day = (
        observed.withColumns({"first_hour": F.col("hour"), "last_hour": F.col("hour")})
        .groupBy(*keys, (F.col("hour") % 24).alias("hour_of_day"))
        .agg(*span_exprs, *partial_mean_columns(HOURLY_MEASURES))
    )
    mean_exprs = []
    for name in HOURLY_MEASURES:
        entry = F.struct("hour_of_day", F.try_divide(f"{name}_sum", f"{name}_count"))
        mean_exprs.append(
            F.map_from_entries(F.collect_list(entry)).alias(f"{name}_by_hour")
        )
        mean_exprs.append(finalize_mean(name).alias(f"{name}_mean"))
    return by_hour_of_day.groupBy(*keys).agg(*span_exprs, *mean_exprs)


def _with_series_aggregates(
    rows: DataFrame, keys: Sequence[str], index_col: str, **agg_exprs: Column
) -> DataFrame:
    """Join series-level aggregates onto each row. ``index_col`` identifies a row within a series."""
    series_stats = rows.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return lookup_join(rows, checkpoint(series_stats), keys, spread_by=index_col)


def with_call_drop_score(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``call_drop_prob``, using SINR min-max scaled within each series."""
    scaled = minmax_scale(series, {"_sinr": "sinr_proxy"}, keys)
    score = call_drop_score(F.col("prb_utilization"), F.col("_sinr"))
    return scaled.withColumn("call_drop_prob", score).drop("_sinr")


def minmax_scale(
    series: DataFrame,
    columns: Mapping[str, str],
    keys: Sequence[str],
    fit_on: Column | None = None,
) -> DataFrame:
    """Add measures scaled to [0, 1] per series. ``columns`` maps output names to input columns.

    If ``fit_on`` is given, the min and max are fitted only on rows matching that condition.
    """
    range_exprs, scaled_exprs = {}, {}
    for name, measure in columns.items():
        value = F.col(measure)
        min_col = f"_lowest_{name}"
        max_col = f"_highest_{name}"
        fit_value = value if fit_on is None else F.when(fit_on, value)
        range_exprs |= {min_col: F.min(fit_value), max_col: F.max(fit_value)}
        scaled_exprs[name] = min_max_scale(value, F.col(min_col), F.col(max_col))
    return (
        _with_series_aggregates(series, keys, "hour_start", **range_exprs)
        .withColumns(scaled_exprs)
        .drop(*range_exprs)
    )


def build_scaled_series(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hourly load, SINR and call-drop score of each series, scaled to [0, 1]."""
    scored = with_call_drop_score(hourly_series(readings, keys), keys)
    return minmax_scale(scored, SCALED_COLUMNS, keys).select(
        *keys, "hour_start", *SCALED_COLUMNS
    )


def sequence_windows(
    scaled: DataFrame,
    keys: Sequence[str],
    lookback: int = LOOKBACK_HOURS,
    horizon: int = HORIZON_HOURS,
    drop_last: bool = True,
) -> DataFrame:
    """Build sliding windows of ``lookback`` hours, each targeting the score ``horizon`` hours later.

    With ``drop_last``, a series' final hour, which is usually incomplete, is never a target.
    """
    target_offset = lookback + horizon - 1
    hour = _hour_number("hour_start")
    dependent_blocks = F.explode(F.sequence(_block(hour), _block(hour + target_offset)))
    block_window = Window.partitionBy(*keys, "block").orderBy("hour_start")
    history = F.collect_list(F.array(*SCALED_COLUMNS)).over(
        block_window.rowsBetween(-target_offset, -horizon)
    )
    is_target = (F.col("hour_no") >= target_offset) & (
        F.col("hours_left") >= int(drop_last)
    )
    return (
        _repartition_by_block(
            _index_complete_series(scaled, keys).withColumn("block", dependent_blocks),
            keys,
        )
        .withColumn("history", history)
        .filter(is_target & (F.col("block") == _block(hour)))
        .select(
            *keys,
            (F.col("hour_no") - target_offset).alias("window_no"),
            add_hours("hour_start", -target_offset).alias("start_hour"),
            F.col("hour_start").alias("target_hour"),
            "history",
            F.col("scaled_drop").alias("target"),
        )
    )


def get_latest_windows(
    scaled: DataFrame,
    keys: Sequence[str],
    lookback: int = LOOKBACK_HOURS,
    horizon: int = HORIZON_HOURS,
) -> DataFrame:
    """Return input windows for the next ``horizon`` hours of each series that can fill them all."""
    required_hours = lookback + horizon - 1
    lookback_window = (
        Window.partitionBy(*keys).orderBy("hour_start").rowsBetween(1 - lookback, 0)
    )
    has_enough_history = F.col("hour_no") + F.col("hours_left") + 1 >= required_hours
    return (
        _index_complete_series(scaled, keys)
        .filter((F.col("hours_left") < required_hours) & has_enough_history)
        .withColumn(
            "history", F.collect_list(F.array(*SCALED_COLUMNS)).over(lookback_window)
        )
        .filter(F.col("hours_left") < horizon)
        .select(
            *keys,
            (horizon - F.col("hours_left")).alias("hours_ahead"),
            add_hours("hour_start", horizon).alias("target_hour"),
            F.col("scaled_drop").alias("previous_day"),
            "history",
        )
    )


def _index_complete_series(scaled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop series that contain nulls, and add a zero-based ``hour_no`` and ``hours_left``."""
    hour = _hour_number("hour_start")
    has_nulls = F.bool_or(F.greatest(*map(F.isnull, SCALED_COLUMNS)))
    agg_exprs = {"first": F.min(hour), "last": F.max(hour), "has_nulls": has_nulls}
    return (
        _with_series_aggregates(scaled, keys, "hour_start", **agg_exprs)
        .filter(~F.col("has_nulls"))
        .withColumns(
            {"hour_no": hour - F.col("first"), "hours_left": F.col("last") - hour}
        )
    )


def chronological_split(
    windows: DataFrame, keys: Sequence[str], train_fraction: float = 0.8
) -> DataFrame:
    """Add ``split_name``: train for the first ``train_fraction`` of each series, rounded down."""
    fraction = Fraction(str(train_fraction))
    train_count = integer_divide(
        F.count("*") * fraction.numerator, fraction.denominator
    )
    split_name = F.when(F.col("window_no") < F.col("_quota"), "train").otherwise("test")
    with_train_count = _with_series_aggregates(
        windows, keys, "window_no", _quota=train_count
    )
    return with_train_count.withColumn("split_name", split_name).drop("_quota")


def build_train_test_windows(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resample, scale and window the readings, then split the windows into train and test sets."""
    return chronological_split(
        sequence_windows(build_scaled_series(readings, keys), keys), keys
    )


def compute_baseline_forecasts(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the previous-day and training-mean baseline predictions for each test window."""
    is_train = F.col("split_name") == "train"
    training_mean = F.avg(F.when(is_train, F.col("target")))
    return (
        _with_series_aggregates(windows, keys, "window_no", training_mean=training_mean)
        .withColumn("previous_day", F.element_at(F.element_at("history", -1), -1))
        .filter(~is_train & F.isnotnull("training_mean"))
        .unpivot(
            [*keys, "target"],
            ["previous_day", "training_mean"],
            "baseline",
            "predicted",
        )
    )

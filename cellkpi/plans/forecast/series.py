"""Jobs that transform readings into forecasting windows, with one series per ``operator_id``."""

from pyspark.sql import DataFrame, SparkSession

from cellkpi.ml.metrics import forecast_errors
from cellkpi.operators import timeseries
from cellkpi.schemas import READINGS
from cellkpi.sources.tables import read_table

OPERATOR_SERIES_KEYS = ("operator_id",)


def hourly_series(spark: SparkSession, source: str) -> DataFrame:
    """Resample each operator's readings to hourly mean load and SINR, with gaps filled."""
    return timeseries.hourly_series(
        read_table(spark, source, READINGS), OPERATOR_SERIES_KEYS
    )


def call_drop_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each operator's hourly call-drop risk score."""
    scored = timeseries.with_call_drop_score(
        hourly_series(spark, source), OPERATOR_SERIES_KEYS
    )
    return scored.drop("readings", "is_filled")


def scale_series(spark: SparkSession, source: str) -> DataFrame:
    """Min-max scale each operator's hourly load, SINR and call-drop score to [0, 1]."""
    return timeseries.build_scaled_series(
        read_table(spark, source, READINGS), OPERATOR_SERIES_KEYS
    )


def sequence_windows(spark: SparkSession, source: str) -> DataFrame:
    """Build 24-hour sliding windows over each scaled series, targeting the score 24 hours later."""
    return timeseries.sequence_windows(
        scale_series(spark, source), OPERATOR_SERIES_KEYS
    )


def chronological_split(spark: SparkSession, source: str) -> DataFrame:
    """Assign the first 80% of each operator's windows to train and the rest to test."""
    windows = timeseries.build_train_test_windows(
        read_table(spark, source, READINGS), OPERATOR_SERIES_KEYS
    )
    return windows.drop("start_hour", "history")


def forecast_baseline_errors(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-operator test errors for the previous-day and training-mean baselines."""
    windows = timeseries.build_train_test_windows(
        read_table(spark, source, READINGS), OPERATOR_SERIES_KEYS
    )
    return (
        timeseries.compute_baseline_forecasts(windows, OPERATOR_SERIES_KEYS)
        .groupBy(*OPERATOR_SERIES_KEYS, "baseline")
        .agg(*forecast_errors("target", "predicted"))
    )

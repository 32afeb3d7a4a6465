"""Training and inference jobs for the call-drop forecasters. Scores are in scaled units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.ml.forecaster import (
    Forecaster,
    TrainingConfig,
    load_epochs,
    loss_history,
    save_epochs,
    train_forecaster,
)
from cellkpi.ml.metrics import forecast_errors
from cellkpi.operators.timeseries import (
    get_latest_windows,
    compute_series_spans,
    build_train_test_windows,
)
from cellkpi.plans.forecast.series import OPERATOR_SERIES_KEYS, scale_series
from cellkpi.plans.models import ModelStore
from cellkpi.runtime.partitions import ensure_parallelism
from cellkpi.runtime.workspace import Output, checkpoint
from cellkpi.schemas import READINGS
from cellkpi.sources.tables import read_table

NETWORK_SERIES_KEYS = ("series",)

NETWORK_FORECASTER_STORE = ModelStore("network_forecaster", "forecaster")
OPERATOR_FORECASTER_STORE = ModelStore("operator_forecaster", "forecaster")


def train_drop_forecaster(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train and evaluate the day-ahead forecaster for network-wide call-drop risk.

    Returns the actual and predicted score for each held-out hour. The model is saved as
    ``forecaster``, along with the ``loss_history``, ``test_errors`` and ``series_spans`` reports.
    """
    output = NETWORK_FORECASTER_STORE.new_run(spark, source, target)
    readings = _read_network_series(spark, source)
    return _train_and_test(readings, NETWORK_SERIES_KEYS, settings, output).drop(
        *NETWORK_SERIES_KEYS
    )


def train_operator_forecaster(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: TrainingConfig = TrainingConfig(batch=128, shards=8),
) -> DataFrame:
    """Train one day-ahead forecaster on all operators' series and evaluate it on each.

    Produces the same outputs as ``train_drop_forecaster``, keyed by ``operator_id``.
    """
    output = OPERATOR_FORECASTER_STORE.new_run(spark, source, target)
    return _train_and_test(
        read_table(spark, source, READINGS), OPERATOR_SERIES_KEYS, settings, output
    )


def forecast_next_day(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Forecast each operator's call-drop risk for the 24 hours after its last reading.

    The operator forecaster is trained first if none is saved. Writes ``next_day_forecasts``.
    """
    run = OPERATOR_FORECASTER_STORE.trained(
        spark, source, target, train_operator_forecaster
    )
    windows = get_latest_windows(scale_series(spark, source), OPERATOR_SERIES_KEYS)
    forecasts = Forecaster.load(run).forecast(windows).drop("history")
    return Output.of(spark, target, "forecasts").table("next_day_forecasts", forecasts)


def forecast_loss_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the network-wide forecaster's learning curve: training and test loss per epoch.

    Each epoch's saved model is evaluated on the held-out hours of the source's readings, which
    may be newer than its training data. The forecaster is trained first if none is saved.
    """
    run = NETWORK_FORECASTER_STORE.trained(spark, source, target, train_drop_forecaster)
    windows = build_train_test_windows(
        _read_network_series(spark, source), NETWORK_SERIES_KEYS
    )
    return loss_history(load_epochs(run), windows.filter(F.col("split_name") == "test"))


def _read_network_series(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, READINGS).withColumn("series", F.lit("network"))


def _train_and_test(
    readings: DataFrame, keys: tuple[str, ...], settings: TrainingConfig, output: Output
) -> DataFrame:
    windows = checkpoint(build_train_test_windows(readings, keys))
    is_train = F.col("split_name") == "train"
    epochs = train_forecaster(windows.filter(is_train), [*keys, "window_no"], settings)
    forecaster = epochs[-1].forecaster if epochs else Forecaster.untrained()
    test_windows = ensure_parallelism(windows.filter(~is_train))
    forecasts = output.table(
        "test_forecasts",
        forecaster.forecast(test_windows).select(
            *keys, "target_hour", F.col("target").alias("actual"), "predicted"
        ),
    )
    output.reports(
        loss_history=loss_history(epochs, test_windows),
        test_errors=forecasts.agg(*forecast_errors("actual", "predicted")),
        series_spans=compute_series_spans(readings, keys),
    )
    save_epochs(output, epochs)
    forecaster.save(output)
    return forecasts

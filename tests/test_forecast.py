"""Test sequence windows, LSTM gradients and forecast accuracy on held-out data."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellkpi.ml import forecaster, lstm
from cellkpi.ml.forecaster import Forecaster, TrainingConfig
from cellkpi.operators import timeseries
from cellkpi.plans.forecast import series, training
from cellkpi.runtime.workspace import Output
from cellkpi.schemas import READINGS
from cellkpi.sources.tables import read_table
from cellkpi.statements import load_statement
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    connect_duckdb,
    collect_tuples,
    write_readings,
)

START_TIME = datetime(2024, 3, 1)


def make_daily_seasonal_readings(num_hours: int, operator_id: int = 1) -> list[dict]:
    """Generate hourly readings whose PRB utilization follows a 24-hour sine wave."""
    return [
        {
            "operator_id": operator_id,
            "ts": START_TIME + timedelta(hours=hour),
            "prb_utilization": 50 + 40 * math.sin(hour * math.tau / 24),
        }
        for hour in range(num_hours)
    ]


def relative_mae(forecasts, split) -> float:
    """Return the forecast MAE divided by the MAE of a baseline that predicts the training mean."""
    training_mean = split.target[split.split_name == "train"].mean()
    mae = (forecasts.actual - forecasts.predicted).abs().mean()
    return mae / (forecasts.actual - training_mean).abs().mean()


def test_chronological_split_window_counts(spark, tmp_path):
    source = write_readings(
        tmp_path,
        make_daily_seasonal_readings(720)
        + make_daily_seasonal_readings(49, 2)
        + make_daily_seasonal_readings(48, 3),
    )
    split = series.chronological_split(spark, source)
    counts = collect_tuples(split.groupBy("operator_id", "split_name").count())
    assert sorted(counts) == [(1, "test", 135), (1, "train", 537), (2, "test", 1)]
    assert min(row.target_hour for row in split.collect()) == START_TIME + timedelta(
        hours=47
    )


def test_constant_feature_scales_to_zero_across_gaps(spark, tmp_path):
    records = [
        {"ts": START_TIME + timedelta(hours=5 * n), "sinr_proxy": 0.1}
        for n in range(30)
    ]
    scaled = series.scale_series(
        spark, write_readings(tmp_path, records + records[:9] * 2)
    )
    assert {row[2:] for row in collect_tuples(scaled)} == {(0, 0, 0)}


def test_minmax_scale_can_fit_on_subset(spark):
    hourly_df = spark.range(5).selectExpr("id", "id AS hour_start", "'a' AS series")
    scaled = timeseries.minmax_scale(
        hourly_df, {"scaled": "id"}, ["series"], fit_on=F.col("id") <= 2
    )
    assert sorted(row.scaled for row in scaled.collect()) == [0, 0.5, 1, 1.5, 2]


@pytest.mark.parametrize("name", ["hourly_series", "sequence_windows"])
@pytest.mark.parametrize("block_hours", [7, 100])
def test_results_are_independent_of_block_size(
    spark, awkward_data, monkeypatch, name, block_hours
):
    monkeypatch.setattr(timeseries, "BLOCK_HOURS", block_hours)
    assert_matches_statement(
        getattr(series, name)(spark, awkward_data), name, awkward_data
    )


def test_outlier_timestamp_is_flagged_and_does_not_skew_partitions(spark, tmp_path):
    outlier = {"ts": START_TIME + timedelta(hours=200_000)}
    source = write_readings(
        tmp_path,
        [
            *make_daily_seasonal_readings(100),
            outlier,
            *make_daily_seasonal_readings(30, 2),
        ],
    )
    windows = series.sequence_windows(spark, source)
    partition_counts = windows.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.size("history") == 24)
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 200_001 - 48 and max(sizes) < sum(sizes) / 3
    spans = timeseries.compute_series_spans(
        read_table(spark, source, READINGS), ["operator_id"]
    )
    assert sorted(row[-2:] for row in collect_tuples(spans)) == [
        (30, False),
        (101, True),
    ]


@pytest.mark.parametrize("size", [40, 2_000])
def test_shard_count_is_fixed_and_steps_scale_with_window_count(
    spark, size, monkeypatch
):
    original_average_epoch = forecaster._average_epoch
    calls = []

    def average_epoch_spy(shards, state, batch_size):
        calls.append((shards.rdd.getNumPartitions(), state.steps))
        return original_average_epoch(shards, state, batch_size)

    monkeypatch.setattr(forecaster, "_average_epoch", average_epoch_spy)
    history_expr = "array_repeat(array(0.1D, 0.2D, 0.3D), 24) AS history"
    windows = spark.range(size).selectExpr("id", history_expr, "0.5D AS target")
    forecaster.train_forecaster(
        windows, ["id"], TrainingConfig(epochs=2, batch=10, shards=4)
    )
    assert calls == [(4, 0), (4, size // 40)]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = lstm.initial_state(rng).weights + rng.normal(0, 0.1, lstm.WEIGHT_COUNT)
    histories = rng.random((5, 24, 3))
    targets = rng.random(5)

    def compute_loss_and_gradient(params: np.ndarray):
        return lstm.gradient(params, histories, targets, np.random.default_rng(1))

    assert lstm.WEIGHT_COUNT == 7_889
    analytic_grad = compute_loss_and_gradient(weights)[1]
    for index in [*rng.choice(lstm.WEIGHT_COUNT, 60), *range(-150, 0, 7)]:
        step = np.zeros_like(weights)
        step[index] = 1e-6
        numeric_grad = (
            compute_loss_and_gradient(weights + step)[0]
            - compute_loss_and_gradient(weights - step)[0]
        ) / 2e-6
        assert analytic_grad[index] == pytest.approx(numeric_grad, rel=1e-4, abs=1e-9)


def test_held_out_data_does_not_leak_into_weights(spark, tmp_path):
    original = make_daily_seasonal_readings(200)
    altered = original[:-10] + [
        {**reading, "prb_utilization": 33.0} for reading in original[-10:]
    ]
    weights = []
    for name, records in {"original": original, "altered": altered}.items():
        source = write_readings(tmp_path / name, records)
        training.train_drop_forecaster(spark, source, source, TrainingConfig(epochs=2))
        weights.append(Forecaster.load(Output(spark, source)).weights)
    assert np.array_equal(*weights)


def test_forecasts_are_empty_without_training_windows(spark, tmp_path):
    source = write_readings(tmp_path, make_daily_seasonal_readings(49))
    assert training.train_operator_forecaster(spark, source).isEmpty()
    assert training.forecast_next_day(spark, source).isEmpty()


@pytest.mark.slow
def test_network_forecast_beats_mean_baseline(spark, medium_data):
    forecasts = training.train_drop_forecaster(spark, medium_data)
    conn = connect_duckdb(medium_data)
    conn.register(
        "wh_readings", conn.sql("FROM wh_readings").df().assign(operator_id=1)
    )
    split = conn.sql(load_statement("chronological_split"))
    test_rows = (
        split.filter("split_name = 'test'").select("target_hour, target").fetchall()
    )
    assert_same_rows(collect_tuples(forecasts.drop("predicted")), test_rows)
    assert relative_mae(forecasts.toPandas(), split.df()) <= 0.8

    loss_history = sorted(training.forecast_loss_history(spark, medium_data).collect())
    assert [row.epoch for row in loss_history] == list(range(1, 31))
    assert loss_history[-1].train_loss < loss_history[0].train_loss / 2
    squared_errors = [(row.actual - row.predicted) ** 2 for row in forecasts.collect()]
    assert loss_history[-1].test_loss == pytest.approx(np.mean(squared_errors))


@pytest.mark.slow
def test_global_model_forecasts_all_operators(spark, medium_data, tmp_path):
    forecasts = training.train_operator_forecaster(spark, medium_data, str(tmp_path))
    split = series.chronological_split(spark, medium_data).toPandas()
    assert forecasts.count() == (split.split_name == "test").sum()
    assert relative_mae(forecasts.toPandas(), split) <= 0.9

    loaded_model = Forecaster.load(Output(spark, str(tmp_path)))
    join_keys = ["operator_id", "target_hour"]
    windows = series.sequence_windows(spark, medium_data).join(
        forecasts, join_keys, "left_semi"
    )
    recomputed = loaded_model.forecast(windows).select(
        *join_keys, "target", "predicted"
    )
    assert sorted(collect_tuples(recomputed)) == sorted(collect_tuples(forecasts))

    next_day = training.forecast_next_day(spark, medium_data, str(tmp_path)).toPandas()
    assert (
        next_day.predicted.between(0, 1).all()
        and next_day.predicted.corr(next_day.previous_day) > 0
    )
    scaled = (
        series.scale_series(spark, medium_data)
        .toPandas()
        .dropna()
        .sort_values("hour_start")
    )
    eligible_series = {
        key: hourly_df
        for key, hourly_df in scaled.groupby("operator_id")
        if len(hourly_df) >= 47
    }
    assert len(next_day) == 24 * len(eligible_series)
    for row in next_day.sample(40, random_state=0).itertuples():
        hourly_df = eligible_series[row.operator_id]
        assert row.target_hour == hourly_df.hour_start.max() + timedelta(
            hours=row.hours_ahead
        )
        history = hourly_df[
            hourly_df.hour_start <= row.target_hour - timedelta(hours=24)
        ].iloc[-24:, 2:]
        assert row.previous_day == pytest.approx(history.scaled_drop.iloc[-1])
        expected = lstm.predict(loaded_model.weights, history.to_numpy()[None])[0]
        assert row.predicted == pytest.approx(expected, abs=1e-5)

"""Distributed training of one network on many time series via model averaging (McMahan et al., 2017).

Windows are randomly partitioned into a fixed number of shards. In every epoch each shard runs Adam
from the same state, and Spark averages the results, weighted by shard size. Each task streams its
shard, and only the aggregated state is collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellkpi.functions.draws import SEED, random_bits
from cellkpi.functions.literals import constant
from cellkpi.ml import lstm
from cellkpi.ml.arrays import lists_to_numpy
from cellkpi.ml.metrics import forecast_errors
from cellkpi.runtime.local import create_local_dataframe
from cellkpi.runtime.workspace import Output, checkpoint


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters, whose meaning is independent of data and cluster size.

    Each of the ``shards`` runs as one task and takes one optimizer step per ``batch`` windows. More
    shards make an epoch faster, but leave fewer sequential steps between averaging rounds.
    """

    epochs: int = 30
    batch: int = 16
    shards: int = 2
    seed: int = SEED


@dataclass(frozen=True)
class Forecaster:
    """A trained forecasting model. ``weights`` is empty if there was no training data."""

    weights: np.ndarray

    @classmethod
    def untrained(cls) -> "Forecaster":
        """Return a model that produces no forecasts, for series too short to train on."""
        return cls(np.zeros(0, np.float32))

    def forecast(self, windows_df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column computed from the ``history`` column."""
        forecasts_df = windows_df.withColumn("predicted", _predict_all([self])[0])
        return forecasts_df.filter(F.lit(len(self.weights) > 0))

    def save(self, output: Output, name: str = "forecaster") -> None:
        """Write the weights as a single-row table."""
        output.table(
            name,
            create_local_dataframe(
                output.spark, [(self.weights,)], "weights array<float>"
            ),
        )

    @classmethod
    def load(cls, output: Output, name: str = "forecaster") -> "Forecaster":
        """Load a model written by ``save``."""
        return cls(np.array(output.read(name).first().weights, np.float32))


class Epoch(NamedTuple):
    """The model at the end of an epoch and that epoch's mean training loss."""

    forecaster: Forecaster
    loss: float


def save_epochs(output: Output, epochs: Sequence[Epoch]) -> None:
    """Write the weights and training loss of every epoch."""
    rows = [
        (index, epoch.forecaster.weights, epoch.loss)
        for index, epoch in enumerate(epochs)
    ]
    schema = "place long, weights array<float>, loss double"
    output.table("epochs", create_local_dataframe(output.spark, rows, schema))


def load_epochs(output: Output) -> list[Epoch]:
    """Load the epochs written by ``save_epochs``."""
    rows = sorted(output.read("epochs").collect())
    return [
        Epoch(Forecaster(np.array(row.weights, np.float32)), row.loss) for row in rows
    ]


def train_forecaster(
    windows_df: DataFrame,
    key_cols: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> list[Epoch]:
    """Train a model to predict ``target`` from ``history`` and return the result of each epoch.

    ``key_cols`` identify a window. Returns an empty list if there are no windows.
    """
    num_windows = windows_df.count()
    if not num_windows:
        return []
    train_df = windows_df.select(
        F.flatten("history").cast("array<float>").alias("history"),
        F.col("target").cast("float"),
        F.shiftrightunsigned(
            random_bits(F.struct(*key_cols), "shards", config.seed), 1
        ).alias("lot"),
    )
    shard_id = F.pmod("lot", F.lit(config.shards)).cast("int")
    shards = checkpoint(
        train_df.repartitionById(config.shards, shard_id).sortWithinPartitions("lot")
    )
    steps_per_epoch = math.ceil(num_windows / config.shards / config.batch)
    state = lstm.initial_state(np.random.default_rng(config.seed))
    epochs = []
    for _ in range(config.epochs):
        averaged = _average_epoch(shards, state, config.batch)
        vectors = averaged[:-1].astype(np.float32).reshape(3, -1)
        state = lstm.TrainingState(*vectors, state.steps + steps_per_epoch)
        epochs.append(Epoch(Forecaster(state.weights), float(averaged[-1])))
    return epochs


def _average_epoch(
    shards: DataFrame, state: lstm.TrainingState, batch: int
) -> np.ndarray:
    """Run one epoch per shard and return the mean weights, Adam moments and loss as one vector."""

    def train_shard(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_state, num_rows, total_loss = state, 0, 0.0
        for records in record_batches:
            windows = (
                lists_to_numpy(records["history"], -1, lstm.INPUTS),
                records["target"].to_numpy(),
            )
            rng = np.random.default_rng([records["lot"][0].as_py(), state.steps])
            local_state, loss = lstm.train_epoch(local_state, *windows, batch, rng)
            num_rows = num_rows + len(records)
            total_loss = total_loss + loss * len(records)
        sums = np.append(
            num_rows * np.concatenate(local_state[:3], dtype=float),
            [total_loss, num_rows],
        )
        yield pa.record_batch({"place": np.arange(len(sums)), "summed": sums})

    partial_sums_df = shards.mapInArrow(train_shard, "place long, summed double")
    totals = (
        partial_sums_df.groupBy("place").agg(F.sum("summed").alias("total")).toArrow()
    )
    totals = totals.sort_by("place")["total"].to_numpy()
    return totals[:-1] / totals[-1]


def loss_history(epochs: Sequence[Epoch], test_df: DataFrame) -> DataFrame:
    """Return training and test loss per epoch, scoring all epochs in one pass over the test set."""
    forecasts = _predict_all([epoch.forecaster for epoch in epochs])
    train_losses = constant([epoch.loss for epoch in epochs], "array<double>")
    return (
        test_df.filter(F.lit(bool(epochs)))
        .select("target", F.posexplode_outer(forecasts).alias("place", "predicted"))
        .groupBy("place")
        .agg(*forecast_errors("target", "predicted"))
        .select(
            (F.col("place") + 1).cast("long").alias("epoch"),
            F.get(train_losses, "place").alias("train_loss"),
            F.col("mse").alias("test_loss"),
            F.col("mae").alias("test_mae"),
        )
        .orderBy("epoch")
    )


def _predict_all(forecasters: Sequence[Forecaster]) -> Column:
    """Return an array column with each model's forecast for the row's ``history``."""
    model_weights = [forecaster.weights.astype(float) for forecaster in forecasters]

    @F.arrow_udf("array<double>")
    def predict_batch(history: pa.Array) -> pa.Array:
        histories = lists_to_numpy(history, -1, lstm.INPUTS)
        values = np.column_stack(
            [lstm.predict(weights, histories) for weights in model_weights]
        )
        # The low-order bits of a matrix product depend on the row's position in the batch. Round
        # to float32 so that identical histories get identical forecasts.
        values = values.astype(np.float32).astype(float).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(model_weights)), values
        )

    return predict_batch("history")

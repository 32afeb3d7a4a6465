"""Partition sizing, caching and batching helpers."""

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
_SHUFFLE_SETTING_LOCK = threading.Lock()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get(_SHUFFLE_SETTING))


@contextmanager
def shuffling_into(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily override the shuffle partition count; None keeps the current value."""
    with _SHUFFLE_SETTING_LOCK:
        original_partitions = get_shuffle_partitions(spark)
        spark.conf.set(_SHUFFLE_SETTING, partitions or original_partitions)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_SETTING, original_partitions)


def choose_task_count(
    spark: SparkSession, rows: int, rows_per_task: tuple[int, int]
) -> int:
    """Return the default parallelism, adjusted to fit the (min, max) rows per task."""
    return choose_partition_count(
        rows, rows_per_task, spark.sparkContext.defaultParallelism
    )


def choose_partition_count(
    rows: int, rows_per_partition: tuple[int, int], default_count: int
) -> int:
    """Return ``default_count``, adjusted to fit the (min, max) rows per partition."""
    min_rows, max_rows = rows_per_partition
    return max(
        1, min(default_count, math.ceil(rows / min_rows)), math.ceil(rows / max_rows)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core before expensive per-row work.

    Large tables already have enough input partitions and are returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of an iterative fit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def split_into_batches(
    rows: DataFrame, order_column: Column, num_batches: int
) -> list[DataFrame]:
    """Split rows deterministically into at most ``num_batches`` batches.

    Batches cover equal-width ranges of the integer ``order_column``.
    """
    low, high = rows.agg(
        F.zeroifnull(F.min(order_column)), F.zeroifnull(F.max(order_column))
    ).first()
    bounds = sorted(
        {low + (high + 1 - low) * i // num_batches for i in range(num_batches + 1)}
    )
    return [
        rows.filter(order_column.between(start, end - 1))
        for start, end in pairwise(bounds)
    ]

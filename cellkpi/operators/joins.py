"""Skew-aware joins between a large table and a lookup table."""

import math
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from cellkpi.functions.literals import constant
from cellkpi.runtime.partitions import get_shuffle_partitions

# The most frequent keys are salted, so any other key has at most about 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 256
HOT_KEY_SAMPLE = 0.01

# A key's salt count is proportional to its row count, so each salt is a fraction of a task's input.
SALTS_PER_TASK = 4

_BYTES_PER_FIELD = 16


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: str | None,
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a lookup ``table`` with few rows per key, using null-safe equality.

    The table is broadcast if its estimated size is within the session's broadcast threshold.
    Otherwise both sides are shuffled: hot keys are salted using the unique column ``spread_by``,
    and only their lookup rows are replicated. If the keys cannot be skewed, pass None as
    ``spread_by`` to skip hot key detection. ``keys_as_in`` is a cheaper DataFrame to sample for
    hot keys, such as the input before earlier lookups.
    """
    lookup = table.withColumnsRenamed({key: f"_other_{key}" for key in on})
    join_keys = list(on)
    size_ratio = broadcast_size_ratio(table)
    if size_ratio <= 1:
        lookup = F.broadcast(lookup)
    else:
        if spread_by is not None:
            rows, lookup = _salt_join_keys(
                rows, lookup, on, spread_by, keys_as_in or rows
            )
            join_keys.append("_salt")
        # If each lookup partition is small, use a shuffle hash join to avoid sorting the large side.
        if size_ratio <= get_shuffle_partitions(rows.sparkSession):
            lookup = lookup.hint("shuffle_hash")
    conditions = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in join_keys]
    return rows.join(lookup, conditions, "left").drop(
        "_salt", *[f"_other_{key}" for key in join_keys]
    )


def broadcast_size_ratio(table: DataFrame) -> float:
    """The table's measured size as a multiple of ``spark.sql.autoBroadcastJoinThreshold``."""
    setting = table.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).lower()
    number, unit = re.fullmatch(r"\s*(-?\d+)([kmgtp]?)b?\s*", setting).groups()
    threshold_bytes = int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
    if threshold_bytes <= 0:
        return math.inf
    row_bytes = sum(
        _estimate_bytes(F.col(field.name), field.dataType) for field in table.schema
    )
    return (table.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) / threshold_bytes


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the number of bytes a value occupies in a hash table."""
    if isinstance(data_type, StructType):
        return sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return _BYTES_PER_FIELD + 8 * F.zeroifnull(F.array_size(value))
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        return _BYTES_PER_FIELD + F.zeroifnull(F.octet_length(value.cast("string")))
    return _BYTES_PER_FIELD


def _salt_join_keys(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    key_source: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    sampled = key_source.select(F.xxhash64(*on).alias("key")).sample(
        fraction=HOT_KEY_SAMPLE, seed=0
    )
    counts = sampled.rollup("key").count().filter("count > 1")
    hot_key_counts = dict(counts.orderBy(F.desc("count"), "key").take(MAX_HOT_KEYS + 1))
    rows_per_salt = hot_key_counts.pop(None, 1) / (
        SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    )
    hot_keys = constant(list(hot_key_counts), "array<bigint>")
    salt_counts = constant(
        [1, *(math.ceil(n / rows_per_salt) for n in hot_key_counts.values())],
        "array<long>",
    )

    def get_salt_count(key_cols: Sequence[str]) -> Column:
        return F.get(
            salt_counts, F.array_position(hot_keys, F.xxhash64(*key_cols)).cast("int")
        )

    all_salts = F.sequence(
        F.lit(0), get_salt_count([f"_other_{key}" for key in on]) - 1
    )
    return (
        rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), get_salt_count(on))),
        lookup.withColumn("_other__salt", F.explode(all_salts)),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

"""Imputation and incremental warehouse loading for calls partially traced by network probes."""

from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.operators import star
from cellkpi.operators.aggregates import aggregate_as_literals
from cellkpi.operators.calls import (
    impute_trace_columns,
    infer_timestamps,
    with_operator,
    with_warehouse_names,
)
from cellkpi.operators.joins import lookup_join
from cellkpi.operators.towers import OPERATOR_KEY
from cellkpi.runtime.concurrency import run_concurrently
from cellkpi.runtime.partitions import ensure_parallelism
from cellkpi.runtime.workspace import Output, checkpoint, stage
from cellkpi.schemas import (
    CAUSE_COLUMN,
    DATES,
    DIMENSIONS,
    ENVIRONMENTS,
    MEASURES,
    OPERATORS,
    READINGS,
    RF_SIGNALS,
    STAR_TABLES,
    TOWERS,
    TRACED_CALLS,
    TRACE_FIELDS,
    Table,
)
from cellkpi.sources.tables import read_tables

TRACED_READINGS_TABLE = "traced_readings"
TRACED_READINGS_COLUMNS = (
    *("reading_id", "src_ord", "ts", *DIMENSIONS, *MEASURES),
    *("bandwidth", "interference_type", CAUSE_COLUMN, "call_type", "call_direction"),
)


def impute_traced_calls(spark: SparkSession, source: str) -> DataFrame:
    """Impute and flag missing tower, bandwidth and interference values in traced calls."""
    calls, rf_signals, towers = read_tables(
        spark, source, TRACED_CALLS, RF_SIGNALS, TOWERS
    )
    return impute_trace_columns(
        calls.select("src_ord", *TRACE_FIELDS), rf_signals, towers
    )


def append_traced_calls(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append traced calls to a copy of the warehouse as labelled readings, and return them.

    Each target table stores the initial copy in partition ``load=0`` and each increment in a new
    partition, so existing rows and IDs never change. A load is committed once its
    ``traced_readings`` partition is written. A rerun retries any uncommitted load and skips calls
    that are already committed. Calls with an unparseable timestamp or an unknown tower are written
    to ``quarantine`` with a ``reject_reason``.
    """
    output = Output.of(spark, target, "extended_warehouse").apart_from(source)
    source_tables = zip(STAR_TABLES, read_tables(spark, source, *STAR_TABLES))
    initial_partitions = {f"{table.name}/load=0": df for table, df in source_tables}
    output.tables(
        {name: df for name, df in initial_partitions.items() if not output.has(name)}
    )
    load_id = next(
        i for i in count(1) if not output.has(f"{TRACED_READINGS_TABLE}/load={i}")
    )

    def read_committed(name: str) -> DataFrame:
        return output.read(name).filter(F.col("load") < load_id).drop("load")

    warehouse = {table: read_committed(table.name) for table in STAR_TABLES}
    traced_calls, rf_signals = read_tables(spark, source, TRACED_CALLS, RF_SIGNALS)
    validated = stage(
        _enrich_and_validate_calls(
            ensure_parallelism(traced_calls), rf_signals, warehouse[TOWERS]
        )
    )
    rejected = validated.filter(F.isnotnull("reject_reason")).select(
        "src_ord", "reject_reason"
    )
    output.table("quarantine", traced_calls.join(rejected, "src_ord"))

    calls = validated.filter(F.isnull("reject_reason"))
    if load_id > 1:
        calls = stage(
            calls.join(read_committed(TRACED_READINGS_TABLE), "src_ord", "left_anti")
        )
    if load_id == 1 or not calls.isEmpty():
        increments, new_readings = _build_incremental_rows(calls, warehouse)
        output.tables(
            {f"{table.name}/load={load_id}": df for table, df in increments.items()}
        )
        output.table(f"{TRACED_READINGS_TABLE}/load={load_id}", new_readings)
        load_id += 1
    return read_committed(TRACED_READINGS_TABLE)


def _enrich_and_validate_calls(
    traced_calls: DataFrame, rf_signals: DataFrame, towers: DataFrame
) -> DataFrame:
    """Impute missing trace fields and add each call's timestamp, operator and ``reject_reason``."""
    tower_lookup = towers.select(
        "tower_id", *OPERATOR_KEY, F.lit(True).alias("is_listed")
    )
    calls = lookup_join(
        impute_trace_columns(traced_calls, rf_signals, towers),
        tower_lookup,
        ["tower_id"],
        "src_ord",
    )
    reason = F.when(F.isnull("ts"), "bad_time").when(
        F.isnull("is_listed"), "unknown_tower"
    )
    return with_warehouse_names(infer_timestamps(calls)).withColumn(
        "reject_reason", reason
    )


def _build_incremental_rows(
    calls: DataFrame, warehouse: Mapping[Table, DataFrame]
) -> tuple[dict[Table, DataFrame], DataFrame]:
    """Return the rows to append per table, and the new readings with their trace columns."""
    (
        (new_operators, operators),
        (new_dates, dates),
        (new_environments, environments),
        handover_rates,
    ) = run_concurrently(
        calls.sparkSession,
        lambda: _extend_dimension(
            warehouse[OPERATORS], calls, OPERATOR_KEY, _build_operator_dimension
        ),
        lambda: _extend_dimension(
            warehouse[DATES], calls, ["full_date"], star.dim_date
        ),
        lambda: _extend_dimension(
            warehouse[ENVIRONMENTS], calls, ["environment_type"], star.dim_environment
        ),
        lambda: star.compute_user_handover_rates(calls),
    )
    call_keys = with_operator(
        star.select_natural_keys(calls), warehouse[TOWERS], operators
    )
    enriched_keys = star.with_ids_and_rates(
        call_keys, calls, dates, environments, handover_rates
    )
    readings = _offset_surrogate_keys(
        warehouse[READINGS], star.build_labelled_readings(calls, enriched_keys)
    )
    new_readings = stage(readings.select(*TRACED_READINGS_COLUMNS))
    fact = new_readings.select(*READINGS.schema.names)
    tables = (OPERATORS, DATES, ENVIRONMENTS, READINGS)
    return (
        dict(zip(tables, (new_operators, new_dates, new_environments, fact))),
        new_readings,
    )


def _build_operator_dimension(calls: DataFrame) -> DataFrame:
    return star.dim_operator(calls, order="src_ord")


def _extend_dimension(
    dimension: DataFrame,
    calls: DataFrame,
    natural_key: Sequence[str],
    build_dim: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the new dimension rows and a lookup with one ID per existing or new natural key."""
    id_column = dimension.columns[0]
    id_lookup = checkpoint(
        dimension.groupBy(*natural_key).agg(F.min(id_column).alias(id_column))
    )
    first_seen = calls.withColumn("full_date", F.to_date("ts")).groupBy(*natural_key)
    first_seen = first_seen.agg(
        F.min("src_ord").alias("src_ord"), F.min("ts").alias("ts")
    )
    unmatched = (
        lookup_join(first_seen, id_lookup, natural_key, spread_by=None)
        .filter(F.isnull(id_column))
        .drop(id_column)
    )
    new_members = checkpoint(
        _offset_surrogate_keys(dimension, build_dim(unmatched)).select(
            *dimension.columns
        )
    )
    return new_members, id_lookup.unionByName(new_members.select(*id_lookup.columns))


def _offset_surrogate_keys(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Offset the 1-based surrogate keys in ``new_df`` by the maximum key in ``existing_df``."""
    id_column = existing_df.columns[0]
    (max_id,) = aggregate_as_literals(existing_df, F.zeroifnull(F.max(id_column)))
    return new_df.withColumn(id_column, F.col(id_column) + max_id)

"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cellkpi.operators import joins, ordering
from cellkpi.runtime.workspace import Output
from cellkpi.schemas import READINGS, Table
from cellkpi.statements import load_statement

# Map DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
    "DOUBLE[][]": "array<array<double>>",
}

DEFAULT_READING = {
    "ts": datetime(2024, 1, 1),
    "tower_id": 1,
    "operator_id": 1,
    "date_id": 1,
    "env_id": 1,
    "rsrp_proxy": -90.0,
    "sinr_proxy": 20.0,
    "prb_utilization": 40.0,
    "handover_rate": 0.5,
    "distance_to_tower": 3.0,
    "call_duration": 100.0,
    "attenuation": 5.0,
    "degradation_cause": "distance",
}


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths: many key ranges, salted joins and no broadcasts."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "ROWS_PER_RANGE", (5, 130))
        patch.setattr(joins, "HOT_KEY_SAMPLE", 0.5)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_plans() -> Iterator[list[str]]:
    """Capture the plans of intermediate writes and checkpoints, which a job's final plan omits."""
    plans = []
    write = Output.table
    checkpoint = ClassicDataFrame.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Output, "table", lambda self, name, df: write(self, name, record_plan(df))
        )
        patch.setattr(
            ClassicDataFrame, "checkpoint", lambda df: checkpoint(record_plan(df))
        )
        yield plans


def write_table(data_dir: Path, table: Table, records: Iterable[Mapping]) -> str:
    """Write records as a Parquet table. Keys auto-increment from 1; missing values are null."""
    key = table.schema.names[0]
    auto_increment = key.endswith(("_id", "_ord"))
    rows = [
        {key: n, **row} if auto_increment else row
        for n, row in enumerate(records, start=1)
    ]
    path = data_dir / f"{table.other_name or table.name}.parquet"
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)
    return str(data_dir)


def write_readings(data_dir: Path, records: Iterable[Mapping]) -> str:
    """Write a readings table, filling unspecified fields from DEFAULT_READING."""
    return write_table(
        data_dir, READINGS, [{**DEFAULT_READING, **row} for row in records]
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: Iterable, expected: Iterable, ordered: bool = False
) -> None:
    """Assert that the rows match within floating-point tolerance."""
    actual, expected = (
        list(rows) if ordered else sorted(rows, key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"{got} instead of {wanted}"


def assert_matches_statement(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that a job's result matches its SQL in DuckDB, in order if it ends with ORDER BY."""
    sql = load_statement(name)
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    is_sorted = any(line.startswith("ORDER BY") for line in sql.splitlines()[-2:])
    assert_same_rows(collect_tuples(df), expected.fetchall(), ordered=is_sorted)


def _sort_key(row: tuple) -> list[str]:
    exact = [repr(value) for value in row if not isinstance(value, (float, list))]
    return exact + [f"{value + 0.0:.6f}" for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

"""Read declared tables from a source folder, stored as Parquet or as CSV with headers."""

import re
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cellkpi.functions.csv_text import infer_narrowest_type
from cellkpi.functions.literals import named
from cellkpi.functions.missing import marker_to_null
from cellkpi.functions.rules import NO_INTERFERENCE
from cellkpi.operators.joins import union_by_name
from cellkpi.runtime import folders
from cellkpi.runtime.concurrency import map_concurrently
from cellkpi.runtime.local import create_local_dataframe
from cellkpi.schemas import CALL_LINES, LONG, RAW_HEADERS, TEXT, TIME, Table
from cellkpi.sources.csv_files import number_lines, read_csv, read_raw_csv

CALL_FILES_DIR = "call_files"

_CSV_PATH = re.compile(r"\.csv(\.\w+)?/?\Z", re.IGNORECASE)


class Source(str):
    """A source folder with per-table path overrides, accepted by any job.

    In ``Source("/data/raw", calls="/feeds/*.csv", cause_model="/data/classifier")``, each override
    is either the table's own path or another folder that contains the table under its name.
    """

    def __new__(cls, folder: str, /, **overrides: str) -> "Source":
        source = super().__new__(cls, folder)
        source.elsewhere = {name: str(path) for name, path in overrides.items()}
        return source


def resolve_table_path(spark: SparkSession, folder: str, table: Table) -> str:
    """Return the table's path: ``NAME.parquet``, a Parquet folder ``NAME``, or ``NAME.csv``."""
    names = list(filter(None, (table.name, table.other_name)))
    override = get_path_override(folder, *names)
    candidates = [
        name + suffix for name in names for suffix in (".parquet", "", ".csv")
    ]
    for candidate in candidates:
        if folders.exists(spark, path := folders.join(override or folder, candidate)):
            return path
    if override is None:
        raise FileNotFoundError(f"{folder} holds none of {', '.join(candidates)}.")
    return override


def resolve_table_name(spark: SparkSession, folder: str, table: Table) -> str:
    """Return the name, primary or fallback, under which the table is stored."""
    uses_fallback = (
        PurePosixPath(resolve_table_path(spark, folder, table)).stem == table.other_name
    )
    return table.other_name if uses_fallback else table.name


def fingerprint_tables(spark: SparkSession, folder: str, *tables: Table) -> str:
    """Return a short fingerprint that changes whenever any of the stored tables does."""
    return folders.fingerprint(
        spark, [resolve_table_path(spark, folder, table) for table in tables]
    )


def read_as_stored(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read all stored columns of the table, inferring their types for raw CSV."""
    path = resolve_table_path(spark, folder, table)
    df = _open(spark, path, table)
    if not (table.raw and _CSV_PATH.search(path)):
        return df
    string_cols = [field.name for field in df.schema if field.dataType == TEXT]
    timestamp_cols = [field.name for field in table.schema if field.dataType == TIME]

    def infer_type(name: str) -> Column:
        narrowest_type = infer_narrowest_type(named(name))
        column = named(name)
        is_timestamp = (
            F.count(column.try_cast(TIME)) == F.count(column)
            if name in timestamp_cols
            else F.lit(False)
        )
        return F.when(is_timestamp, TIME.simpleString()).otherwise(narrowest_type)

    dtypes = df.agg(*map(infer_type, string_cols)).first()
    return df.withColumns(
        {
            name: named(name).cast(dtype)
            for name, dtype in zip(string_cols, dtypes)
            if dtype
        }
    )


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the table with exactly its declared schema, raising if a required column is missing.

    Values that cannot be cast become null; ``count_unreadable_values`` reports them.
    """
    df = _open(spark, resolve_table_path(spark, folder, table), table)
    missing_cols = [
        name
        for name in table.schema.names
        if name not in (*df.columns, *table.optional)
    ]
    if missing_cols:
        raise ValueError(
            f"{table.name} in {folder} lacks the columns {', '.join(missing_cols)}."
        )
    if df.schema.simpleString() == table.schema.simpleString():
        return df
    return df.select(
        [
            _cast_to_field_type(field, df.schema).alias(field.name)
            for field in table.schema
        ]
    )


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, listing their files concurrently."""
    return map_concurrently(
        spark, lambda table: read_table(spark, folder, table), tables
    )


def count_unreadable_values(
    spark: SparkSession, folder: str, *tables: Table
) -> DataFrame:
    """Count the values ``read_table`` cannot cast per column, with the minimum as an example.

    Only columns whose stored type differs from their declared type are scanned.
    """
    result_ddl = (
        "source_name string, column_name string, unreadable long, example string"
    )
    count_dfs = [create_local_dataframe(spark, [], result_ddl)]
    for table in tables:
        df = _open(
            spark, resolve_table_path(spark, folder, table), table, numbered=False
        )
        stored_schema, column_stats = df.schema, []
        for field in table.schema:
            if (
                field.name in stored_schema.names
                and stored_schema[field.name].dataType != field.dataType
            ):
                invalid_value = F.when(
                    _cast_to_field_type(field, stored_schema).isNull(),
                    F.col(field.name).cast(TEXT),
                )
                column_stats.append(
                    F.struct(
                        F.lit(field.name), F.count(invalid_value), F.min(invalid_value)
                    )
                )
        if column_stats:
            stats_df = df.agg(F.array(*column_stats).alias("figures"))
            stats_df = stats_df.select(F.lit(table.name), F.inline("figures"))
            count_dfs.append(stats_df.toDF(*count_dfs[0].columns))
    return union_by_name(count_dfs).filter("unreadable > 0")


def read_call_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read call file lines recursively from ``call_files``, falling back to the lines table."""
    override = get_path_override(folder, CALL_FILES_DIR)
    landing_path = override or folders.join(folder, CALL_FILES_DIR)
    if override or folders.exists(spark, landing_path):
        text_df = spark.read.text(landing_path, recursiveFileLookup=True)
        return number_lines(text_df.select("value", "_metadata"), landing_path)
    return read_table(spark, folder, CALL_LINES)


def get_path_override(folder: str, *names: str) -> str | None:
    """Return the first ``Source`` path override that matches one of ``names``, if any."""
    overrides = folder.elsewhere if isinstance(folder, Source) else {}
    return next((overrides[name] for name in names if name in overrides), None)


def _open(
    spark: SparkSession, path: str, table: Table, numbered: bool = True
) -> DataFrame:
    """Read the stored data. Raw CSV stays as strings, with column names and nulls normalized."""
    if not _CSV_PATH.search(path):
        return spark.read.parquet(path)
    if not table.raw:
        return read_csv(spark, path, table.schema)
    df = read_raw_csv(spark, path, numbered)
    df = df.toDF(*[RAW_HEADERS.get(header, header) for header in df.columns])
    string_cols = [field.name for field in df.schema if field.dataType == TEXT]
    return df.withColumns({name: _nullify_missing_values(name) for name in string_cols})


def _nullify_missing_values(name: str) -> Column:
    """Replace missing-value markers with null, keeping "None" as a valid interference type."""
    is_no_interference = F.lit(name == "interference_type") & (
        named(name) == NO_INTERFERENCE
    )
    return F.when(is_no_interference, NO_INTERFERENCE).otherwise(
        marker_to_null(named(name))
    )


def _cast_to_field_type(field: StructField, stored_schema: StructType) -> Column:
    if field.name not in stored_schema.names:
        return F.lit(None).cast(field.dataType)
    value = F.col(field.name)
    if (stored_schema[field.name].dataType, field.dataType) == (TEXT, LONG):
        # Tools that store nullable integers as floats export 404 as 404.0.
        value = F.regexp_replace(value, r"\.0*\z", "")
    return value.try_cast(field.dataType)

"""Jobs that profile the sources before they are loaded."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.operators.calls import interference_shares
from cellkpi.operators.joins import union_by_name
from cellkpi.operators.profiling import compute_column_stats, preview, profile_columns
from cellkpi.runtime.concurrency import map_concurrently
from cellkpi.runtime.workspace import Output
from cellkpi.schemas import MEASURES, OPERATOR_CODES, RAW_SOURCES, READINGS, RF_SIGNALS
from cellkpi.sources.tables import read_as_stored, read_table, resolve_table_name

NamedDataFrame = tuple[str, DataFrame]


def profile_raw_sources(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Profile the five raw sources: shape, column types and missing values.

    A preview of each source is written to the ``first_rows`` report.
    """
    tables = _read_raw_sources(spark, source)
    Output.of(spark, target, "profile").report("first_rows", _preview_tables(tables))
    return _union_with_source_name(
        (name, profile_columns(df.drop("src_ord"))) for name, df in tables
    )


def preview_raw_sources(spark: SparkSession, source: str) -> DataFrame:
    """Return the first three rows of each raw source (five for the operator lookup) as JSON."""
    return _preview_tables(_read_raw_sources(spark, source))


def interference_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count RF readings by interference type. Null and "None" both mean no interference."""
    return interference_shares(read_table(spark, source, RF_SIGNALS))


def measure_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Compute count, mean, standard deviation and range for RF bandwidth and reading measures."""
    columns_by_table = {RF_SIGNALS: ["bandwidth"], READINGS: MEASURES}
    return _union_with_source_name(
        (
            resolve_table_name(spark, source, table),
            compute_column_stats(read_table(spark, source, table), columns),
        )
        for table, columns in columns_by_table.items()
    )


def _read_raw_sources(spark: SparkSession, source: str) -> list[NamedDataFrame]:
    return map_concurrently(
        spark,
        lambda table: (table.name, read_as_stored(spark, source, table)),
        RAW_SOURCES,
    )


def _preview_tables(tables: Iterable[NamedDataFrame]) -> DataFrame:
    return _union_with_source_name(
        (name, preview(df, 5 if name == OPERATOR_CODES.name else 3))
        for name, df in tables
    )


def _union_with_source_name(results: Iterable[NamedDataFrame]) -> DataFrame:
    return union_by_name(
        df.select(F.lit(name).alias("source_name"), "*") for name, df in results
    )

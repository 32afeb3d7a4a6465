"""CSV files with headers: lossless round trips, and raw reads that record row order."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cellkpi.functions.literals import named
from cellkpi.operators.joins import lookup_join
from cellkpi.operators.ordering import running_total
from cellkpi.runtime import folders
from cellkpi.runtime.workspace import checkpoint, stage

# Multiline CSV files are not splittable, so keep each file small enough for one task.
ROWS_PER_FILE = 1_000_000

_BASE_CSV_OPTIONS = {"header": True, "escape": '"'}
_LOSSLESS_CSV_OPTIONS = {
    **_BASE_CSV_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV files. Null is an empty field; an empty string is ``""``."""
    df.write.options(**_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        folder, mode="overwrite"
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output losslessly. Fails if the headers do not match the schema."""
    # By default the reader also parses "" as null. A unique null sentinel preserves empty strings.
    options = {
        **_LOSSLESS_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.options(**options).csv(folder, schema=schema, enforceSchema=False)


def read_raw_csv(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read raw CSVs with a common header as strings. ``numbered`` adds ``src_ord`` if missing."""
    column_names = spark.read.options(**_BASE_CSV_OPTIONS).csv(path).columns
    # Each header is validated against the first file's, so restore blanks Spark renamed to _cN.
    header = [
        "" if name == f"_c{index}" else name for index, name in enumerate(column_names)
    ]
    schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = spark.read.options(**_BASE_CSV_OPTIONS).csv(
        path, schema, enforceSchema=False
    )
    renamed_df = raw_df.select(
        [named(old).alias(new) for old, new in zip(header, column_names)]
    )
    if numbered and "src_ord" not in column_names:
        return _number_in_file_order(renamed_df, "src_ord", stage)
    return renamed_df


def number_lines(text_df: DataFrame, folder: str) -> DataFrame:
    """Convert a text scan with ``_metadata`` to ``line_id``, ``file_name`` and ``line_text``.

    ``file_name`` is relative to ``folder``, so same-named files in different subfolders stay
    distinct.
    """
    prefix_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{folders.depth(text_df.sparkSession, folder)}}}/"
    relative_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    file_name = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    lines_df = text_df.select(
        "_metadata", file_name.alias("file_name"), F.col("value").alias("line_text")
    )
    numbered_df = _number_in_file_order(lines_df, "line_id", checkpoint)
    return numbered_df.select("line_id", "file_name", "line_text")


def _number_in_file_order(
    scan_df: DataFrame, output_col: str, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file path and position in the file.

    Rows are ordered only within a split, and Spark packs splits into tasks by size. The scan is
    therefore materialized once with a monotonic ID, and each split is offset by the number of
    preceding rows. The result does not depend on how files are split, and the rows themselves
    are not sorted.
    """
    split_keys = ["_file", "_block"]
    indexed_df = materialize(
        scan_df.select(
            *[named(column) for column in scan_df.columns if column != "_metadata"],
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_counter"),
        )
    )
    split_stats_df = indexed_df.groupBy(*split_keys).agg(
        F.count("*").alias("_rows"), F.max("_counter").alias("_last")
    )
    cumulative_df = running_total(
        checkpoint(split_stats_df), split_keys, "_rows", "_end"
    )
    offsets_df = cumulative_df.select(
        *split_keys, (F.col("_end") - F.col("_last")).alias("_shift")
    )
    return (
        lookup_join(indexed_df, offsets_df, split_keys, spread_by="_counter")
        .withColumn(output_col, F.col("_counter") + F.col("_shift"))
        .drop(*split_keys, "_counter", "_shift")
    )

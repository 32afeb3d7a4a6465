"""Ingestion of delivered call files with varying schemas."""

from pyspark.sql import DataFrame, SparkSession

from cellkpi.operators.deliveries import (
    get_accepted_calls,
    infer_types,
    parse_records,
    get_rejected_lines,
    unreadable_values,
)
from cellkpi.runtime.workspace import Output, stage
from cellkpi.sources.tables import read_call_lines


def ingest_call_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse delivered call files into typed records, with a rejection reason for invalid ones.

    Accepted records are written to ``calls``, which the star schema build can read. Rejected lines
    are written to ``quarantine`` with their raw text.
    """
    output = Output.of(spark, target, "call_files").apart_from(source)
    records = stage(parse_records(read_call_lines(spark, source)))
    output.tables(
        {
            "calls": get_accepted_calls(records),
            "quarantine": get_rejected_lines(records),
        }
    )
    return records.drop("line_text")


def infer_call_file_types(spark: SparkSession, source: str) -> DataFrame:
    """Report each delivered file's columns, types and missing values to detect schema drift."""
    return infer_types(read_call_lines(spark, source))


def report_unreadable_values(spark: SparkSession, source: str) -> DataFrame:
    """List unparseable numbers and timestamps in delivered files by column, for correction.

    All such fields are counted, except in records with more fields than their header.
    """
    return unreadable_values(read_call_lines(spark, source))

"""Timestamp parsing and cleaning for call records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellkpi.functions.timestamps import day_name, parse_timestamp
from cellkpi.operators.calls import clean, infer_timestamps
from cellkpi.operators.ordering import number_rows
from cellkpi.schemas import CALLS
from cellkpi.sources.tables import read_table


def parse_call_timestamps(spark: SparkSession, source: str) -> DataFrame:
    """Parse call timestamps using the known formats and derive the date, hour and weekday."""
    calls = read_table(spark, source, CALLS)
    return calls.select("src_ord", parse_timestamp("ts_text").alias("ts")).withColumns(
        {
            "full_date": F.to_date("ts"),
            "hour_of_day": F.hour("ts").cast("long"),
            "day_of_week": day_name("ts"),
        }
    )


def parse_free_form_timestamps(spark: SparkSession, source: str) -> DataFrame:
    """Parse call timestamps, inferring the format when no known format matches."""
    return infer_timestamps(
        read_table(spark, source, CALLS).select("src_ord", "ts_text")
    )


def clean_calls(spark: SparkSession, source: str) -> DataFrame:
    """Return calls with valid timestamps, numbered in source order, with warehouse column names."""
    calls = read_table(spark, source, CALLS)
    valid_calls = clean(calls)
    numbered = number_rows(
        valid_calls, ["src_ord"], "reading_id", at_most=calls.count()
    )
    return numbered.select("reading_id", *valid_calls.columns)

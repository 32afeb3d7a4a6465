"""Parse delivered call files from rows of ``line_id``, ``file_name`` and ``line_text``.

Column order varies by file, so a fixed CSV schema cannot be used. Each line is joined to its
file's header instead, which also lets a large file be parsed in parallel across its partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellkpi.functions.csv_text import infer_narrowest_type, parse_field, split_fields
from cellkpi.functions.missing import marker_to_null
from cellkpi.functions.timestamps import parse_timestamp
from cellkpi.operators.joins import lookup_join
from cellkpi.runtime.workspace import checkpoint
from cellkpi.schemas import CALL_HEADERS, CALLS

CALL_COLUMNS = tuple(CALL_HEADERS.values())


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines into typed call columns, keeping the raw line and adding ``reject_reason``.

    Records with too many fields or an unparseable number are rejected and get null call columns.
    """
    raw_cols = {name: F.get("texts", index) for index, name in enumerate(CALL_COLUMNS)}
    parsed_cols = {
        name: parse_field(raw, CALLS.schema[name].dataType)
        for name, raw in raw_cols.items()
    }
    parse_failed = F.greatest(
        *[raw.isNotNull() & F.isnull(name) for name, raw in raw_cols.items()]
    )
    reason = F.when(_has_too_many_fields(), "too_many_fields").when(
        parse_failed, "bad_number"
    )
    is_accepted = F.isnull("reject_reason")
    return (
        _extract_call_fields(lines)
        .withColumns(parsed_cols)
        .withColumn("reject_reason", reason)
        .select(
            "line_id",
            "file_name",
            "line_text",
            *[F.when(is_accepted, F.col(name)).alias(name) for name in CALL_COLUMNS],
            "reject_reason",
        )
    )


def get_accepted_calls(records: DataFrame) -> DataFrame:
    """Return records with no ``reject_reason``, using the raw call table's schema."""
    accepted = records.filter(F.isnull("reject_reason")).drop(
        "line_text", "reject_reason"
    )
    return accepted.withColumnRenamed("line_id", "src_ord")


def get_rejected_lines(records: DataFrame) -> DataFrame:
    """Return rejected records with their raw text and rejection reason."""
    rejected = records.filter(F.isnotnull("reject_reason"))
    return rejected.select("line_id", "file_name", "line_text", "reject_reason")


def unreadable_values(lines: DataFrame) -> DataFrame:
    """Report unparseable numbers and timestamps by column, with counts and first occurrence."""

    def raw_if_unparseable(index: int, name: str) -> Column:
        raw = F.get("texts", index)
        data_type = CALLS.schema[name].dataType
        parsed = (
            parse_timestamp(raw) if name == "ts_text" else parse_field(raw, data_type)
        )
        return F.when(parsed.isNull(), raw)

    invalid_values = F.array(
        *[raw_if_unparseable(index, name) for index, name in enumerate(CALL_COLUMNS)]
    )
    return (
        _extract_call_fields(lines)
        .filter(~_has_too_many_fields())
        .select(
            "line_id",
            "file_name",
            F.posexplode(invalid_values).alias("place", "bad_text"),
        )
        .filter(F.isnotnull("bad_text"))
        .groupBy(
            F.get(F.lit(list(CALL_COLUMNS)), "place").alias("column_name"), "bad_text"
        )
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file."""
    headers = _extract_headers(lines)
    column_stats = (
        _split_records(lines, headers)
        .filter(~_has_too_many_fields())
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("header_size") - 1)))
        .withColumn("value", marker_to_null(F.get("fields", "place")))
        .groupBy("file_name", "place")
        .agg(
            infer_narrowest_type(F.col("value")).alias("inferred_type"),
            F.count("*").alias("records"),
            F.count_if(F.isnull("value")).alias("missing"),
        )
    )
    columns = headers.select(
        "file_name", F.posexplode("header").alias("place", "column_name")
    )
    return columns.join(column_stats, ["file_name", "place"], "left").select(
        "file_name",
        (F.col("place") + 1).cast("long").alias("column_no"),
        "column_name",
        "inferred_type",
        F.zeroifnull("records").alias("record_count"),
        F.zeroifnull("missing").alias("missing_count"),
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    return checkpoint(
        lines.groupBy("file_name").agg(
            F.min("line_id").alias("header_id"),
            split_fields(F.min_by("line_text", "line_id")).alias("header"),
        )
    )


def _split_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    layouts = headers.withColumn("header_size", F.size("header")).drop("header")
    return (
        lookup_join(
            lines.filter(F.col("line_text") != ""),
            layouts,
            ["file_name"],
            spread_by="line_id",
        )
        .filter(F.col("line_id") != F.col("header_id"))
        .withColumn("fields", split_fields(F.col("line_text")))
    )


def _extract_call_fields(lines: DataFrame) -> DataFrame:
    """Split lines and add ``texts``: the raw fields in ``CALL_COLUMNS`` order, null if missing."""
    indices = [
        F.array_position("header", header).cast("int") - 1 for header in CALL_HEADERS
    ]
    records = _split_records(
        lines, _extract_headers(lines).withColumn("places", F.array(*indices))
    )
    ordered_fields = F.transform(
        "places", lambda index: marker_to_null(F.get("fields", index))
    )
    return records.withColumn("texts", ordered_fields)


def _has_too_many_fields() -> Column:
    return F.size("fields") > F.col("header_size")

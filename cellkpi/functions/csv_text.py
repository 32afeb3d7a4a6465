"""Field parsing and type inference for CSV lines with no predefined schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType

from cellkpi.functions.literals import texts

# Matches a field and its trailing comma. Possessive quantifiers avoid backtracking on long fields.
_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'
_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Malformed quoting is treated as plain text."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD))
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def parse_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, or null if invalid. Numbers must be plain and unpadded."""
    if isinstance(data_type, LongType):
        return F.when(field.rlike(_INTEGER), field.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return F.when(field.rlike(_DECIMAL), field.try_cast(data_type))
    return field.try_cast(data_type)


def infer_narrowest_type(field: Column) -> Column:
    """Aggregate to the narrowest type (bigint, double, string) fitting all values; null if none."""
    type_rank = (
        F.when(parse_field(field, LongType()).isNotNull(), 0)
        .when(field.rlike(_DECIMAL), 1)
        .when(field.isNotNull(), 2)
    )
    return F.get(texts(["bigint", "double", "string"]), F.max(type_rank))

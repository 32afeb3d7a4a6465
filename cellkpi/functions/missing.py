"""Detect missing values in raw sources and normalize them to null, as the library expects."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from cellkpi.functions.literals import texts

# Strings that represent a missing value in raw files. Matching is case- and whitespace-sensitive.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than any other number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def marker_to_null(text: Column) -> Column:
    """Replace any string in ``NULL_MARKERS`` with null."""
    return F.when(~F.array_contains(texts(NULL_MARKERS), text), text)


def is_missing(value: Column, data_type: DataType) -> Column:
    """Check whether a raw value is null, NaN or a null marker."""
    if isinstance(data_type, StringType):
        return marker_to_null(value).isNull()
    if isinstance(data_type, (DoubleType, FloatType)):
        return nan_to_null(value).isNull()
    return value.isNull()

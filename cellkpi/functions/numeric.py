"""Null-preserving numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences within this tolerance are treated as floating-point rounding error.
FLOAT_TOLERANCE = 1e-11


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return (
        F.when(value < lower, float(lower))
        .when(value > upper, float(upper))
        .otherwise(value)
    )


def round_numeric(value: Column, scale: int = 2) -> Column:
    """Round half away from zero, as in decimal arithmetic: 1.005 becomes 1.01.

    Rounding to ten decimals first removes the floating-point error accumulated in a mean.
    """
    return F.round(F.round(value, 10), scale)


def round_for_comparison(value: Column) -> Column:
    """Round to nine decimals so floating-point error does not affect comparisons."""
    return F.round(value, 9)


def min_max_scale(value: Column, lower: Column, upper: Column) -> Column:
    """Scale ``lower``..``upper`` to 0..1. Return 0 if the bounds are equal within tolerance."""
    return F.when(
        upper - lower > FLOAT_TOLERANCE, (value - lower) / (upper - lower)
    ).when(value.isNotNull(), 0.0)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without precision loss over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def quantile_bucket(
    row_number: Column, row_count: Column, num_buckets: int = 10
) -> Column:
    """Compute ``ntile`` from a 1-based ``row_number`` and ``row_count``, without a window."""
    bucket_size = integer_divide(row_count, num_buckets)
    remainder = row_count - bucket_size * num_buckets
    row_index = row_number - 1
    return 1 + F.when(
        row_index < remainder * (bucket_size + 1),
        integer_divide(row_index, bucket_size + 1),
    ).otherwise(
        integer_divide(row_index - remainder, F.greatest(bucket_size, F.lit(1)))
    )

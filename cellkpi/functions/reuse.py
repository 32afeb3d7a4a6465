"""Helpers that stop Spark from inlining and re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap a value in a generator so filters on the resulting column are not pushed below it."""
    return F.explode_outer(F.array(value))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]

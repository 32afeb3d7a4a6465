"""Helpers for building collection literals and escaping column names."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: Any, data_type: str) -> Column:
    """Build a single constant-folded literal from nested lists or dicts.

    ``F.lit`` would build one expression per element and require fresh codegen for new values.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def texts(values: Iterable[str | None]) -> Column:
    """Build a string array literal."""
    return constant(list(values), "array<string>")


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")

"""Job discovery: find the public functions taking ``(spark, source)`` in the job packages."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cellkpi import plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs, keyed and sorted by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            for name, function in functions:
                parameters = list(inspect.signature(function).parameters)
                if not name.startswith("_") and parameters[:2] == ["spark", "source"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))

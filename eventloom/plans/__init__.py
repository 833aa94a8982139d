"""Predefined analyses and maintenance jobs that run on a directory of the standard tables.

Every plan is a function ``(spark, data_dir) -> DataFrame``. Plans that write output use a new
directory under ``spark.checkpoint.dir`` and log its path. Each module has a companion
``<module>_sql`` with equivalent DuckDB queries, which the tests use as a reference.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def find_plans() -> dict[str, Plan]:
    """Return all plans in this package, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, f"{__name__}.")
    modules = (importlib.import_module(info.name) for info in module_infos)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }

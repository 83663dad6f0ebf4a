"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of input tables.

Each module has a matching ``*_sql`` module with equivalent DuckDB SQL, used by the tests.
Queries that run a write job give it a new directory under ``spark.checkpoint.dir`` and return the
output read back from there.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "crawl",
    "corpus",
    "terms",
    "classifier",
    "evaluation",
    "reception",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

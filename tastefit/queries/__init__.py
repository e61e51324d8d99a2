"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write tables or models also accept an output directory ``out``, which defaults to a
scratch directory that is deleted when the application exits. To use different parameters, call the
underlying functions directly. The ``*_sql`` modules provide equivalent DuckDB SQL for testing.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastefit.queries import (
    chronology,
    effects,
    evaluation,
    exploration,
    live,
    splits,
    tuning,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    exploration,
    chronology,
    splits,
    effects,
    tuning,
    evaluation,
    upkeep,
    live,
)


def get_queries_by_name() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

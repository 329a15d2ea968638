"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A plan applies operators or jobs to the tables in :mod:`tickbars.schemas` with fixed parameters. Plans that
write output use a new scratch directory and return the written data. The ``*_SQL`` constant next to a plan
is the equivalent DuckDB query, which the tests use to verify the plan's result.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plans in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }

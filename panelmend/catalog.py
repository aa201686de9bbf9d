"""Registry of built-in queries. Each query takes a Spark session and a directory of Parquet tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "panelmend.plans.refresh.queries",
    "panelmend.plans.landing.queries",
    "panelmend.plans.cleaning.queries",
    "panelmend.plans.quality.queries",
    "panelmend.plans.reports.queries",
    "panelmend.plans.updates.queries",
    "panelmend.plans.models.queries",
    "panelmend.streaming.queries",
    "panelmend.plans.steps.histories",
    "panelmend.plans.steps.tables",
    "panelmend.plans.steps.cells",
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in map(import_module, QUERY_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

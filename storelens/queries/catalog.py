"""Registry of built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storelens.queries import (
    analysis,
    forecasts,
    incremental,
    job_runs,
    kpis,
    quality,
    reporting,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            quality,
            kpis,
            analysis,
            reporting,
            forecasts,
            incremental,
            job_runs,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

"""Lookup of predefined queries by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastewire.plans import (
    alerts,
    history,
    recommendations,
    reports,
    topic,
    training,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            history,
            topic,
            trends,
            alerts,
            reports,
            training,
            recommendations,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }

"""Registry of the predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gatehouse.plans import (
    access,
    attendance,
    directory,
    directory_changes,
    feed,
    live,
    models,
    organisation,
    security,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    organisation,
    access,
    attendance,
    traffic,
    feed,
    directory,
    directory_changes,
    security,
    live,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in a query module, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

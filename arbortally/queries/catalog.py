"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from arbortally.queries import (
    campaigns,
    csv_reports,
    deliveries,
    estimates,
    models,
    names,
    parks,
    reports,
    streams,
    updates,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    csv_reports,
    deliveries,
    uploads,
    reports,
    parks,
    campaigns,
    updates,
    streams,
    estimates,
    names,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

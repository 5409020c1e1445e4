"""Discovery of named queries and their reference SQL for the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pacewatch.plans import (
    cameras,
    detection,
    estimates,
    feeds,
    ledger,
    live_detection,
    live_tables,
    models,
    offences,
    plates,
    registry,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    registry,
    feeds,
    detection,
    live_detection,
    ledger,
    offences,
    traffic,
    cameras,
    plates,
    live_tables,
    models,
    estimates,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

"""Named queries: functions that take ``(spark, data_dir)`` and query tables in that directory.

Each query module has a matching ``*_sql`` module with reference DuckDB SQL for the queries that can
be expressed in SQL. The tests validate each query's result against its reference SQL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = (
    "calls",
    "family",
    "integers",
    "mail",
    "matrix",
    "quality",
    "ratings",
    "text",
    "tower",
    "weather",
    "web",
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in subject order."""
    modules = (import_module(f"{__name__}.{subject}") for subject in SUBJECTS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )

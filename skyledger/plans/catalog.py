"""Registry of the named queries and their independent DuckDB SQL reference implementations."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import feed_health, ingestion, serving, streams, upkeep, weather

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files("skyledger.plans") / "sql"
_SHARED_TERMS_FILE = "shared_terms.sql"


def named_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in (ingestion, streams, serving, upkeep, feed_health, weather)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the DuckDB SQL for each query with an exact, deterministic result, keyed by name.

    The statements run against views of the input tables.
    """
    shared_sql = (_SQL_DIR / _SHARED_TERMS_FILE).read_text("utf-8")
    return {
        path.name.removesuffix(
            ".sql"
        ): f"{shared_sql}SELECT * FROM (\n{path.read_text('utf-8')})"
        for path in sorted(_SQL_DIR.iterdir(), key=lambda path: path.name)
        if path.name != _SHARED_TERMS_FILE
    }

"""Catalog of named queries and the reference SQL used to validate them."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "polls",
    "collector",
    "detection",
    "archive",
    "logs",
    "alerts",
    "monitoring",
    "frequency",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [
        import_module(f"{__package__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_sql_statements() -> dict[str, str]:
    """Return the DuckDB statement for each query that has one, keyed by query name."""
    statements = {
        name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
        for name, query in discover_queries().items()
    }
    return {name: statement for name, statement in statements.items() if statement}

"""Predefined queries over the standard tables, grouped by domain.

Each takes ``(spark, data_dir)``, where ``data_dir`` contains ``<table>.parquet``, and returns a DataFrame. Queries
that run a job use a scratch workspace. A ``.sql`` file next to a query defines the equivalent in plain
SQL (DuckDB dialect); the tests check that both return the same result.
"""

import inspect
from collections.abc import Callable
from datetime import date
from importlib import import_module, resources
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

# The business date that customer features are computed for.
AS_OF = date(2025, 4, 29)

# The last business date of the first observation period.
FIRST_CUTOFF = date(2025, 1, 31)


def _query_packages() -> list[str]:
    return [f"{__name__}.{module.name}" for module in iter_modules(__path__)]


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each subpackage's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"{package}.queries") for package in _query_packages()
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_sql_statements() -> dict[str, str]:
    """Return the reference SQL for every query that has it, keyed by query name."""
    sql_files = (
        path
        for package in _query_packages()
        for path in resources.files(package).iterdir()
        if path.name.endswith(".sql")
    )
    return dict(
        sorted(
            (path.name.removesuffix(".sql"), path.read_text(encoding="utf-8"))
            for path in sql_files
        )
    )

"""Discover reports, jobs and streams, and load their reference SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from pkgutil import iter_modules

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_PACKAGES = ("weighbridge.jobs", "weighbridge.plans", "weighbridge.streaming")

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def discover_queries() -> dict[str, Query]:
    """Return, by name, the public functions in `QUERY_PACKAGES` whose first parameters are `spark` and `sources`."""
    modules = [
        import_module(f"{package}.{module_info.name}")
        for package in QUERY_PACKAGES
        for module_info in iter_modules(import_module(package).__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "sources"]
    }


def load_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of the query with default arguments, or None if it has no SQL equivalent.

    The statement is stored in the `sql` directory next to the query's module and references input tables by name.
    Reference SQL favours clarity over speed; the tests validate query results against it.
    """
    sql_file = resources.files(query.__module__) / "sql" / f"{query.__name__}.sql"
    return expand_sql(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def expand_sql(sql: str) -> str:
    """Recursively replace each `{{name}}` placeholder with the matching subquery from `operators/sql`."""
    include_dir = resources.files("weighbridge.operators") / "sql"
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{expand_sql((include_dir / f'{match[1]}.sql').read_text('utf-8'))})",
        sql,
    )

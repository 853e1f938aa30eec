"""Catalog of named queries on a stored book and their reference SQL for DuckDB.

Reference SQL is stored next to its query as ``<function name>.sql``. A ``{{package/name}}``
placeholder includes the contents of another SQL file.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# The packages that have a ``queries`` module.
QUERY_PACKAGES = (
    "plans.loss",
    "plans.risk",
    "plans.claims",
    "plans.billing",
    "plans.value",
    "plans.policies",
    "plans.quality",
    "jobs",
    "streaming",
    "models",
)

_INCLUDE_PATTERN = re.compile(r"\{\{([\w/]+)\}\}")


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the ``queries`` modules, keyed by name."""
    modules = [
        import_module(f"coverbook.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_sql_resource(name: str):
    return resources.files("coverbook").joinpath(*f"{name}.sql".split("/"))


def load_sql(name: str) -> str:
    """Load the SQL file ``package/name`` and recursively expand its includes."""
    sql = _get_sql_resource(name).read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: load_sql(match[1]), sql)


def get_query_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has no SQL equivalent (e.g. a model)."""
    name = "/".join([*query.__module__.split(".")[1:-1], query.__name__])
    return load_sql(name) if _get_sql_resource(name).is_file() else None

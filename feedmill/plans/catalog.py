"""Look up predefined queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from feedmill import plans

Query = Callable[[SparkSession, str], DataFrame]

_SHARED_SUBQUERY = re.compile(r"\{\{(\w+)\}\}")


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the subpackages of `feedmill.plans`, keyed by name."""
    queries = {}
    for _, module_name, is_package in pkgutil.iter_modules(
        plans.__path__, f"{plans.__name__}."
    ):
        members = (
            vars(importlib.import_module(module_name)).items() if is_package else ()
        )
        for query_name, member in members:
            if (
                inspect.isfunction(member)
                and member.__module__ == module_name
                and query_name[0] != "_"
            ):
                queries[query_name] = member
    return queries


def expected_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that computes the query's expected result from the input tables, or None.

    Each `{{name}}` placeholder in the SQL file expands to the subquery in `shared/<name>.sql`.
    """
    sql_file = resources.files(query.__module__).joinpath(f"{query.__name__}.sql")
    return (
        _expand_subqueries(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def _expand_subqueries(sql: str) -> str:
    def load_subquery(match: re.Match) -> str:
        subquery_sql = (
            resources.files(plans)
            .joinpath("shared", f"{match[1]}.sql")
            .read_text(encoding="utf-8")
        )
        return f"(\n{_expand_subqueries(subquery_sql)})"

    return _SHARED_SUBQUERY.sub(load_subquery, sql)

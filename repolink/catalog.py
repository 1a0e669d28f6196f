"""Registry of built-in queries and their equivalent SQL.

Each package defines its queries in ``queries.py``. If a query can be expressed in SQL, the
package's ``sql/<name>.sql`` holds the DuckDB equivalent, written against views named after the
snapshot's tables. The tests compare each query's result with that of its SQL.
"""

import inspect
import re
from collections.abc import Callable, Iterator
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = ("sources", "operators", "plans", "jobs", "reports", "learning", "streaming")


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a session, a snapshot directory and optionally settings."""
    modules = [import_module(f"repolink.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_equivalent_sql(name: str) -> str | None:
    """Return a query's SQL with its ``-- uses:`` dependencies as CTEs, or None if it has no SQL."""
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in PACKAGES
        if (sql_dir := resources.files(f"repolink.{package}") / "sql").is_dir()
        for file in sql_dir.iterdir()
    }
    if name not in sql_by_name:
        return None

    def resolve_dependencies(query_name: str) -> Iterator[str]:
        for line in re.findall(
            r"^-- uses: (.*)$", sql_by_name[query_name], re.MULTILINE
        ):
            for dependency in line.split(", "):
                yield from resolve_dependencies(dependency)
        yield query_name

    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in dict.fromkeys(resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

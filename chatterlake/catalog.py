"""Catalog of the named queries in all packages and the reference SQL that defines their results."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingestion",
    "models",
    "scoring",
    "plans",
    "quality",
    "dashboard",
    "analytics",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module. Each takes a session and an input directory."""
    modules = [import_module(f"chatterlake.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def reads_warehouse(query: Query) -> bool:
    """Return whether the query can read its posts, comments and users from a `warehouse`."""
    return "warehouse" in inspect.signature(query).parameters


def load_sql_definitions() -> dict[str, str]:
    """Load each `<package>/sql/<name>.sql` as a single DuckDB statement over the input tables.

    A file may reference other files by name; these dependencies are prepended as common table expressions (CTEs).
    """
    sql_dirs = [files("chatterlake") / package / "sql" for package in PACKAGES]
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }

    def resolve_dependencies(name: str) -> list[str]:
        dependencies = [
            table
            for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[name])
            if table in sql_by_name
        ]
        return list(
            dict.fromkeys(
                [
                    *(
                        cte_name
                        for dependency in dependencies
                        for cte_name in resolve_dependencies(dependency)
                    ),
                    name,
                ]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(sql_by_name)}

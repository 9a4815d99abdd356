"""Discover the predefined queries by name and load their independent DuckDB reference SQL."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each subpackage's `queries` module, keyed by name."""
    subpackages = sorted(file.parent.name for file in _ROOT.glob("*/queries.py"))
    modules = [
        importlib.import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_duckdb_sql(query: Query) -> str | None:
    """Load the SQL equivalent of `query` over the dataset's tables, or None if its result is non-deterministic."""
    sql_file = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return prepend_shared_ctes(sql_file.read_text()) if sql_file.exists() else None


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the CTEs from the `shared` directory that `sql` depends on, directly or transitively."""
    cte_files = {file.stem: file for file in (_ROOT / "shared").glob("*.sql")}
    ctes: dict[str, str] = {}

    def collect_dependencies(sql_text: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql_text):
            if name in cte_files and name not in ctes:
                cte_sql = cte_files[name].read_text()
                collect_dependencies(cte_sql)
                ctes[name] = f"{name} AS (\n{cte_sql})"

    collect_dependencies(sql)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{sql})" if ctes else sql

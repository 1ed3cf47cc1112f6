"""Discovery of built-in queries and their reference SQL.

A query's reference SQL is the file of the same name in the `sql` folder next to its module. It is
written for DuckDB against the input tables, and the tests compare the query's output with it. A
file can select from other files by declaring them in a `-- uses: first, second` directive; those
dependencies are prepended as common table expressions (CTEs).
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE = Path(__file__).parent
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Collect, by name, the public functions defined in `modules` that return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def statement_for(query: Query) -> str | None:
    """Return the query's fully resolved reference SQL, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        resolve_sql_dependencies(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def resolve_sql_dependencies(sql: str) -> str:
    """Return the SQL with its direct and transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql_text: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_DIRECTIVE.findall(sql_text))):
            if name not in ctes:
                (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
                dependency_sql = path.read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                ctes[name] = f"{name} AS (\n{dependency_sql})"

    collect_dependencies(sql)
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql}\n)"

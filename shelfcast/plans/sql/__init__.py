"""DuckDB SQL reference implementations of the exact (non-approximate) queries.

The statements prioritize clarity and correctness over performance, and tests compare the Spark results
against them. Each statement reads the input tables as views and can reference other statements by name.
"""

import re
from importlib import resources

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def _load_sql_sources() -> dict[str, str]:
    files = resources.files(__name__).iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_load_sql_sources())


def load_statement(name: str) -> str:
    """Return executable SQL for the named statement, including its dependencies."""
    return prepend_dependency_ctes(f"SELECT * FROM {name}")


def prepend_dependency_ctes(query: str) -> str:
    """Return ``query`` with its transitive dependencies prepended as common table expressions (CTEs)."""
    sources, ctes = _load_sql_sources(), {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in sources and name not in ctes:
                collect_dependencies(sources[name])
                ctes[name] = sources[name]

    collect_dependencies(query)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + f"\n{query}"
    )

"""DuckDB reference queries that define each job's expected output from the raw tables.

The queries live in the ``sql`` directory next to the jobs and share no code with them. They favour clarity over
performance, and the tests compare every job against its query. A query declares its dependencies on other queries in a
``-- uses:`` comment. Queries whose names start with an underscore are shared intermediate steps rather than jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return [name for name in _SQL_FILES if not name.startswith("_")]


def build_job_sql(name: str) -> str:
    """Build a self-contained query for a job, with its dependencies inlined as CTEs."""
    queries: dict[str, str] = {}
    _collect_sql_dependencies(name, queries)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_sql_dependencies(name: str, queries: dict[str, str]) -> None:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            _collect_sql_dependencies(dependency, queries)
    queries.setdefault(name, sql)

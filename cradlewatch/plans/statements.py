"""DuckDB reference SQL that defines expected query results independently of Spark."""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent

# Shared views used by the reference SQL, in dependency order: each may reference earlier ones.
_VIEWS = (
    "cells",
    "typed",
    "visits",
    "doses",
    "prepared",
    "latest_visits",
    "charted",
    "charted_readings",
    "health_candidates",
    "verdicts",
    "usable_cases",
    "case_neighbours",
    "csv_records",
    "upload_headers",
    "upload_cells",
    "upload_visits",
    "draft_doses",
    "draft_charts",
)


def list_sql_queries() -> list[str]:
    """List the names of the queries that have reference SQL."""
    return sorted(
        path.stem for path in _PLANS_DIR.glob("*/*.sql") if path.parent.name != "views"
    )


def load_query_sql(query_name: str) -> str:
    """Load a query's reference SQL. Input tables must be registered as views of the same name."""
    [path] = _PLANS_DIR.glob(f"*/{query_name}.sql")
    return prepend_views(path.read_text(encoding="utf-8"))


def read_view_sql(name: str) -> str:
    return (_PLANS_DIR / "views" / f"{name}.sql").read_text(encoding="utf-8")


def prepend_views(sql: str) -> str:
    """Prepend CTEs for the shared views that ``sql`` references, directly or transitively."""
    ctes: list[str] = []
    for name in reversed(_VIEWS):
        if re.search(rf"\b(FROM|JOIN) {name}\b", "\n".join([sql, *ctes])):
            ctes.insert(0, f"{name} AS (\n{read_view_sql(name)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql

"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from cradlewatch.plans.statements import prepend_views
from cradlewatch.schema import TABLE_SCHEMAS


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL statement with in-process DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def query_views(data_dir: str | Path, sql: str) -> list[dict]:
    """Run a SQL statement that may reference the shared views and return its rows."""
    return run_sql(data_dir, prepend_views(sql)).to_pylist()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any order, with a 1e-9 tolerance for doubles."""
    assert _column_types(actual) == _column_types(expected)
    assert len(actual) == len(expected)
    column_names = sorted(
        actual.column_names,
        key=lambda name: (_column_types(actual)[name] == "double", name),
    )
    actual, expected = (
        t.sort_by([(n, "ascending") for n in column_names]) for t in (actual, expected)
    )
    for name in column_names:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for row_index, (actual_value, expected_value) in enumerate(pairs):
            assert _values_match(actual_value, expected_value), (
                name,
                expected_value,
                actual.slice(row_index, 1).to_pylist(),
            )


def _column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type) for field in table.schema}


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected

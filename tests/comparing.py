"""Helpers for comparing query results with reference SQL."""

import contextlib
import io
import math

import duckdb
from pyspark.sql import DataFrame

from curbstar.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
        )
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    pairs = zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key))
    for actual_row, expected_row in pairs:
        is_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert is_match, f"got {tuple(actual_row)}, expected {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _same_value(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15)
    return type(a) is type(b) and a == b


def column(df: DataFrame, name: str, order_by: str = "row_no") -> list:
    """Collect one column's values, sorted by ``order_by``."""
    return [row[0] for row in df.orderBy(order_by).select(name).collect()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()

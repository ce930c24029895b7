"""Helpers for comparing results against expected rows and DuckDB reference queries."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from specworth.sources.tables import SCHEMAS, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so rounding errors cannot change which rows are compared."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (i, value) for i, value in enumerate(row) if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates, with a tolerance for floats."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert matches, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the columns, types and rows that DuckDB returns for ``sql``."""
    actual = df.toArrow()
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual_cols, expected_cols = (
        [(f.name, f.type) for f in t.schema] for t in (actual, expected)
    )
    assert (
        actual_cols == expected_cols
    ), f"found the columns {actual_cols}, expected {expected_cols}"
    assert_rows_equal(arrow_to_tuples(actual), arrow_to_tuples(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().rsplit("\n+- == Initial Plan ==", 1)[0]

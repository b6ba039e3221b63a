"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each ``<name>.parquet`` file or directory in ``data_dir`` as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str | Path, *, ignoring: Sequence[str] = ()
) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order."""
    expected_table = run_sql(sql, data_dir).drop_columns(list(ignoring))
    actual_table = actual.drop(*ignoring).toArrow()
    assert _columns(actual_table) == _columns(expected_table)
    assert_same_rows(_to_tuples(actual_table), _to_tuples(expected_table))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, treating NaNs as equal and tolerating rounding error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row!r:.500} != {expected_row!r:.500}"
    assert len(actual) == len(expected)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    normalized_columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in normalized_columns)))


def _sort_key(row: tuple) -> tuple[str, str]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), repr(
        [f"{v + 0.0:.8e}" if isinstance(v, float) else v for v in row]
    )


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return found == wanted

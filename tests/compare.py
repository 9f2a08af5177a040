"""Helpers for order-insensitive row comparison, with a tolerance for doubles only."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    connection = duckdb.connect()
    try:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()
    finally:
        connection.close()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return _sort_rows(zip(*columns))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows(df, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. For a collected DataFrame, this is the final plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _nulls_first_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_nulls_first_key, value)))
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return (0,) if value is None else (1, value)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float columns first, so rounding errors cannot misalign the compared rows."""
    normalized = [_normalize_value(row) for row in rows]
    is_float = [
        any(isinstance(value, float) for value in column) for column in zip(*normalized)
    ]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)
    return sorted(
        normalized,
        key=lambda row: [_nulls_first_key(row[index]) for index in column_order],
    )


def _values_match(actual, due) -> bool:
    if actual == due:
        return True
    if isinstance(actual, tuple) and isinstance(due, tuple):
        return len(actual) == len(due) and all(map(_values_match, actual, due))
    if isinstance(actual, float) and due is not None:
        both_nan = math.isnan(actual) and math.isnan(due)
        return both_nan or math.isclose(actual, due, rel_tol=1e-9, abs_tol=1e-9)
    return False

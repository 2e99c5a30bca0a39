"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import importlib
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from postsieve.plans.catalog import PLANS
from postsieve.plans.dataset import TABLES


def get_plan_sql(name: str) -> str | None:
    """Return the reference SQL for a plan, or None if it has none."""
    sql_module = importlib.import_module(f"{PLANS[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [map(_to_naive_utc, column.to_pylist()) for column in table.columns]
    return sorted(zip(*columns), key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both sides hold the same multiset of rows, comparing floats with a tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_row_sort_key)
        if isinstance(expected, list)
        else to_sorted_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right

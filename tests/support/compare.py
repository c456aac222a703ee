"""Helpers for comparing results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame

from roadledger.crosscheck import load_crosscheck_queries
from tests.support.tables import INPUT_TABLES


def run_reference_sql(job: str, folder: str) -> list[tuple]:
    """Run a job's reference SQL in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return conn.execute(load_crosscheck_queries()[job]).fetchall()


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order, with a small tolerance for floats only."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(_split, rows), key=repr) for rows in (actual, expected)
    )
    actual_counts, expected_counts = (
        Counter(exact for exact, _ in rows) for rows in (actual_rows, expected_rows)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:5]}, missing {missing[:5]}"
    for (row, floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        assert floats == expected_floats or floats == pytest.approx(
            expected_floats, 1e-9, 1e-9
        ), row


def collect_statuses(results_df: DataFrame) -> list[str]:
    """Return the statuses in arrival (``seq``) order."""
    return [row.status for row in sorted(results_df.collect(), key=lambda row: row.seq)]


def _split(row: Iterable) -> tuple[tuple, list[float]]:
    exact = tuple(
        "float" if isinstance(value, float) else _normalize_value(value)
        for value in row
    )
    return exact, [value for value in row if isinstance(value, float)]


def _normalize_value(value):
    if isinstance(value, (dict, list, tuple)):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return value

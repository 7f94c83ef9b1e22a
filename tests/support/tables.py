"""Helpers for reading a dataset directory without Spark and comparing results."""

import math
from functools import cache, cached_property
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


class Tables:
    def __init__(self, folder):
        self.folder = folder

    @cache
    def __getitem__(self, name):
        """Return the table's rows as dictionaries."""
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def sql(self, query):
        return self._duckdb.sql(query)

    @cached_property
    def _duckdb(self):
        connection = duckdb.connect()
        for path in Path(self.folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection


def collect_rows(df):
    """Collect a DataFrame's rows as tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected):
    """Assert that rows match, including duplicates, ignoring order and float rounding errors."""
    actual = collect_rows(actual) if hasattr(actual, "toArrow") else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = actual_row == expected_row or all(
            _equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            matches
        ), f"{actual_row} != {expected_row} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(df, tables, query):
    expected = tables.sql(query)
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)], repr(row)


def _equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b

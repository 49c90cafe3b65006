"""Helpers for comparing results as multisets of rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support.tables import ALL_SCHEMAS


def run_sql(data_dir, query):
    """Run a DuckDB query against a data directory and return an Arrow table.

    Tables are registered in memory because DuckDB relies on Parquet statistics, which ignore NaN.
    """
    with duckdb.connect() as connection:
        for name in ALL_SCHEMAS:
            if name in query:
                connection.register(
                    name, pq.read_table(Path(data_dir) / f"{name}.parquet")
                )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, data_dir, query):
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""
    actual, expected = (
        sorted(map(_values, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def collect_by_key(df, key="row_id"):
    """Collect rows as dictionaries indexed by the key column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def _values(row):
    return tuple(row.values() if isinstance(row, dict) else row)


def _sort_key(values):
    non_float_reprs = [repr(value) for value in values if not isinstance(value, float)]
    return (
        non_float_reprs,
        [
            value
            for value in values
            if isinstance(value, float) and not math.isnan(value)
        ],
        repr(values),
    )


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted

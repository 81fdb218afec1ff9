"""Helpers for collecting and comparing Spark and DuckDB results."""

import importlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from featuretide.sources.logs import ALL_LOGS


def rows_of(df, *columns):
    """Collect all or the given columns as a multiset of row tuples. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def multiset(*rows):
    """Build a multiset of expected rows to compare with :func:`rows_of`."""
    return Counter(rows)


def get_reference_sql(query):
    """Return the SQL constant named after the query from its sibling ``*_sql`` module."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper()
    )


def run_sql(sql, log_dir):
    """Run DuckDB SQL over a directory of logs and return an Arrow table."""
    with duckdb.connect() as connection:
        for log in ALL_LOGS:
            path = Path(log_dir) / f"{log.name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(log.name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, log_dir):
    """Assert that the DataFrame's schema and rows match the SQL result, ignoring row order."""
    actual = _normalize_and_sort(df.toArrow())
    expected = _normalize_and_sort(run_sql(sql, log_dir))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name}: {actual_row} is not {expected_row}")


def _normalize_and_sort(table):
    """Normalize list and timestamp types, then sort by all non-float, non-list columns."""

    def normalize_type(dtype):
        if pa.types.is_list(dtype):
            return pa.list_(dtype.value_type)
        return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype

    table = table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    return table.sort_by(sort_keys)

"""Helpers for order-insensitive comparison of results with expected rows or DuckDB queries."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from solerow.sources.catalog import SCHEMAS, table_path


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, treating NaN values as equal."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, with nulls last."""
    return [
        row[0]
        for row in df.select(column).orderBy(df[column].asc_nulls_last()).collect()
    ]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    surplus = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not surplus and not missing, (
        f"{surplus.total()} surplus rows such as {list(surplus)[:3]}, "
        f"{missing.total()} missing rows such as {list(missing)[:3]}"
    )


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(df, expected.to_pylist())


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value

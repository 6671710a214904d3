"""Assertions that compare results as multisets of rows, with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from skyledger.plans.catalog import sql_definitions
from skyledger.sources.datasets import SCHEMAS, dataset_path

TOLERANCE = 1e-9

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def _sort_key(row: Sequence) -> tuple:
    non_floats = [
        (1, value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    floats = [value for value in row if isinstance(value, float)]
    return (
        [value is None for value in row],
        non_floats,
        [
            (1, 0) if math.isnan(value) else (0, round(value + math.pi, 6))
            for value in floats
        ],
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``.

    The files are read through Arrow because Parquet statistics exclude NaN, and DuckDB's native
    reader skips a range filter when the statistics suggest that every row satisfies it.
    """
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.register(name, pq.read_table(dataset_path(data_dir, name)))
    return connection


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Check a named query's column names, types and rows against its SQL definition."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql_definitions()[query_name])
        spark_types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
        assert result.dtypes == list(zip(expected.columns, spark_types, strict=True))
        assert_same_rows(result, expected.fetchall())

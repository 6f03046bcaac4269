"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)

from cardflow.operators.timelines import SLICE_ROWS_SETTING
from cardflow.sources.dataset import SCHEMAS


def _coerce_value(value: object, data_type: DataType) -> object:
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and isinstance(data_type, DateType):
        return date.fromisoformat(value)
    return value


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with nulls.

    Decimals may be given as plain numbers, and dates and timestamps as ISO strings.
    """
    typed_rows = [
        {f.name: _coerce_value(row.get(f.name), f.dataType) for f in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType, columns: str, *rows: tuple
) -> DataFrame:
    """Build a DataFrame from tuples for the space-separated `columns`; other columns are null."""
    return from_records(
        spark, schema, (dict(zip(columns.split(), r, strict=True)) for r in rows)
    )


def from_records(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def non_float_sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(rows, key=non_float_sort_key)


def to_sorted_tuples(rows: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(
        tuple(row.values()) for row in records(rows.select(*columns.split()))
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for floats."""
    actual_rows = to_sorted_tuples(actual_df)
    expected_rows = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            assert _values_match(actual_value, expected_value), (
                actual_row,
                expected_row,
            )
    assert len(actual_rows) == len(expected_rows)


def connect_duckdb(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{dataset_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, dataset_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    expected = connect_duckdb(dataset_dir).sql(sql)
    duckdb_to_spark_types = {
        "varchar": "string",
        "integer": "int",
        "timestamp": "timestamp_ntz",
    }
    expected_types = [
        duckdb_to_spark_types.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    rows = expected.fetchall()
    assert_rows_equal(actual_df, rows)
    return len(rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_slices(spark: SparkSession, rows: int):
    """Temporarily treat keys with roughly `rows` rows or more as hot keys."""
    return settings(spark, {SLICE_ROWS_SETTING: rows})

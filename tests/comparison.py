"""Helpers for running SQL in DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession

from feedmill.schemas import TABLE_SCHEMAS
from feedmill.sources.tables import read_parquet, table_path

# String columns compared as parsed JSON, ignoring formatting and key order.
JSON_COLUMNS = {"msg_value"}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables it references in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if name in sql:
                path = table_path(data_dir, name)
                files = f"{path}/*.parquet" if Path(path).is_dir() else path
                connection.read_parquet(files).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with naive UTC timestamps regardless of the system time zone."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    names = columns or table.column_names
    return sort_rows(
        tuple(_normalize_value(row[name]) for name in names)
        for row in table.to_pylist()
    )


def read_cross_checked_rows(
    spark: SparkSession, directory: object, *columns: str
) -> list[tuple]:
    """Collect a directory's rows, asserting that `read_parquet`, plain Spark and Arrow agree on columns and rows."""
    path = str(directory)
    feedmill_df = read_parquet(spark, path)
    spark_df = spark.read.parquet(path)
    arrow_dataset = ds.dataset(path, partitioning="hive")
    assert (
        sorted(feedmill_df.columns)
        == sorted(spark_df.columns)
        == sorted(arrow_dataset.schema.names)
    )
    rows = collect_rows(feedmill_df, *columns)
    assert (
        rows
        == collect_rows(spark_df, *columns)
        == collect_rows(arrow_dataset.to_table(), *columns)
    )
    return rows


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically, tolerating nulls and floating-point error."""

    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            value = round(value, 7)
        return (
            value is not None,
            repr(value) if isinstance(value, list | dict) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that `actual` matches the types and values of every column in `expected`."""
    for field in expected.schema:
        actual_type = actual.schema.field(field.name).type
        assert (
            actual_type.id == field.type.id
        ), f"{field.name} is {actual_type}, not {field.type}"

    def normalize_rows(table: pa.Table) -> list[tuple]:
        names = expected.column_names
        return [
            tuple(
                _canonicalize_json(v) if name in JSON_COLUMNS else v
                for name, v in zip(names, row)
            )
            for row in collect_rows(table, *names)
        ]

    assert_same_rows(normalize_rows(actual), normalize_rows(expected))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _canonicalize_json(text: str) -> str:
    return json.dumps(json.loads(text), sort_keys=True)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

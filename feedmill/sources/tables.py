"""Batch reads of input tables and stored results."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    inline,
    lit,
    pmod,
    shiftleft,
    xxhash64,
)

from feedmill import schemas
from feedmill.sinks.table import Table
from feedmill.sources import kafka


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table's `<name>.parquet` file or directory under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, directory or feedmill table using its stored schema."""
    table = Table.find(spark, path)
    return table.read() if table else spark.read.parquet(path)


def read_records(spark: SparkSession, source: str) -> DataFrame:
    """Read all records from `kafka://host:port`, a broker log stored as Parquet, or a Parquet topic sink."""
    if servers := kafka.parse_bootstrap_servers(source):
        return kafka.read_topics(spark, servers)
    if Table.find(spark, source):
        return with_partition_offsets(
            spark.read.schema(schemas.RECORD_SCHEMA).parquet(
                source, recursiveFileLookup=True
            )
        )
    return spark.read.parquet(source)


def with_partition_offsets(df: DataFrame) -> DataFrame:
    """Fill in missing Kafka metadata for Parquet topic sink records, treating each file as a partition."""
    path = col("_metadata.file_path")
    # Derive the base offset from a second hash, so files with colliding partition numbers get different offsets.
    base_offset = shiftleft(pmod(xxhash64(path), lit(2**30)), 32)
    defaults = {
        "partition_no": F.hash(path).bitwiseAND(2**31 - 1),
        "msg_offset": base_offset + col("_metadata.row_index"),
        "ingest_ts": col("_metadata.file_modification_time"),
    }
    coalesced_cols = {
        name: coalesce(name, value)
        for name, value in defaults.items()
        if name in df.columns
    }
    return df.withColumns(defaults | coalesced_cols)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of config rows that can be evaluated without a Python worker."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))

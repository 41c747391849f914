"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path below the shared folder that the cluster names in `spark.checkpoint.dir`.

    Only a session on a single machine may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedmill-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class ScratchTable:
    """An append-only table in the shared scratch directory, for use by iterative algorithms."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = scratch_folder(spark, "step")
        self._reader = spark.read.option("recursiveFileLookup", True)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append the rows and read back only the newly written data."""
        batch_path = f"{self._path}/{uuid.uuid4().hex}"
        rows.write.parquet(batch_path)
        self._reader = self._reader.schema(rows.schema)
        return self._reader.parquet(batch_path)

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        return self._reader.parquet(self._path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared scratch directory and read it back.

    This truncates its lineage and gives Spark accurate size statistics for choosing join strategies.
    """
    return ScratchTable(rows.sparkSession).append(rows)


def materialize_with_aggregate(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and return it with the value of `agg_expr` over the stored rows.

    An `Observation` would save a job, but in Spark 4.1 it leaves the session unable to apply ML models.
    """
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.agg(agg_expr).first()[0]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame in memory or on disk for reuse across writes, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

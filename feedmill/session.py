"""SparkSession configuration tuned for these jobs.

These settings only affect performance; the library returns the same results on any session.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Coalesce the small partitions of a cached micro-batch to reduce the number of output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default INT96, these timestamps have statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Cap file listing parallelism to avoid one task for each of a stream's many small directories.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Store the state of watermarked streams off-heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    app_name: str = "feedmill",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession; `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if _needs_local_shuffle_partitions(spark):
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def partitions_fitted(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core in local mode, unless a count is already configured.

    A stateful stream writes files for each partition in each micro-batch, and Spark defaults to 200
    partitions. Streams copy the configuration when they start, so the session can be restored on exit.
    """
    if not _needs_local_shuffle_partitions(spark):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS)


def add_package_to_worker_path() -> None:
    """Add this package to the Python workers' PYTHONPATH in local mode so they can import it.

    On a cluster, the package must be installed or distributed with `--py-files`.
    """
    spark = SparkSession.active()
    import_root = str(Path(__file__).resolve().parent.parent)
    environment = spark.sparkContext.environment
    python_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if _is_local(spark) and import_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*python_paths, import_root])
        )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _needs_local_shuffle_partitions(spark: SparkSession) -> bool:
    return _is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None

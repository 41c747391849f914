"""Repartitioning of small inputs so that CPU-heavy work uses all cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan or micro-batch evenly if it has too few partitions to use the whole cluster.

    JSON compresses so well that a single split can take minutes to parse. An input with more
    partitions than cores is returned unchanged, so this never shuffles a large table.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)

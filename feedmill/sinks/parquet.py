"""Plain, write-once Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = "date", rebalance: bool = True
) -> None:
    """Write the DataFrame to a new Parquet directory.

    Rebalancing produces a few large files per partition and splits skewed partitions across tasks.
    Disable it for full event rows, where the shuffle costs more than compacting the files later.
    """
    partition_cols = [partition_by] if partition_by else []
    output_df = df.hint("rebalance", *partition_cols) if rebalance else df
    output_df.write.partitionBy(*partition_cols).parquet(path)

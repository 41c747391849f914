"""Exact percentiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright, when

# Values are bucketed into blocks of 2**10 consecutive integers to narrow the search.
_BLOCK_BITS = 10


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's `size` and the nearest-rank percentiles of the integer column `value_col`.

    Each block of values is reduced to a small histogram. The group-wide cumulative sum runs only
    over block counts, and only blocks that contain a requested rank are scanned value by value.
    """
    block_keys = [*keys, "block"]
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("n"))
    histogram = histogram.withColumn("block", shiftright(value_col, _BLOCK_BITS))

    group_window = Window.partitionBy(*keys)
    blocks = histogram.groupBy(*block_keys).agg(F.sum("n").alias("in_block"))
    blocks = blocks.withColumns(
        {
            "size": F.sum("in_block").over(group_window),
            "below": F.sum("in_block").over(group_window.orderBy("block"))
            - col("in_block"),
        }
    )
    contains_rank = " OR ".join(
        f"(below * 100 < size * {percent} AND (below + in_block) * 100 >= size * {percent})"
        for percent in percentiles.values()
    )

    cumulative_count = col("below") + F.sum("n").over(
        Window.partitionBy(*block_keys).orderBy(value_col)
    )
    candidates = histogram.join(blocks.filter(contains_rank), block_keys).withColumn(
        "covered", cumulative_count
    )
    return candidates.groupBy(*keys, "size").agg(
        *[
            F.min(
                when(expr(f"covered * 100 >= size * {percent}"), col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        ]
    )

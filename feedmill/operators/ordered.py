"""Ordered window calculations that avoid sending a whole group to one task.

A plain window sorts each group in a single task. Here the caller splits the sort order into *blocks*,
such as minutes or offset ranges. Rows are sorted only within their block, and the window over the
whole group processes just one summary row per block.

In all functions the block must be non-null and non-decreasing in the sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    isnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from feedmill.functions.columns import as_column
from feedmill.functions.times import MINUTE, period_index
from feedmill.scratch import materialize

BLOCK_SECONDS = MINUTE

_BLOCK, _IS_CARRY = "_block", "_is_carry"


class RunningAggregate(NamedTuple):
    """An aggregate of `value` that can also merge its partial results; `empty` is its result for no rows."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    empty: int | None = None


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum, which is 0 before the first value."""
    return RunningAggregate(value, F.sum, empty=0)


def highest(value: Column | str) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max)


def lowest(value: Column | str) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min)


def time_block(ts: Column | str) -> Column:
    """Return the default block index for rows ordered by time."""
    return period_index(ts, BLOCK_SECONDS)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, including the current row by default.

    A *carry* row is prepended to each block, holding the aggregates of all preceding blocks.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: spec.aggregate(name).over(window) for name, spec in aggregates.items()
        }

    block_keys = [*keys, _BLOCK]
    with_blocks = df.withColumns(
        {_BLOCK: block}
        | {name: as_column(spec.value) for name, spec in aggregates.items()}
    )

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        with_blocks.groupBy(*block_keys)
        .agg(*[spec.aggregate(name).alias(name) for name, spec in aggregates.items()])
        .withColumns(aggregate_over(preceding_blocks))
        .dropna(how="all", subset=list(aggregates))
        .withColumn(_IS_CARRY, lit(True))
    )

    block_window = Window.partitionBy(*block_keys).orderBy(desc(_IS_CARRY), *order_by)
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    return (
        with_blocks.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(aggregate_over(block_window))
        .filter(isnull(_IS_CARRY))
        .withColumns(
            {name: coalesce(name, lit(spec.empty)) for name, spec in aggregates.items()}
        )
        .drop(_BLOCK, _IS_CARRY)
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a global 1-based row number as `place`, using range partitions as blocks."""
    ranged = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    return with_running_aggregates(
        ranged, [], col("_range"), order_by, {"place": total(lit(1))}
    ).drop("_range")


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    aggregates: Mapping[str, RunningAggregate],
    strictly_before: bool = False,
    look_ahead: bool = False,
) -> DataFrame:
    """Add aggregates of the key's history up to each probe's timestamp, or from it onward if `look_ahead`.

    Both DataFrames must have the timestamp column named by `ts_col`. They are unioned and sorted
    together, which takes linear work even if a key is skewed on both sides.
    """
    combined = probes.withColumn("_probe", lit(True)).unionByName(
        history.withColumn("_probe", lit(False)), allowMissingColumns=True
    )
    tiebreaker = desc("_probe") if strictly_before else asc("_probe")
    block, time_order = (
        (-time_block(ts_col), desc(ts_col))
        if look_ahead
        else (time_block(ts_col), asc(ts_col))
    )
    aggregated = with_running_aggregates(
        combined, keys, block, [time_order, tiebreaker], aggregates
    )
    return aggregated.filter("_probe").select(*probes.columns, *aggregates)


def consecutive_pairs(
    df: DataFrame, keys: Sequence[str], block: Column, columns: Sequence[str]
) -> DataFrame:
    """Return each pair of consecutive distinct items in a group, as structs `earlier` and `later`.

    `columns` defines both the struct fields and the sort order.
    """
    items = (
        df.select(*keys, *columns)
        .distinct()
        .select(*keys, block.alias(_BLOCK), struct(*columns).alias("later"))
    )
    window = Window.partitionBy(*keys, _BLOCK).orderBy("later")
    linked = items.withColumns(
        {"earlier": lag("later").over(window), "following": lead("later").over(window)}
    )

    # Pair the first item of each block with the last item of the previous block.
    bounds = linked.filter("earlier IS NULL OR following IS NULL")
    bounds = bounds.withColumn(
        "previous_edge", lag("later").over(Window.partitionBy(*keys).orderBy("later"))
    )
    cross_block_pairs = bounds.filter("earlier IS NULL").select(
        *keys, "previous_edge", "later"
    )
    return (
        linked.select(*keys, "earlier", "later")
        .union(cross_block_pairs)
        .filter("earlier IS NOT NULL")
    )

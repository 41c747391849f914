"""Time ordering for file-based streams.

Spark reads files by modification time, regardless of their contents. High-water marks and watermarks
need rows in time order, or they would treat on-time rows in a backlog as late. A first stage therefore
sorts all landed data into a separate directory, which downstream stages read in bounded batches.
"""

from __future__ import annotations

import re
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_micros, unix_micros

from feedmill.functions.columns import floor_div
from feedmill.functions.times import DAY, HOUR, period_index
from feedmill.operators.joins import lookup
from feedmill.operators.ordered import highest, with_running_aggregates
from feedmill.scratch import cached
from feedmill.sinks.files import Folder
from feedmill.sinks.table import Table
from feedmill.sources.streams import DEFAULT_READ_LIMIT, Intake, stream_appended_rows
from feedmill.streaming.runner import Job, create_foreach_batch_job

# `in_arrival_order` advances its clock like a live stream with this trigger interval.
TICK_SECONDS = 10
CLOCK = "clock"

_PERIOD_COLUMN = "period"


def sort_stream(
    backlog: DataFrame,
    path: str,
    order_by: Sequence[str],
    read_limit: Intake = DEFAULT_READ_LIMIT,
) -> tuple[Job, DataFrame]:
    """Return a sort job and the sorted stream. The first `order_by` column must be a timestamp.

    Rows are sorted only within a batch, so `backlog` should be read with `NO_BYTE_LIMIT`.
    """
    table = Table(backlog.sparkSession, path, _PERIOD_COLUMN)

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        _write_sorted_batch(
            table,
            batch_df.withColumn(_PERIOD_COLUMN, period_index(order_by[0], DAY)),
            order_by,
            batch,
        )

    return create_foreach_batch_job("sort", backlog, write_batch), stream_appended_rows(
        table, backlog.schema.toDDL(), read_limit
    )


def in_arrival_order(
    backlog: DataFrame,
    path: str,
    read_limit: Intake = DEFAULT_READ_LIMIT,
    period: int = DAY,
    clock: str = "event_ts",
) -> tuple[Job, DataFrame]:
    """Like `sort_stream` on `ingest_ts`, but add a `CLOCK` column and limit files to `period` seconds.

    `CLOCK` is the maximum of the `clock` column over all earlier arrival-time ticks and previously
    sorted batches, and is initially null. This makes late-row detection independent of batch size.
    """
    sorted_table = Table(backlog.sparkSession, path, _PERIOD_COLUMN)
    clock_state = sorted_table.hidden("_state/clock", None)
    tick = period_index("ingest_ts", TICK_SECONDS)

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        if clock_state.has(batch):
            return
        prev_clock = timestamp_micros(
            lit(None if clock_state.is_new() else clock_state.read().first()[0]).cast(
                "bigint"
            )
        )
        ticks = batch_df.groupBy(tick.alias("tick")).agg(F.max(clock).alias("latest"))
        hour = floor_div(col("tick"), HOUR // TICK_SECONDS)
        with cached(
            with_running_aggregates(
                ticks, [], hour, ["tick"], {CLOCK: highest("latest")}, False
            )
        ) as clocks:
            joined = lookup(
                batch_df.withColumn("tick", tick), clocks.drop("latest"), "tick", "left"
            )
            joined = joined.withColumns(
                {
                    CLOCK: greatest(CLOCK, prev_clock),
                    _PERIOD_COLUMN: period_index("ingest_ts", period),
                }
            )
            _write_sorted_batch(sorted_table, joined, ["tick"], batch)
            latest_micros = unix_micros(greatest(F.max("latest"), prev_clock))
            clock_state.replace(clocks.agg(latest_micros.alias("micros")), batch=batch)

    schema = f"{backlog.schema.toDDL()}, {CLOCK} timestamp"
    return create_foreach_batch_job("sort", backlog, write_batch), stream_appended_rows(
        sorted_table, schema, read_limit
    )


def _write_sorted_batch(
    table: Table, batch_df: DataFrame, order_by: Sequence[str], batch: str
) -> None:
    table.write(
        batch_df.orderBy(_PERIOD_COLUMN, *order_by), batch, inspect=_set_ordered_mtimes
    )


def _set_ordered_mtimes(staged: Folder) -> None:
    """Set increasing file modification times, ordered by period, task and write order within each task."""

    def sort_key(name: str) -> list[int]:
        return [
            int(number)
            for number in re.findall(r"(?:=|/part-|[.-]c(?=\d+\.))(-?\d+)", name)
        ]

    mtime_ms = 0
    for name in sorted(staged.glob(f"{_PERIOD_COLUMN}=*/*.parquet"), key=sort_key):
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        staged.set_modified(name, mtime_ms)

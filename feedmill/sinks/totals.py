"""Incrementally updated aggregates, stored as one row per key, with no cutoff for late events."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit

from feedmill.operators.joins import filter_by_key_presence
from feedmill.scratch import cached
from feedmill.sinks.rewrites import ScanBounds, add_rows, replace_rows
from feedmill.sinks.table import FILE_COLUMN, Table


class RunningTotals:
    """Persisted running totals. `measures` maps columns to aggregate functions, such as `{"events": "sum"}`.

    All other columns form the key, which sets the file sort order; put any time column first. A key
    is deleted when negative deltas bring the sum of its first measure to zero.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        measures: Mapping[str, str],
        partition_by: str | None = "date",
    ) -> None:
        self.table = Table(spark, path, partition_by)
        self._measures = measures

    def add(self, deltas: DataFrame, batch: str | None = None) -> None:
        """Merge partial aggregates (one row per key), rewriting only the files that contain those keys."""
        if self.table.has(batch):
            return
        keys = [name for name in deltas.columns if name not in self._measures]
        sort_cols = [name for name in keys if name != self.table.partition_by]
        if self.table.is_new():
            add_rows(self.table, deltas, batch, sort_cols)
            return
        with cached(deltas):
            candidates = ScanBounds.of(deltas, self.table, sort_cols[0]).locate(
                self.table
            )
            with cached(
                filter_by_key_presence(candidates, deltas, keys)
            ) as existing_df:
                merged_df = self._combined(
                    deltas.unionByName(existing_df.drop(FILE_COLUMN)), keys
                )
                replace_rows(self.table, existing_df, merged_df, keys, batch, sort_cols)

    def read(self) -> DataFrame:
        """Read the totals, one row per key."""
        return self.table.read()

    def _combined(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        agg_exprs = [
            call_function(agg_func, col(name)).alias(name)
            for name, agg_func in self._measures.items()
        ]
        first_measure, agg_func = next(iter(self._measures.items()))
        is_retracted = (
            (F.sum(first_measure) == 0) & (F.min(first_measure) < 0)
            if agg_func == "sum"
            else lit(False)
        )
        aggregated_df = df.groupBy(*keys).agg(
            *agg_exprs, is_retracted.alias("_taken_back")
        )
        return aggregated_df.filter("NOT _taken_back").select(*df.columns)


class DerivedTable:
    """A materialized view of `derive` over running totals, refreshed only for the groups a batch changes.

    Both tables share the same partitioning. `derive` must process each group of the `scope` columns
    independently, within one partition or, if `reads_next_day` is set, two consecutive partitions.
    """

    def __init__(
        self,
        totals: RunningTotals,
        path: str,
        derive: Callable[[DataFrame], DataFrame],
        scope: Sequence[str],
        reads_next_day: bool = False,
    ) -> None:
        self.totals = totals
        self.table = Table(totals.table.spark, path, totals.table.partition_by)
        self._derive = derive
        self._scope = scope
        self._reads_next_day = reads_next_day

    def add(self, deltas: DataFrame, batch: str | None = None) -> None:
        """Merge `deltas` into the totals and refresh this table."""
        if self.table.has(batch):
            return
        if self.table.is_new():
            self.totals.add(deltas, batch)
            add_rows(self.table, self._derive(self.totals.read()), batch, self._scope)
            return
        with cached(deltas):
            self.totals.add(deltas, batch)
            stale_bounds = input_bounds = ScanBounds.of(
                deltas, self.table, self._scope[0]
            )
            if self._reads_next_day:
                stale_bounds, input_bounds = self._with_adjacent_days(stale_bounds)
            new_df = self._derive(
                filter_by_key_presence(
                    input_bounds.locate(self.totals.table).drop(FILE_COLUMN),
                    deltas,
                    self._scope,
                )
            )
            if self._reads_next_day:
                new_df = new_df.filter(
                    col("date").cast("string").isin(*stale_bounds.partitions)
                )
            with cached(
                filter_by_key_presence(
                    stale_bounds.locate(self.table), deltas, self._scope
                )
            ) as existing_df:
                replace_rows(
                    self.table, existing_df, new_df, self._scope, batch, self._scope
                )

    def read(self) -> DataFrame:
        """Read the derived rows."""
        return self.table.read()

    def _with_adjacent_days(self, changed: ScanBounds) -> tuple[ScanBounds, ScanBounds]:
        """Return scan bounds for the dates to recompute and for the input dates they depend on."""
        date_pairs = list(pairwise(sorted(self.totals.table.partitions)))
        stale_dates = changed.partitions | {
            date for date, next_date in date_pairs if next_date in changed.partitions
        }
        input_dates = stale_dates | {
            next_date for date, next_date in date_pairs if date in stale_dates
        }
        return ScanBounds(stale_dates, changed.condition), ScanBounds(
            input_dates, changed.condition
        )

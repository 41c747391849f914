"""Watermarked streams with bounded state: each result is appended once, and late events are dropped.

These trade completeness for plain, append-only Parquet. A window is emitted only after later events
have advanced the watermark past its end, so the latest window is always missing.

Input must come from `ordering.in_arrival_order`. Its clock column determines lateness and never lags
Spark's watermark, so counts do not depend on micro-batch size.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    spark_partition_id,
    unix_seconds,
)

from feedmill.functions.columns import or_zero, all_not_null
from feedmill.functions.times import HOUR, MINUTE, period_index, utc_date
from feedmill.operators.metrics import (
    EVENTS_BY_REPO_1H,
    WINDOW_COLUMNS,
    Metric,
    top_repos_per_hour,
)
from feedmill.sinks.rewrites import add_rows
from feedmill.sinks.table import Table
from feedmill.streaming.metrics import MetricFolder
from feedmill.streaming.ordering import CLOCK
from feedmill.streaming.runner import Job, View, create_parquet_job

WATERMARK_DELAY_SECONDS = 10 * MINUTE
DEDUP_HORIZON_SECONDS = HOUR

_DEDUP_BUCKETS = 1024


def is_late(window_seconds: int, delay: int = WATERMARK_DELAY_SECONDS) -> Column:
    """Return true for events that arrived at least `delay` seconds after their window ended."""
    close_time = (period_index("event_ts", window_seconds) + 1) * window_seconds + delay
    return coalesce(close_time <= unix_seconds(CLOCK), lit(False))


def aggregate_closed_windows(
    events: DataFrame, metric: Metric, delay: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Aggregate the metric by window, emitting each count once, `delay` seconds after its window ends."""
    on_time_events = events.filter(
        all_not_null("event_ts") & ~is_late(metric.seconds, delay)
    )
    return metric.total(
        metric.weigh(on_time_events).withWatermark("event_ts", f"{delay} seconds")
    )


class ClosedWindowTable:
    """Stores one metric's `aggregate_closed_windows` output as Parquet partitioned by window date."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        metric: Metric,
        delay: int = WATERMARK_DELAY_SECONDS,
    ) -> None:
        self.metric = metric
        self._spark = spark
        self._output = output
        self._delay = delay

    def job(self, name: str, events: DataFrame) -> Job:
        """Create the streaming job that writes this table."""
        return create_parquet_job(
            name,
            aggregate_closed_windows(events, self.metric, self._delay),
            self._output,
        )

    def read(self) -> DataFrame:
        """Return one row per closed window and key."""
        key = self.metric.key
        measure = self.metric.measure
        schema = f"window_start timestamp, window_end timestamp, date date, {key} string, {measure} bigint"
        return (
            self._spark.read.schema(schema)
            .parquet(self._output)
            .select(*WINDOW_COLUMNS, key, measure)
        )


class AuditedWindows:
    """A `ClosedWindowTable` at `<output>/counts`, with counts of dropped late rows at `<output>/dropped`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        metric: Metric,
        delay: int = WATERMARK_DELAY_SECONDS,
    ) -> None:
        def get_late_rows(events: DataFrame) -> DataFrame:
            return metric.weigh(
                events.filter(is_late(metric.seconds, delay))
            ).withColumn("weight", lit(1))

        dropped_rows_metric = replace(
            metric, measure="dropped_rows", weigh=get_late_rows
        )
        self._counts = ClosedWindowTable(spark, f"{output}/counts", metric, delay)
        self._dropped = MetricFolder(spark, f"{output}/dropped", dropped_rows_metric)
        self._metric = metric

    def jobs(self, events: DataFrame) -> list[Job]:
        """Create the streaming jobs that write the two tables."""
        return [
            self._counts.job("counts", events),
            self._dropped.job("dropped", events),
        ]

    def read(self) -> DataFrame:
        """Return the emitted count and the number of late `dropped_rows` per window and key."""
        combined_df = self._counts.read().unionByName(
            self._dropped.read(), allowMissingColumns=True
        )
        totals = [
            or_zero(F.sum(name)).alias(name)
            for name in (self._metric.measure, "dropped_rows")
        ]
        return combined_df.groupBy(*WINDOW_COLUMNS, self._metric.key).agg(*totals)


class ClosedTopRepos(View):
    """The ten most active repositories in each closed hourly window.

    Streaming DataFrames do not support ranking functions. However, all counts for an hour are emitted
    in the same micro-batch, so ranking each batch independently is exact.
    """

    def __init__(
        self, spark: SparkSession, output: str, delay: int = WATERMARK_DELAY_SECONDS
    ) -> None:
        self._table = Table(spark, output)
        self._delay = delay

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Count events per repository for the hourly windows closed by the watermark."""
        return aggregate_closed_windows(
            stream.filter(all_not_null("id", "repo_name")),
            EVENTS_BY_REPO_1H,
            self._delay,
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        """Append the rankings for the hourly windows closed in this micro-batch."""
        if self._table.has(batch_id):
            # Spark commits aggregation state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            add_rows(
                self._table, top_repos_per_hour(batch_df).repartition("date"), batch_id
            )

    def read(self) -> DataFrame:
        """Return one row per closed hourly window and rank."""
        return self._table.read()


def deduplicate_within_horizon(
    events: DataFrame, horizon_seconds: int = DEDUP_HORIZON_SECONDS
) -> DataFrame:
    """Deduplicate events with the same ID that arrive within `horizon_seconds` of each other.

    The clock column must be based on `ingest_ts`. It drives the watermark and never decreases,
    so no row is dropped as late and every ID is emitted. Spark shuffles all duplicates of an ID to one
    task, so they are first deduplicated within salt buckets to limit skew.
    """
    events_with_id = events.filter("id != ''").withColumn("date", utc_date("event_ts"))
    return (
        events_with_id.withColumn(CLOCK, greatest(CLOCK, "ingest_ts"))
        .withWatermark(CLOCK, f"{horizon_seconds} seconds")
        .withColumn("_lot", spark_partition_id() % _DEDUP_BUCKETS)
        .dropDuplicatesWithinWatermark(["id", "_lot"])
        .drop("_lot")
        .dropDuplicatesWithinWatermark(["id"])
        .drop(CLOCK)
    )

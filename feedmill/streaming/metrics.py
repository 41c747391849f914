"""Windowed metrics that count every event, however late, and include open windows.

A streaming aggregation would need unbounded state to do this. These views keep no streaming state
between batches: each batch adds its counts to `RunningTotals`. For results that are emitted once,
when a watermark closes their window, see `watermarked`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_count,
    col,
    count,
    desc,
    isnull,
    nth_value,
    when,
)

from feedmill.functions.columns import or_zero, all_not_null
from feedmill.functions.offsets import offset_bitmap_agg, offset_bitmap_bucket
from feedmill.functions.times import period_start, utc_date
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.operators.metrics import EVENTS_BY_REPO_1H, Metric, top_repos_per_hour
from feedmill.operators.ordered import total, with_running_aggregates
from feedmill.schemas import PARTITION_KEY, RECORD_KEY
from feedmill.scratch import cached
from feedmill.sinks.table import Table
from feedmill.sinks.totals import DerivedTable, RunningTotals
from feedmill.sinks.upserts import CHANGE_COLUMN, RETRACT
from feedmill.streaming.runner import View

THROUGHPUT_SECONDS = 30


class MetricFolder(View):
    """Stores one metric as Parquet, partitioned by window date."""

    takes_corrections = True

    def __init__(self, spark: SparkSession, output: str, metric: Metric) -> None:
        self.metric = metric
        self.totals = RunningTotals(spark, output, {metric.measure: "sum"})

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Compute event weights, negating them for retractions in a change stream."""
        if CHANGE_COLUMN not in stream.columns:
            return self.metric.weigh(stream)
        added, removed = (
            self.metric.weigh(
                stream.filter((col(CHANGE_COLUMN) == RETRACT) == is_retraction)
            )
            for is_retraction in (False, True)
        )
        return added.union(removed.withColumn("weight", -col("weight")))

    def process(self, batch_df: DataFrame, batch: str) -> None:
        """Add one micro-batch's counts to the running totals."""
        self.totals.add(self.metric.total(batch_df), batch)

    def read(self) -> DataFrame:
        """Return one row per window and key."""
        return self.totals.read()


class TopRepos(MetricFolder):
    """The ten most active repositories per hour, ranked from stored hourly counts."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, f"{output}/{EVENTS_BY_REPO_1H.name}", EVENTS_BY_REPO_1H)
        self._ranking = DerivedTable(
            self.totals, f"{output}/top_repos_1h", top_repos_per_hour, ["window_start"]
        )

    def process(self, batch_df: DataFrame, batch: str) -> None:
        """Add one micro-batch's counts and re-rank the affected hours."""
        self._ranking.add(self.metric.total(batch_df), batch)

    def read(self) -> DataFrame:
        """Return one row per hour and rank."""
        return self._ranking.read()


class Throughput(View):
    """Throughput of the event topics per 30-second interval, as a rate and a running total.

    Counted offsets are tracked in bitmaps, so replayed records are not double-counted.
    """

    def __init__(
        self, spark: SparkSession, output: str, topics: Topics = DEFAULT_TOPICS
    ) -> None:
        self._offsets = RunningTotals(
            spark, f"{output}/counted_offsets", {"bits": "bit_or"}
        )
        self._readings = Table(spark, f"{output}/readings")
        self._topics = topics

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the record key and ingestion time without reading message values."""
        return stream.filter(self._topics.is_event_topic()).select(
            *RECORD_KEY, "ingest_ts"
        )

    def process(self, batch_df: DataFrame, batch: str) -> None:
        """Store one micro-batch's offsets and recompute throughput from its earliest date onward."""
        interval = period_start("ingest_ts", THROUGHPUT_SECONDS).alias("interval_start")
        buckets = batch_df.groupBy(
            utc_date("ingest_ts").alias("date"),
            interval,
            *PARTITION_KEY,
            offset_bitmap_bucket(),
        )
        with cached(buckets.agg(offset_bitmap_agg())) as bitmaps:
            self._offsets.add(bitmaps, batch)
            if not self._readings.has(batch):
                self._update_readings(
                    bitmaps.agg(F.min("date").cast("string")).first()[0], batch
                )

    def read(self) -> DataFrame:
        """Return one row per non-empty interval."""
        return self._readings.read().drop("date")

    def _update_readings(self, start_date: str | None, batch: str) -> None:
        dates = self._offsets.table.partitions
        stale_dates = {date for date in dates if start_date and date >= start_date}
        by_interval = self._offsets.table.read(stale_dates).groupBy(
            "date", "interval_start"
        )
        counts = by_interval.agg(F.sum(bit_count("bits")).alias("records"))
        rates = counts.withColumn(
            "events_per_second", col("records") / THROUGHPUT_SECONDS
        )
        readings = with_running_aggregates(
            rates,
            [],
            col("date"),
            ["interval_start"],
            {"events_processed": total("records")},
        )
        if earlier_dates := dates - stale_dates:
            previous_total = (
                self._readings.read([max(earlier_dates)])
                .agg(F.max("events_processed"))
                .first()[0]
            )
            readings = readings.withColumn(
                "events_processed", col("events_processed") + previous_total
            )
        self._readings.replace(readings, stale_dates, batch)


class HeavyRepos(View):
    """Estimates the most frequent repositories in the stream from a fixed-size summary.

    A Misra-Gries summary is merged with each batch's counts (Agarwal et al., PODS 2012). After N
    events, an estimate undercounts by at most N / (counters + 1), regardless of order or batching.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_share: float = 0.005,
        counters: int = 2000,
    ) -> None:
        if min_share * (counters + 1) <= 1:
            raise ValueError(f"{counters} counters cannot find a share of {min_share}")
        self._summary = Table(spark, output, partition_by=None)
        self._min_share = min_share
        self._counters = counters

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the non-null repository names."""
        return stream.select("repo_name").dropna()

    def process(self, batch_df: DataFrame, batch: str) -> None:
        """Merge one micro-batch into the summary; the row with a null `repo_name` holds the exact total."""
        if self._summary.has(batch):
            return
        counts = batch_df.rollup("repo_name").agg(count("*").alias("n"))
        if not self._summary.is_new():
            counts = (
                counts.union(self._summary.read())
                .groupBy("repo_name")
                .agg(F.sum("n").alias("n"))
            )
        order = [desc("n"), asc_nulls_first("repo_name")]
        top_counts = counts.orderBy(*order).limit(self._counters + 2)
        full_window = Window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cutoff_count = or_zero(nth_value("n", self._counters + 2).over(full_window))
        decremented = col("n") - when(isnull("repo_name"), 0).otherwise(cutoff_count)
        self._summary.replace(
            top_counts.withColumn("n", decremented).filter("n > 0"), batch=batch
        )

    def read(self) -> DataFrame:
        """Return each repository that may have reached `min_share`, with its estimated count and the total."""
        summary = self._summary.read()
        total_events = summary.filter(isnull("repo_name")).agg(F.max("n")).scalar()
        estimates = summary.filter(all_not_null("repo_name")).select(
            "repo_name",
            col("n").alias("events_estimate"),
            total_events.alias("total_events"),
        )
        threshold = self._min_share - 1 / (self._counters + 1)
        return estimates.filter(
            col("events_estimate") >= col("total_events") * threshold
        )

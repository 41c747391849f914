"""Streaming applications that update multiple outputs from a single read of their input."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmill.functions.times import HOUR, utc_date
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.operators.events import parse_events
from feedmill.operators.metrics import standard_metrics
from feedmill.operators.polls import parse_successful_polls, explode_page_elements
from feedmill.operators.scoring import Scorer
from feedmill.operators.tracing import spans
from feedmill.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from feedmill.sinks.rewrites import add_rows
from feedmill.sinks.table import Table
from feedmill.sinks.topics import ParquetTopicSink
from feedmill.sinks.upserts import CHANGE_COLUMN
from feedmill.sources.streams import (
    DEFAULT_READ_LIMIT,
    NO_BYTE_LIMIT,
    Intake,
    stream_appended_rows,
)
from feedmill.streaming.ingest import EventLog, PublishedFeedIngest
from feedmill.streaming.metrics import MetricFolder, TopRepos
from feedmill.streaming.ordering import in_arrival_order
from feedmill.streaming.producer import PUBLISHED_ELEMENTS_SCHEMA, publish_elements
from feedmill.streaming.runner import (
    Job,
    create_foreach_batch_job,
    create_parquet_job,
    run_concurrently,
)
from feedmill.streaming.watermarked import (
    WATERMARK_DELAY_SECONDS,
    ClosedWindowTable,
    is_late,
)


class MetricsConsumer:
    """Builds six metric tables and a span log from raw records, counting every event however late.

    Records are read and parsed once. The seven outputs are updated concurrently from each batch's
    new events, and each checkpoints the batches it has committed. The event table commits last,
    so a replay produces the same new events for any output that missed them.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        scorer: Scorer,
        topics: Topics = DEFAULT_TOPICS,
    ) -> None:
        self.log = EventLog(spark, output, topics, on_changes=self._take)
        self.folders = [
            MetricFolder(spark, f"{output}/{metric.name}", metric)
            for metric in standard_metrics(scorer)
        ]
        self._spans = Table(spark, f"{output}/spans")

    def stages(self, records: DataFrame) -> list[list[Job]]:
        """Return the jobs for a stream of records, grouped by stage."""
        return [[self.log.job("events", records)]]

    def read(self) -> DataFrame:
        """Return the union of all six metrics: `metric, window_start, window_end, group_key, n`."""
        return _union_metrics(self.folders)

    def _take(self, changes: DataFrame, batch: str) -> None:
        events = changes.drop(CHANGE_COLUMN)
        metric_updates = [
            partial(table.process, table.prepare(events), batch)
            for table in self.folders
        ]
        run_concurrently(
            events.sparkSession,
            [*metric_updates, partial(add_rows, self._spans, spans(events), batch)],
        )


class ClosedMetricsConsumer:
    """Like `MetricsConsumer`, but each window is appended once, `delay` seconds after it ends.

    New events are sorted by arrival time in the `state` directory and aggregated by one watermarked
    stream per metric. Events too late for their hourly window are written to `<output>/late_events`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        scorer: Scorer,
        topics: Topics = DEFAULT_TOPICS,
        delay: int = WATERMARK_DELAY_SECONDS,
    ) -> None:
        metrics = standard_metrics(scorer)
        self.log = EventLog(spark, output, topics, on_changes=self._take)
        self.folders = [
            ClosedWindowTable(spark, f"{output}/{metric.name}", metric, delay)
            for metric in metrics
        ]
        self._spans = Table(spark, f"{output}/spans")
        self._unsorted = Table(spark, f"{state}/unsorted", partition_by=None)
        self._output = output
        self._state = state
        self._delay = delay

    def stages(
        self, records: DataFrame, read_limit: Intake = DEFAULT_READ_LIMIT
    ) -> list[list[Job]]:
        """Return the jobs for a stream of records; `read_limit` caps the aggregation jobs' batch size."""
        backlog = stream_appended_rows(self._unsorted, EVENT_SCHEMA, NO_BYTE_LIMIT)
        sort_job, events = in_arrival_order(
            backlog, f"{self._state}/arrivals", read_limit
        )
        late_events = events.filter(is_late(HOUR, self._delay)).withColumn(
            "date", utc_date("event_ts")
        )
        output_jobs = [table.job(table.metric.name, events) for table in self.folders]
        output_jobs.append(
            create_parquet_job(
                "late_events", late_events, f"{self._output}/late_events"
            )
        )
        return [[self.log.job("events", records)], [sort_job], output_jobs]

    def read(self) -> DataFrame:
        """Return the union of the closed windows of all six metrics."""
        return _union_metrics(self.folders)

    def _take(self, events: DataFrame, batch: str) -> None:
        add_rows(self._spans, spans(events), batch)
        self._unsorted.append(events.select(*EVENT_COLUMNS), batch, rebalance=False)


class FeedToTopRepos:
    """Pipeline from landed polls through topics and the event table to the hourly top ten repositories.

    No high-water mark is used, because it would skip late events. Instead, the event table
    deduplicates overlapping polls, so each event is counted exactly once.
    """

    def __init__(
        self, spark: SparkSession, output: str, topics: Topics = DEFAULT_TOPICS
    ) -> None:
        self.records = ParquetTopicSink(spark, f"{output}/topics")
        self.ingest = PublishedFeedIngest(spark, output, topics, on_changes=self._rank)
        self._top = TopRepos(spark, output)
        self._topics = topics

    def stages(
        self, polls: DataFrame, read_limit: Intake = DEFAULT_READ_LIMIT
    ) -> list[list[Job]]:
        """Return the jobs for a stream of polls; `read_limit` caps each batch read from the topics."""
        records = stream_appended_rows(
            self.records.table, PUBLISHED_ELEMENTS_SCHEMA, read_limit, compactable=True
        )
        return [
            [create_foreach_batch_job("topics", polls, self._publish)],
            [self.ingest.job("events", records)],
        ]

    def read(self) -> DataFrame:
        """Return one row per hour and rank."""
        return self._top.read()

    def _publish(self, polls: DataFrame, batch: str) -> None:
        parsed = parse_events(
            explode_page_elements(parse_successful_polls(polls)), col("element")
        )
        publish_elements(parsed, col("element"), self.records, self._topics, batch)

    def _rank(self, changes: DataFrame, batch: str) -> None:
        self._top.process(self._top.prepare(changes), batch)


def _union_metrics(tables: list[MetricFolder] | list[ClosedWindowTable]) -> DataFrame:
    return reduce(
        DataFrame.union, [table.metric.as_long_form(table.read()) for table in tables]
    )

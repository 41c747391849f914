"""Producer that publishes landed feed polls as keyed records, with one topic per event type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, desc, isnotnull, lit, when

from feedmill.functions import headers
from feedmill.functions.times import utc_date
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.operators.avro_values import ENCODE_FAILED, encode_elements
from feedmill.operators.polls import (
    ELEMENT_KEY,
    HTTP_OK,
    POLL_COLUMNS,
    POLL_ORDER,
    parse_successful_polls,
    id_number,
    explode_page_elements,
    extract_head_ids,
    with_id_and_type,
    with_poll_cursors,
)
from feedmill.operators.ranking import first_per_group
from feedmill.operators.records import route_to_topics
from feedmill.schemas import HEADERS_TYPE
from feedmill.scratch import cached
from feedmill.sinks.rewrites import ScanBounds
from feedmill.sinks.topics import TopicSink
from feedmill.sinks.totals import DerivedTable, RunningTotals
from feedmill.sources.registry import SchemaRegistry
from feedmill.sources.streams import DEFAULT_READ_LIMIT, Intake
from feedmill.streaming.ordering import sort_stream
from feedmill.streaming.runner import Job, create_foreach_batch_job

UNUSABLE_ID = "unusable_id"
# Schema that consumers use to read a topic directory written by `publish_elements`.
PUBLISHED_ELEMENTS_SCHEMA = f"poll_id bigint, pos int, ingest_ts timestamp, topic string, msg_value binary, headers {HEADERS_TYPE}"


def publish_elements(
    elements: DataFrame,
    value: Column,
    sink: TopicSink,
    topics: Topics,
    batch_id: str | None = None,
) -> None:
    """Publish polled elements, oldest first within each poll. Requires `id`, `type` and `reason` columns.

    Each poll gets its own trace, with one span per record.
    """
    traceparent = headers.traceparent(
        headers.new_trace_id("poller_id", "poll_id"),
        headers.new_span_id(col("poll_id"), col("pos")),
        lit(headers.SAMPLED_FLAG),
    )
    trace_header = headers.from_carrier(
        create_map(lit(headers.TRACEPARENT), traceparent)
    )
    metadata_columns = [name for name in ("id", "encoding") if name in elements.columns]
    passthrough_columns = [
        *ELEMENT_KEY,
        *metadata_columns,
        col("polled_at").alias("ingest_ts"),
        trace_header.alias("headers"),
    ]
    records = route_to_topics(
        elements, topics, value, passthrough_columns, original_json=col("element")
    )
    sink.publish(records, batch_id, order=["ingest_ts", "poll_id", desc("pos")])


class FeedPublisher:
    """Publishes the events of each poll that are newer than its poller's last seen ID.

    This high-water mark deduplicates overlapping consecutive polls without storing every ID.
    The first ID of each poll is persisted under `state_path`, so the marks survive a restart. With a
    `registry`, event types that have a schema are encoded as Avro.
    """

    def __init__(
        self,
        spark: SparkSession,
        sink: TopicSink,
        state_path: str,
        topics: Topics = DEFAULT_TOPICS,
        registry: SchemaRegistry | None = None,
    ) -> None:
        self._sink = sink
        self._heads = RunningTotals(spark, f"{state_path}/heads", {"head": "max"})
        self._day_ends = DerivedTable(
            self._heads, f"{state_path}/day_ends", _get_latest_poll_heads, ["poller_id"]
        )
        self._sorted_polls = f"{state_path}/polls"
        self._topics = topics
        self._registry = registry

    def stages(
        self, backlog: DataFrame, read_limit: Intake = DEFAULT_READ_LIMIT
    ) -> list[list[Job]]:
        """Return the job stages for a stream of polls read with `NO_BYTE_LIMIT`.

        Polls arrive out of order, so the first job sorts them. The second publishes them in
        micro-batches bounded by `read_limit`.
        """
        successful_polls = backlog.filter(col("http_status") == HTTP_OK).select(
            *POLL_COLUMNS, "http_status", "body"
        )
        sort_job, polls = sort_stream(
            successful_polls, self._sorted_polls, POLL_ORDER, read_limit
        )
        return [
            [sort_job],
            [create_foreach_batch_job("publish_feed", polls, self.process)],
        ]

    def process(self, polls: DataFrame, batch_id: str) -> None:
        """Publish one micro-batch of polls."""
        with cached(parse_successful_polls(polls)) as pages:
            heads = extract_head_ids(pages).select(
                *POLL_ORDER, "poller_id", "head", utc_date("polled_at").alias("date")
            )
            pages_with_marks = pages.join(self._marks(heads), "poll_id", "left")
            numeric_id = id_number(col("id"))
            elements = (
                with_id_and_type(explode_page_elements(pages_with_marks))
                .filter(coalesce(numeric_id > col("mark"), lit(True)))
                .withColumn("reason", when(numeric_id.isNull(), UNUSABLE_ID))
            )
            value = col("element")
            if self._registry:
                value = col("value")
                reject_reason = coalesce("reason", when(value.isNull(), ENCODE_FAILED))
                elements = encode_elements(elements, self._registry).withColumn(
                    "reason", reject_reason
                )
            publish_elements(elements, value, self._sink, self._topics, batch_id)
            self._day_ends.add(heads, batch_id)

    def _marks(self, heads: DataFrame) -> DataFrame:
        """Return the high-water marks (`poll_id, mark`) for the dates in `heads`.

        For all other dates, only the last head ID of the day is needed.
        """
        if not self._day_ends.table.is_new():
            dates = ScanBounds.of(heads, self._heads.table, "polled_at").partitions
            end_of_day_heads = self._day_ends.table.read(
                self._day_ends.table.partitions - dates
            )
            heads = (
                heads.unionByName(self._heads.table.read(dates))
                .unionByName(end_of_day_heads)
                .distinct()
            )
        return with_poll_cursors(heads).select("poll_id", "mark")


def _get_latest_poll_heads(heads: DataFrame) -> DataFrame:
    """Return the latest poll with a non-null head ID for each poller and date."""
    newest_first = [desc(name) for name in POLL_ORDER]
    return first_per_group(
        heads.filter(isnotnull("head")), ["poller_id", "date"], newest_first
    )

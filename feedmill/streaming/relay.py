"""Forward records to a broker that may reject some of them, without blocking the stream or losing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions.times import utc_date
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.schemas import RECORD_KEY
from feedmill.scratch import cached
from feedmill.sinks.table import Table
from feedmill.sinks.topics import TopicSink
from feedmill.sinks.upserts import append_new_records
from feedmill.streaming.runner import View


class Relay(View):
    """Forwards each event-topic record once to a sink, which should be a `ValidatingTopicSink`.

    The offsets of forwarded records are stored at `state_path`, so replayed records are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        sink: TopicSink,
        state_path: str,
        topics: Topics = DEFAULT_TOPICS,
    ) -> None:
        self._passed = Table(spark, state_path)
        self._sink = sink
        self._topics = topics

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter the stream to the event topics."""
        return stream.filter(self._topics.is_event_topic())

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        """Publish the new records of one micro-batch, in offset order within each partition."""

        def publish_new_records(new_offsets: DataFrame, _: str) -> None:
            self._sink.publish(
                records.join(new_offsets, list(RECORD_KEY), "left_semi"),
                batch_id,
                ["partition_no", "msg_offset"],
            )

        with cached(batch_df.distinct()) as records:
            offsets = records.select(
                *RECORD_KEY, "ingest_ts", utc_date("ingest_ts").alias("date")
            )
            append_new_records(
                self._passed,
                offsets,
                RECORD_KEY,
                batch_id,
                on_changes=publish_new_records,
            )

    def read(self) -> DataFrame:
        """Return the offsets of the forwarded records."""
        return self._passed.read()

"""Sinks for keyed records: Kafka, or a Parquet table partitioned by topic.

Records have the columns `topic`, `msg_key`, `msg_value` and optionally `headers`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from feedmill.functions.times import utc_date
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.operators.records import (
    dead_letter_from_bytes,
    record_bytes,
    rejection_time,
)
from feedmill.scratch import cached
from feedmill.sinks.rewrites import add_rows
from feedmill.sinks.table import Table
from feedmill.sources import kafka

ILLEGAL_TOPIC = "illegal_topic"
BAD_TOPIC = "bad_topic"
TOO_LARGE = "too_large"
PRODUCE_FAILED = "kafka_produce_failed"
# Slightly below the default 1 MiB limit of Kafka clients and brokers.
MAX_RECORD_BYTES = 1_000_000
FOLDER_COLUMN = "topic_folder"

_MAX_FOLDER_NAME = 200
# Bytes needed for a dead letter that holds a pointer to the original record.
_POINTER_BYTES = 256


class TopicSink(Protocol):
    """A sink that routes each record by its `topic` column."""

    def publish(
        self,
        records: DataFrame,
        batch: str | None = None,
        order: Sequence[Column | str] = (),
    ) -> None:
        """Publish the records, sorted by `order` within each task and topic."""


class ParquetTopicSink:
    """Writes records to Parquet exactly once, preserving any extra columns."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, partition_by=FOLDER_COLUMN)

    def publish(
        self,
        records: DataFrame,
        batch: str | None = None,
        order: Sequence[Column | str] = (),
    ) -> None:
        """Append each record to its topic's partition directory."""
        # Topic names come from the data, so sanitize them into directory names valid on any file system.
        safe_name = regexp_replace("topic", "[^A-Za-z0-9._-]", "_")
        output_df = records.withColumn(
            FOLDER_COLUMN, substring(safe_name, 1, _MAX_FOLDER_NAME)
        )
        self.table.append(
            output_df.sortWithinPartitions(FOLDER_COLUMN, *order),
            batch,
            rebalance=False,
        )

    def read(self) -> DataFrame:
        """Read all records published so far."""
        return self.table.read().drop(FOLDER_COLUMN)


class KafkaTopicSink:
    """Writes records to Kafka at least once. Requires Spark's Kafka connector on the classpath."""

    def __init__(self, servers: str, topics: Topics = DEFAULT_TOPICS) -> None:
        self._servers = servers
        self._topics = topics

    def publish(
        self,
        records: DataFrame,
        batch: str | None = None,
        order: Sequence[Column | str] = (),
    ) -> None:
        """Publish the records. Kafka does not track batch names, so a replayed batch is sent again."""
        ordered_df = records.sortWithinPartitions(*order) if order else records
        options = kafka.client_options(records.sparkSession, self._servers)
        self.outgoing(ordered_df).write.format("kafka").options(**options).save()

    def outgoing(self, records: DataFrame) -> DataFrame:
        """Convert records to the connector's schema, dead-lettering those with an invalid topic name."""
        is_valid = col("topic").rlike(kafka.VALID_TOPIC_PATTERN)
        details = [
            lit(ILLEGAL_TOPIC).alias("reason"),
            rejection_time().alias("ts"),
            "topic",
        ]
        updates = {
            "topic": when(is_valid, col("topic")).otherwise(self._topics.dead_letter),
            "msg_value": when(is_valid, col("msg_value")).otherwise(
                dead_letter_from_bytes("msg_value", *details)
            ),
        }
        return kafka.to_connector_columns(records.withColumns(updates))


class ValidatingTopicSink:
    """Quarantines records that a broker would reject, since a single one fails its batch on every retry.

    Each rejected record is stored in full in `refused`, with an `outcome` of bad_topic or too_large.
    Its dead letter carries a `pointer` to the stored row instead of the original payload.
    """

    def __init__(
        self,
        sink: TopicSink,
        refused: Table,
        max_bytes: int = MAX_RECORD_BYTES,
        topics: Topics = DEFAULT_TOPICS,
    ) -> None:
        if max_bytes < _POINTER_BYTES:
            raise ValueError(
                f"dead letters need a size limit of at least {_POINTER_BYTES} bytes"
            )
        self._sink = sink
        self._refused = refused
        self._max_bytes = max_bytes
        self._topics = topics

    def publish(
        self,
        records: DataFrame,
        batch: str | None = None,
        order: Sequence[Column | str] = (),
    ) -> None:
        """Publish valid records unchanged and replace invalid ones with dead letters."""
        message_cols = [
            name
            for name in ("msg_key", "msg_value", "headers")
            if name in records.columns
        ]
        too_large = record_bytes("headers" in message_cols) > self._max_bytes
        outcome = when(~col("topic").rlike(kafka.VALID_TOPIC_PATTERN), BAD_TOPIC).when(
            too_large, TOO_LARGE
        )
        details = {
            "reason": lit(PRODUCE_FAILED),
            "ts": rejection_time(),
            "outcome": outcome,
            "pointer": sha2(to_json(struct("topic", *message_cols)), 256),
        }
        dead_letter = to_json(
            struct(*[value.alias(name) for name, value in details.items()])
        ).cast("binary")
        dlq_cols = dict.fromkeys(message_cols) | {
            "topic": self._topics.dead_letter,
            "msg_value": dead_letter,
        }
        with cached(records):
            rejected = records.filter(outcome.isNotNull()).withColumns(
                details | {"date": utc_date(current_timestamp())}
            )
            add_rows(self._refused, rejected, batch)
            updates = {
                name: when(outcome.isNull(), col(name)).otherwise(value)
                for name, value in dlq_cols.items()
            }
            self._sink.publish(records.withColumns(updates), batch, order)


def open_topic_sink(
    spark: SparkSession, target: str, topics: Topics = DEFAULT_TOPICS
) -> TopicSink:
    """Return a Kafka sink for `kafka://host:port[,host:port]`, or a Parquet sink for a directory path."""
    servers = kafka.parse_bootstrap_servers(target)
    return (
        KafkaTopicSink(servers, topics) if servers else ParquetTopicSink(spark, target)
    )

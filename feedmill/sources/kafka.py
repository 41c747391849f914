"""Read Kafka topics using this library's record schema.

Requires Spark's Kafka connector (spark-sql-kafka) on the classpath. Kafka client options, such as
TLS or SASL settings, are read from session config keys prefixed with `spark.feedmill.kafka.`.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

SCHEME = "kafka://"
VALID_TOPIC_PATTERN = r"^[A-Za-z0-9._-]{1,249}\z"

_SETTING_PREFIX = "spark.feedmill."
_EARLIEST_OFFSET = -2

# Maps feedmill column names to Kafka connector column names.
_CONNECTOR_COLUMNS = {
    "topic": "topic",
    "partition_no": "partition",
    "msg_offset": "offset",
    "ingest_ts": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
    "headers": "headers",
}
_SENT_COLUMNS = ("topic", "msg_key", "msg_value", "headers")


def parse_bootstrap_servers(location: str) -> str | None:
    """Return the broker list from a `kafka://host:port[,host:port]` URI, or None for a path."""
    return location.removeprefix(SCHEME) if location.startswith(SCHEME) else None


def client_options(spark: SparkSession, servers: str) -> dict[str, str]:
    """Build broker connection options from `servers` and the session config."""
    settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if key.startswith(f"{_SETTING_PREFIX}kafka.")
    }
    options = {
        key.removeprefix(_SETTING_PREFIX): value for key, value in settings.items()
    }
    return options | {"kafka.bootstrap.servers": servers}


def reader_options(
    pattern: str, start: str, max_records: int | None = None
) -> dict[str, str]:
    """Build connector options to read all topics matching `pattern`, including headers."""
    options = {
        "subscribePattern": pattern,
        "startingOffsets": start,
        "includeHeaders": "true",
        # Keying by event type creates a hot Kafka partition, so split it across multiple tasks.
        "maxRecordsPerPartition": "500000",
    }
    if max_records:
        options["maxOffsetsPerTrigger"] = str(max_records)
    return options


def list_partitions(
    spark: SparkSession, servers: str, pattern: str
) -> list[tuple[str, int]]:
    """List `(topic, partition)` pairs for topics matching `pattern`, using the connector's Kafka client."""
    jvm = spark._jvm
    options = client_options(spark, servers)
    deserializer = jvm.org.apache.kafka.common.serialization.ByteArrayDeserializer()
    consumer = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(
        {key.removeprefix("kafka."): value for key, value in options.items()},
        deserializer,
        deserializer,
    )
    try:
        topics = consumer.listTopics()
        matching_topics = [
            topic
            for topic in topics
            if jvm.java.util.regex.Pattern.matches(pattern, topic)
        ]
        return [
            (topic, partition.partition())
            for topic in matching_topics
            for partition in topics[topic]
        ]
    finally:
        consumer.close()


def starting_offsets(
    partitions: Iterable[tuple[str, int]], saved_offsets: Mapping[tuple[str, int], int]
) -> str:
    """Build the `startingOffsets` JSON. It must list every partition, so missing offsets default to earliest."""
    offsets: dict[str, dict[int, int]] = {}
    for topic, partition in partitions:
        offsets.setdefault(topic, {})[partition] = saved_offsets.get(
            (topic, partition), _EARLIEST_OFFSET
        )
    return json.dumps(offsets)


def stream_topics(
    spark: SparkSession,
    servers: str,
    pattern: str,
    start: str,
    max_records: int | None = None,
) -> DataFrame:
    """Stream topics from `start` (latest, earliest or JSON offsets), up to `max_records` per micro-batch."""
    options = client_options(spark, servers) | reader_options(
        pattern, start, max_records
    )
    return from_connector_columns(
        spark.readStream.format("kafka").options(**options).load()
    )


def read_topics(spark: SparkSession, servers: str, pattern: str = ".*") -> DataFrame:
    """Batch-read matching topics from the earliest to the latest offsets."""
    options = client_options(spark, servers) | reader_options(pattern, "earliest")
    return from_connector_columns(spark.read.format("kafka").options(**options).load())


def from_connector_columns(df: DataFrame) -> DataFrame:
    """Rename Kafka connector columns to their feedmill names."""
    return df.select(
        *[
            col(connector_name).alias(name)
            for name, connector_name in _CONNECTOR_COLUMNS.items()
        ]
    )


def to_connector_columns(records: DataFrame) -> DataFrame:
    """Select the columns written to Kafka and rename them for the connector."""
    output_cols = [name for name in _SENT_COLUMNS if name in records.columns]
    return records.select(
        *[col(name).alias(_CONNECTOR_COLUMNS[name]) for name in output_cols]
    )

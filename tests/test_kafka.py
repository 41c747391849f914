"""Tests for the options and records passed to Spark's Kafka connector. No broker is required."""

from __future__ import annotations

import json

import pytest

from feedmill.functions.topics import DEFAULT_TOPICS
from feedmill.operators.records import record_bytes
from feedmill.sinks.table import Table
from feedmill.sinks.topics import ValidatingTopicSink, ParquetTopicSink, open_topic_sink
from feedmill.sources import kafka
from tests.comparison import collect_rows
from tests.made_up import create_df, record


def test_client_options_are_read_from_session_config(spark, configure):
    configure({"spark.feedmill.kafka.security.protocol": "SSL"})
    options = kafka.client_options(
        spark, kafka.parse_bootstrap_servers("kafka://a:1,b:2")
    )
    assert options == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "kafka.security.protocol": "SSL",
    }


def test_reader_options_include_headers_and_max_offsets_per_trigger():
    options = kafka.reader_options(DEFAULT_TOPICS.pattern, "latest", 100)
    assert (options["includeHeaders"], options["maxOffsetsPerTrigger"]) == (
        "true",
        "100",
    )


def test_committed_offsets_are_used_as_starting_offsets():
    offsets_json = kafka.starting_offsets(
        [("a", 0), ("a", 1), ("b", 0)], {("a", 1): 7, ("gone", 0): 3}
    )
    assert json.loads(offsets_json) == {"a": {"0": -2, "1": 7}, "b": {"0": -2}}


def test_oversized_record_is_stored_intact_and_referenced_by_dead_letter(
    spark, tmp_path
):
    values = [b"x" * 291, b"\xff" * 292]
    records_df = create_df(
        spark, "topic_records", [record(*args) for args in enumerate(values)]
    )
    sink = ParquetTopicSink(spark, f"{tmp_path}/topics")
    rejects_table = Table(spark, f"{tmp_path}/refused")
    ValidatingTopicSink(sink, rejects_table, max_bytes=300).publish(records_df)
    values_by_topic = dict(
        collect_rows(sink.read().filter(record_bytes() <= 300), "topic", "msg_value")
    )
    dead_letter = json.loads(values_by_topic.pop("code_events_dlq"))
    assert (
        values_by_topic == {"code_events.PushEvent": values[0]}
        and dead_letter["reason"] == "kafka_produce_failed"
    )
    assert collect_rows(rejects_table.read(), "pointer", "outcome", "msg_value") == [
        (dead_letter["pointer"], "too_large", values[1])
    ]
    with pytest.raises(ValueError):
        ValidatingTopicSink(sink, rejects_table, max_bytes=10)


def test_connector_columns_map_to_record_schema(spark):
    records_df = create_df(spark, "topic_records", [record(1, b"value")])
    connector_df = records_df.toDF(
        "topic", "partition", "offset", "timestamp", "key", "value", "headers"
    )
    assert kafka.from_connector_columns(connector_df).schema == records_df.schema


def test_record_with_invalid_topic_name_is_dead_lettered(spark):
    records_df = create_df(
        spark,
        "topic_records",
        [record(1, b"fine"), record(2, b"odd", topic="code_events.Pü sh")],
    )
    outgoing_df = open_topic_sink(spark, "kafka://a:1").outgoing(records_df)
    assert outgoing_df.columns == ["topic", "key", "value", "headers"]
    values_by_topic = dict(collect_rows(outgoing_df, "topic", "value"))
    dead_letter = json.loads(values_by_topic.pop("code_events_dlq"))
    assert (dead_letter["original"], dead_letter["reason"], dead_letter["topic"]) == (
        "odd",
        "illegal_topic",
        "code_events.Pü sh",
    )
    assert values_by_topic == {"code_events.PushEvent": b"fine"}

"""Tests for the producer: high-water marks, ordering, dead letters, trace headers and Avro encoding."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pytest

from feedmill import schemas
from feedmill.plans.feed import publish_feed
from feedmill.plans.workspace import delivered
from feedmill.sinks.topics import ParquetTopicSink
from feedmill.sources.registry import SchemaEntry, SchemaRegistry
from feedmill.sources.streams import NO_BYTE_LIMIT, Intake, stream_parquet, stream_table
from feedmill.streaming.producer import FeedPublisher
from feedmill.streaming.runner import Runner
from tests import plain_avro
from tests.comparison import collect_rows
from tests.made_up import (
    SCHEMAS,
    at,
    document,
    append_file,
    poll,
    read_rows,
    write_tables,
)

DLQ_TOPIC = "code_events_dlq"


@pytest.fixture
def publish(spark, tmp_path):
    """Return a helper that appends polls, runs a new producer and returns all records published so far."""

    def run(*polls: dict, registry: SchemaRegistry | None = None) -> list[dict]:
        polls_df = stream_parquet(
            spark,
            append_file(tmp_path / "polls", "feed_polls", list(polls)),
            schemas.POLL_SCHEMA,
        )
        sink = ParquetTopicSink(spark, f"{tmp_path}/topics")
        publisher = FeedPublisher(spark, sink, f"{tmp_path}/state", registry=registry)
        Runner(f"{tmp_path}/checkpoint").run(*publisher.stages(polls_df))
        return sink.read().toArrow().to_pylist()

    return run


def make_page(*ids: object) -> list[dict]:
    return [document(id) for id in ids]


def sent(records: list[dict]) -> list[tuple]:
    return sorted(
        (row["poll_id"], int(row["id"])) for row in records if row["topic"] != DLQ_TOPIC
    )


def test_high_water_mark_is_numeric_and_per_poller(publish):
    records = publish(
        poll(1, make_page("9", "8")),
        poll(2, make_page("10", 10, "9")),
        poll(3, make_page("9"), poller_id=2),
    )
    assert sent(records) == [(1, 8), (1, 9), (2, 10), (2, 10), (3, 9)]


def test_high_water_mark_persists_across_restarts_and_idle_days(publish):
    publish(poll(1, make_page("5", "4")))
    publish(
        poll(2, make_page("word", "5"), polled_at=at(days=2)),
        poll(3, make_page("99"), http_status=500),
    )
    records = publish(poll(4, make_page("6", "5", "4"), polled_at=at(days=9)))
    assert sent(records) == [(1, 4), (1, 5), (4, 6)]


def test_stale_page_lowers_high_water_mark(publish):
    records = publish(
        poll(1, make_page("7")), poll(2, make_page("3")), poll(3, make_page("7", "3"))
    )
    assert sent(records) == [(1, 7), (3, 7)]


def test_live_producer_processes_unordered_backlog_in_time_order(
    spark, sample_dir, tmp_path, configure
):
    class CaughtUp(Exception):
        """Raised to stop the stream, which would otherwise run indefinitely."""

    polls = read_rows(sample_dir, "feed_polls")
    batch_sizes = []
    configure({"spark.sql.files.maxRecordsPerFile": len(polls) // 3})

    def track_progress(reports: list[dict]) -> None:
        batch_sizes.extend(
            report["numInputRows"]
            for report in reports
            if report["name"] == "publish_feed"
        )
        if sum(batch_sizes) >= sum(row["http_status"] == 200 for row in polls):
            raise CaughtUp

    sink = ParquetTopicSink(spark, f"{tmp_path}/topics")
    backlog_df = stream_table(
        spark,
        write_tables(tmp_path / "data", 4, feed_polls=polls),
        "feed_polls",
        NO_BYTE_LIMIT,
    )
    stages = FeedPublisher(spark, sink, f"{tmp_path}/state").stages(
        backlog_df, Intake(max_files=1)
    )
    with pytest.raises(CaughtUp):
        Runner(
            f"{tmp_path}/checkpoint", interval_seconds=0.1, on_progress=track_progress
        ).run(*stages)
    assert len(batch_sizes) >= 3 and max(batch_sizes) <= len(polls) // 3
    assert collect_rows(delivered(sink), "poll_id", "pos") == collect_rows(
        publish_feed(spark, sample_dir), "poll_id", "pos"
    )


def test_preserves_json_number_precision(publish):
    element = r'{"id": "1", "a": [0.12345678901234567890123, 1e400, -0, 1.50], "b": "2.50, \"3.50]", "c": 1E+2}'
    values = [
        row["msg_value"] for row in publish(poll(1, [], body=f"[{element}, 1.50]"))
    ]
    parsed_values = [json.loads(value, parse_float=Decimal) for value in sorted(values)]
    assert repr(parsed_values[0]) == repr(json.loads(element, parse_float=Decimal))
    assert repr(parsed_values[1]["original"]) == "Decimal('1.50')"


def test_rejects_poll_with_trailing_content_after_json_array(publish):
    suffixes = [" <html>", "]", ",[]", "[]", " \n"]
    polls = [
        poll(n, [], body=json.dumps(make_page(n)) + suffix)
        for n, suffix in enumerate(suffixes)
    ]
    assert sent(publish(*polls)) == [(4, 4)]


def test_publishes_poll_oldest_first_in_single_trace(publish):
    records = publish(poll(1, make_page("3", "2", "1")))
    assert [row["id"] for row in records] == ["1", "2", "3"]
    assert {(row["topic"], row["msg_key"]) for row in records} == {
        ("code_events.PushEvent", b"PushEvent")
    }
    contexts = [
        re.fullmatch(rb"00-(\w{32})-(\w{16})-01", row["headers"][0]["value"])
        for row in records
    ]
    assert (
        len({context[1] for context in contexts}) == 1
        and len({context[2] for context in contexts}) == 3
    )


def test_routes_elements_without_valid_id_to_dlq(publish):
    invalid_elements = [document("word"), document(None), "text", 7, None]
    records = sorted(publish(poll(1, invalid_elements)), key=lambda row: row["pos"])
    dlq_messages = [
        json.loads(row["msg_value"]) for row in records if row["topic"] == DLQ_TOPIC
    ]
    assert [message["original"] for message in dlq_messages] == invalid_elements
    assert all(
        message["reason"] == "unusable_id" and isinstance(message["ts"], int)
        for message in dlq_messages
    )


def test_encodes_types_with_registered_schema_as_avro(publish):
    schema = SCHEMAS[1][2]
    push = document("3", payload={"size": 1})
    invalid_push = document("2")
    watch = document("1", type="WatchEvent", extra=[1])
    registry = SchemaRegistry([SchemaEntry(1, "PushEvent", 1, json.dumps(schema))])
    values = {
        row["topic"]: row["msg_value"]
        for row in publish(poll(1, [push, invalid_push, watch]), registry=registry)
    }
    assert plain_avro.decode(schema, values["code_events.PushEvent"]) == push
    assert json.loads(values["code_events.WatchEvent"]) == watch
    assert json.loads(values[DLQ_TOPIC])["reason"] == "encode_failed"

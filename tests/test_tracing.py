"""Tests that forwarding propagates trace context and leaves records otherwise unchanged."""

from __future__ import annotations

import re

from feedmill.jobs.publishing import forward
from feedmill.schemas import RECORD_KEY
from feedmill.sinks.topics import ParquetTopicSink
from feedmill.sources.tables import read_table
from tests.made_up import read_rows

TRACEPARENT_PATTERN = re.compile(
    rb"00-(?!0{32})([0-9a-f]{32})-(?!0{16})([0-9a-f]{16})-([0-9a-f]{2})"
)


def index_by_record_key(rows: list[dict]) -> dict[tuple, dict]:
    return {tuple(row[name] for name in RECORD_KEY): row for row in rows}


def header_values(row: dict) -> dict[str, bytes | None]:
    return {
        header["key"]: header["value"]
        for header in row["headers"] or []
        if header and header["key"] is not None
    }


def test_forward_propagates_trace_context_and_preserves_records(
    spark, data_dir, tmp_path
):
    sink = ParquetTopicSink(spark, str(tmp_path))
    forward(read_table(spark, data_dir, "topic_records"), sink)
    received = index_by_record_key(read_rows(data_dir, "topic_records"))
    forwarded = sink.read().toArrow().to_pylist()
    assert len({row["traceparent"] for row in forwarded}) == len(forwarded) > 0

    for key, sent in index_by_record_key(forwarded).items():
        assert (sent["msg_key"], sent["msg_value"]) == (
            received[key]["msg_key"],
            received[key]["msg_value"],
        )
        incoming_headers = header_values(received[key])
        outgoing_headers = header_values(sent)
        assert len(outgoing_headers) == len(sent["headers"])
        parent_span = TRACEPARENT_PATTERN.fullmatch(
            incoming_headers.pop("traceparent", None) or b""
        )
        child_span = TRACEPARENT_PATTERN.fullmatch(outgoing_headers.pop("traceparent"))
        assert child_span and outgoing_headers == incoming_headers
        if parent_span:
            assert (child_span[1], child_span[3]) == (
                parent_span[1],
                parent_span[3],
            ) and child_span[2] != parent_span[2]

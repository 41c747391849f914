"""Tests for event JSON parsing, validation and serialization."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql.functions import col

from feedmill.operators.events import serialize_event_json, parse_events, parse_records
from feedmill.plans import ingest
from tests.comparison import collect_rows
from tests.made_up import commit, document, event, create_df, record, write_tables


def collect_parsed_column(spark, values: list, column: str) -> list:
    """Parse the message values and return one column of the result, in input order."""
    records_df = create_df(
        spark, "topic_records", [record(*args) for args in enumerate(values)]
    )
    return [
        value
        for _, value in collect_rows(parse_records(records_df), "msg_offset", column)
    ]


def test_rejection_reason_is_first_failed_validation(spark):
    valid_json = json.dumps(document()).encode()
    # Synthetic values, deliberately corrupted for this test.
    cases = [
        (valid_json, None),
        (valid_json + b" trailing text", None),
        (document(7, actor=None, payload={"commits": [None]}), None),
        (None, "bad_json"),
        (b"", "bad_json"),
        (b"null", "bad_json"),
        (valid_json[:-1], "bad_json"),
        (b"[" + valid_json + b"]", "bad_json"),
        (valid_json.replace(b'"', b"'"), "bad_json"),
        (valid_json.replace(b"acme", b"\xffcme"), "bad_json"),
        (document(None, repo="acme/api"), "bad_json"),
        (document(actor=""), "bad_json"),
        (document(payload={"commits": {}}), "bad_json"),
        (document(payload={"commits": [{"author": "Ann"}]}), "bad_json"),
        (
            b'{"repo": "x", "payload": {"commits": 5, "a": {"b": ["}"]}}, "payload": null, '
            + valid_json[1:],
            None,
        ),
        (
            b'{"payload": {"commits": [{"author": 1, "author": {}}]}, '
            + valid_json[1:],
            None,
        ),
        (b'{"actor": "x", "org": {"actor": {}}, ' + valid_json[1:], "bad_json"),
        (valid_json[:-1] + b', "repo": "x"}', "bad_json"),
        (b"{1.5: 1, " + valid_json[1:], "bad_json"),
        ({"original": document(), "reason": "timeout", "ts": 1}, "missing_id"),
        (document("", created_at="never"), "missing_id"),
        (document(created_at=None), "bad_time"),
    ]
    values, reasons = zip(*cases)
    assert collect_parsed_column(spark, values, "reason") == list(reasons)


def test_timestamps_must_be_valid_and_include_timezone(spark):
    cases = {
        "2024-01-01T00:00:00.5+02:00": datetime(2023, 12, 31, 22, 0, 0, 500_000),
        "2024-02-29T23:59:59.9999999Z": datetime(2024, 2, 29, 23, 59, 59, 999_999),
        "2024-01-01T00:00:00.5+19:00": datetime(2023, 12, 31, 5, 0, 0, 500_000),
        "2024-01-01T00:00:00-23:59": datetime(2024, 1, 1, 23, 59),
        "2024-01-01T00:00:00+24:00": None,
        "2025-02-29T00:00:00+19:00": None,
        "2025-02-29T00:00:00Z": None,
        "2025-03-01T24:00:00Z": None,
        "2025-03-01T10:00:00": None,
        "2025-03-01 10:00:00Z": None,
        "2025-03-01T10:00:00Z\n": None,
        "2025-03-01": None,
    }
    assert collect_parsed_column(
        spark, [document(created_at=text) for text in cases], "event_ts"
    ) == list(cases.values())


def test_numeric_literals_are_preserved_and_last_duplicate_key_wins(spark):
    assert collect_parsed_column(
        spark, [document(10**30), b'{"id": "first", "id": "last"}'], "id"
    ) == [str(10**30), "last"]
    literals = ["1.50", "1.5", "1e3", "-0", "-0.0", "1e400"]
    assert (
        collect_parsed_column(
            spark,
            [
                f'{{"type": "2.50,", "n": 10, "id": {text} }}'.encode()
                for text in literals
            ],
            "id",
        )
        == literals
    )


def test_events_with_extreme_timestamps_can_be_stored(spark, tmp_path):
    timestamps = [
        "0001-01-01T00:00:00Z",
        "1582-10-04T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
        "9999-12-31T23:59:59Z",
    ]
    records = [
        record(offset, document(offset, created_at=text))
        for offset, text in enumerate(timestamps)
    ]
    stored_rows = collect_rows(
        ingest.ingest_events(spark, write_tables(tmp_path, topic_records=records)),
        "event_ts",
        "date",
    )
    expected_timestamps = [
        datetime.fromisoformat(text.removesuffix("Z")) for text in timestamps
    ]
    assert stored_rows == [(ts, ts.date()) for ts in expected_timestamps]


def test_json_round_trip_preserves_events(spark):
    events = [
        event("1", commits=[commit('say "hi"\n\\ 😀\x00'), None, commit(None, None)]),
        event("2", commits=[], actor_login=None, repo_name=""),
        event("3", commits=None, type=None),
    ]
    events_df = create_df(spark, "repo_events", events).drop("ingest_ts")
    parsed_df = parse_events(
        events_df.select(serialize_event_json().alias("text")), col("text")
    )
    assert collect_rows(parsed_df, *events_df.columns) == collect_rows(events_df)

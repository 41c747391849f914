"""Ingestion from the broker log neither loses nor duplicates records, and propagates failures."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedmill import schemas
from feedmill.functions.topics import Topics
from feedmill.jobs.publishing import quarantine, replay_dead_letters
from feedmill.sinks.table import Table
from feedmill.sinks.topics import ParquetTopicSink
from feedmill.sources.streams import (
    LATEST,
    Intake,
    stream_parquet,
    stream_records,
    stream_table,
)
from feedmill.sources.tables import read_table
from feedmill.streaming.alerts import CredentialAlerts
from feedmill.streaming.ingest import EventIngest, EventLog
from feedmill.streaming.resume import BacklogExporter
from feedmill.streaming.runner import Runner, create_foreach_batch_job
from tests.comparison import collect_rows
from tests.made_up import at, commit, document, event, create_df, append_file, record


def test_every_record_is_stored_or_dead_lettered_exactly_once(
    spark, awkward_dir, awkward_tables, tmp_path
):
    log = EventLog(spark, f"{tmp_path}/output")
    Runner(f"{tmp_path}/checkpoint").run(
        [log.job("log", stream_table(spark, awkward_dir, "topic_records"))]
    )
    expected_keys = {
        (row["topic"], row["partition_no"], row["msg_offset"])
        for row in awkward_tables["topic_records"]
        if re.fullmatch(r"code_events\.[^.]+", row["topic"])
    }
    stored_keys, rejected_keys = (
        collect_rows(table.read(), *schemas.RECORD_KEY)
        for table in (log.events, log.dead_letters)
    )
    assert (
        stored_keys
        and rejected_keys
        and sorted(stored_keys + rejected_keys) == sorted(expected_keys)
    )


def test_deduplication_keeps_earliest_record_even_if_it_arrives_late(spark, tmp_path):
    ingest = EventIngest(spark, str(tmp_path))
    batches = [
        [record(5, document("1")), record(6, document("2"))],
        [
            record(1, document("1", created_at="2025-03-01T00:00:00Z")),
            record(7, document("2", type="Changed")),
        ],
    ]
    for batch_id, records in enumerate(batches):
        ingest.process(create_df(spark, "topic_records", records), str(batch_id))
    assert collect_rows(ingest.read(), "id", "msg_offset", "date") == [
        ("1", 1, at(days=-5).date()),
        ("2", 6, at().date()),
    ]


def test_starting_at_latest_skips_existing_records_only_on_first_run(spark, tmp_path):
    ingest = EventIngest(spark, f"{tmp_path}/output")
    checkpoint = f"{tmp_path}/checkpoint"
    for offset, event_id in enumerate(["before", "after"]):
        source = append_file(
            tmp_path / "log", "topic_records", [record(offset, document(event_id))]
        )
        Runner(checkpoint).run(
            [
                ingest.job(
                    "ingest", stream_records(spark, source, checkpoint, start=LATEST)
                )
            ]
        )
    assert collect_rows(ingest.read(), "id") == [("after",)]


def test_empty_source_creates_empty_table_that_later_runs_populate(spark, tmp_path):
    (tmp_path / "log").mkdir()
    ingest = EventIngest(spark, f"{tmp_path}/output")
    job = ingest.job(
        "ingest", stream_parquet(spark, f"{tmp_path}/log", schemas.RECORD_SCHEMA)
    )
    Runner(f"{tmp_path}/checkpoint").run([job])
    assert ingest.read().isEmpty()
    append_file(tmp_path / "log", "topic_records", [record(1, document())])
    Runner(f"{tmp_path}/checkpoint").run([job])
    assert ingest.read().count() == 1


def test_read_limit_caps_micro_batch_size(spark, tmp_path):
    for offset in range(5):
        source = append_file(tmp_path / "log", "topic_records", [record(offset, None)])
    records_df = stream_parquet(
        spark, source, schemas.RECORD_SCHEMA, Intake(max_files=2)
    )
    batch_sizes = []
    Runner(f"{tmp_path}/checkpoint").run(
        [
            create_foreach_batch_job(
                "count", records_df, lambda df, _: batch_sizes.append(df.count())
            )
        ]
    )
    assert batch_sizes == [2, 2, 1]


def test_one_failing_stream_stops_the_others(spark, tmp_path):
    records_df = stream_parquet(
        spark,
        append_file(tmp_path / "log", "topic_records", [record(1, None)]),
        schemas.RECORD_SCHEMA,
    )
    jobs = [
        create_foreach_batch_job("healthy", records_df, lambda *_: None),
        create_foreach_batch_job("broken", records_df, lambda *_: 1 / 0),
    ]
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        Runner(f"{tmp_path}/checkpoint", interval_seconds=1).run(jobs)
    assert not spark.streams.active


def test_is_event_topic_excludes_dead_letter_and_retry_topics(spark):
    topics = ["a.b.Push", "a.b.dead", "a.b.Push.retry", "a.b.", "aXb.Push", "a.b_dlq"]
    records_df = create_df(
        spark, "topic_records", [record(1, None, topic=topic) for topic in topics]
    )
    assert collect_rows(
        records_df.filter(Topics("a.b", "a.b.dead").is_event_topic()), "topic"
    ) == [("a.b.Push",)]


def test_rerun_from_committed_offsets_reads_no_records(spark, awkward_dir, tmp_path):
    offsets_df = read_table(spark, awkward_dir, "consumer_offsets")
    counts = []
    for run_name in ("first", "second"):
        exporter = BacklogExporter(
            spark, f"{tmp_path}/{run_name}", offsets_df, "ingest"
        )
        Runner(f"{tmp_path}/{run_name}/checkpoint").run(
            exporter.jobs(stream_table(spark, awkward_dir, "topic_records"))
        )
        exporter.save_positions()
        offsets_df = offsets_df.unionByName(exporter.positions.read())
        counts.append(exporter.records.read().count())
    assert counts[0] > 0 and counts[1] == 0


def test_quarantined_payloads_are_recoverable_from_dead_letters(spark, tmp_path):
    # Synthetic values, deliberately corrupted for this test.
    values = [None, b"", b'{"cut": "\n', b"\x00\xff\xfe", "grüße".encode()]
    records_df = create_df(
        spark, "topic_records", [record(*args) for args in enumerate(values)] * 2
    )
    sink = ParquetTopicSink(spark, f"{tmp_path}/topics")
    for end_offset in (2, 5, 5):
        quarantine(
            records_df.filter(f"msg_offset < {end_offset}"),
            Table(spark, f"{tmp_path}/rejects"),
            sink,
        )

    def recover_payload(dead_letter: dict) -> bytes | None:
        if "original_hex" in dead_letter:
            return bytes.fromhex(dead_letter["original_hex"])
        return (
            None
            if dead_letter["original"] is None
            else dead_letter["original"].encode()
        )

    dead_letters = [
        json.loads(value) for (value,) in collect_rows(sink.read(), "msg_value")
    ]
    dead_letters.sort(key=lambda dead_letter: dead_letter["source"]["msg_offset"])
    assert [recover_payload(dead_letter) for dead_letter in dead_letters] == values


def test_dead_letter_replay_is_idempotent(spark, tmp_path):
    dead_letters = [
        {"original": document(event_id), "reason": "timeout", "ts": 1}
        for event_id in ("lost", "lost", "arrived", "")
    ]
    records = [
        record(offset, value, topic="code_events_dlq")
        for offset, value in enumerate([*dead_letters, b"{"])
    ]
    records.append(record(0, document("arrived")))
    sink = ParquetTopicSink(spark, f"{tmp_path}/topics")
    rejects_table = Table(spark, f"{tmp_path}/rejects")
    for _ in range(2):
        replay_dead_letters(
            create_df(spark, "topic_records", records), sink, rejects_table
        )
        [(value,)] = collect_rows(sink.read(), "msg_value")
        records.append(record(1, value))
    assert json.loads(value) == document("lost")
    assert collect_rows(rejects_table.read(), "reason") == [
        ("missing_id",),
        ("unreadable",),
    ]


def test_credential_alerts_do_not_persist_secret(spark, tmp_path):
    # Fake credential for this test.
    secret = "made-up-secret-0123456789"
    alerts = CredentialAlerts(spark, str(tmp_path))
    alerts.process(
        alerts.prepare(
            create_df(
                spark, "repo_events", [event(commits=[commit(f"token={secret}")])]
            )
        ),
        "1",
    )
    assert alerts.read().count() == 1
    assert not any(
        secret in str(pq.read_table(file).to_pylist())
        for file in Path(tmp_path).rglob("*.parquet")
    )

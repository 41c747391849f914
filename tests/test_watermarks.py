"""Tests for streams with bounded state: emitted rows, dropped rows and progress metrics."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from feedmill import schemas
from feedmill.plans import ingest, metrics, quality
from feedmill.plans.catalog import expected_sql
from feedmill.sinks.files import Folder
from feedmill.sources.streams import MAX_FILES_SETTING, stream_parquet
from feedmill.streaming.ordering import in_arrival_order
from feedmill.streaming.progress import ProgressLog
from feedmill.streaming.runner import Runner, create_parquet_job
from feedmill.streaming.watermarked import ClosedTopRepos, deduplicate_within_horizon
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.made_up import (
    LEXICON,
    at,
    commit,
    document,
    event,
    append_file,
    record,
    write_tables,
)


def test_closed_windows_are_emitted_once_with_dropped_row_counts(spark, tmp_path):
    def make_event(ingest_hour: int, event_hour: float, **fields: object) -> dict:
        return event(
            event_ts=at(hours=event_hour), ingest_ts=at(hours=ingest_hour), **fields
        )

    events = [make_event(hour, hour + 0.5) for hour in (0, 10, 20, 30)]
    events += [make_event(0, 0), make_event(0, 0, id=None), event(event_ts=None)]
    events += [
        make_event(30, 0.25),
        make_event(30, 0.25, id=None),
        make_event(30, 1, repo_name=None),
        make_event(30, 20.75),
    ]
    result_df = metrics.stream_late_drops(
        spark, write_tables(tmp_path, repo_events=events)
    )
    assert collect_rows(
        result_df, "window_start", "repo_name", "events_count", "dropped_rows"
    ) == [
        (at(), "acme/api", 2, 2),
        (at(hours=1), None, 0, 1),
        (at(hours=10), "acme/api", 1, 0),
        (at(hours=20), "acme/api", 2, 0),
    ]


def test_dropped_row_count_matches_late_event_audit(spark, sample_dir):
    dropped_count = sum(
        n
        for (n,) in collect_rows(
            metrics.stream_late_drops(spark, sample_dir), "dropped_rows"
        )
    )
    audit_df = quality.late_event_audit(spark, sample_dir).filter("delay_minutes = 10")
    assert dropped_count == sum(n for (n,) in collect_rows(audit_df, "lost")) > 100


def test_watermarked_consumer_matches_exact_consumer_on_closed_windows(spark, tmp_path):
    hours = [0, 0, 1, 23.99, 24, 30, 31.05]
    payload = {"commits": [commit("good"), None]}
    pushes = [
        document(created_at=f"{at(hours=hour).isoformat()}Z", payload=payload)
        for hour in hours
    ]
    records = [
        record(*args)
        for args in enumerate([*pushes, document(type=None, repo=None), None])
    ]
    lexicon = [
        {"token": token, "valence": valence} for token, valence in LEXICON.items()
    ]
    lexicon += [{"token": f"word{n}", "valence": 1.0} for n in range(60_000)]
    data_dir = write_tables(
        tmp_path, topic_records=records * 2, sentiment_lexicon=lexicon
    )
    exact_rows = collect_rows(run_sql(expected_sql(ingest.consume_metrics), data_dir))
    closed_rows = [
        row
        for row in exact_rows
        if row[2] <= at(hours=max(hours)) - timedelta(minutes=10)
    ]
    assert len({row[0] for row in closed_rows}) == 6 and len(closed_rows) < len(
        exact_rows
    )
    assert_same_rows(
        collect_rows(ingest.consume_closed_metrics(spark, data_dir)), closed_rows
    )


def test_closed_window_rankings_recover_from_crash_after_write(
    spark, tmp_path, monkeypatch
):
    ranking = ClosedTopRepos(spark, f"{tmp_path}/ranking")
    original_publish = Folder.publish

    def run_stream(*events: dict) -> None:
        stream_df = stream_parquet(
            spark,
            append_file(tmp_path / "events", "repo_events", list(events)),
            schemas.EVENT_SCHEMA,
        )
        sort_job, ordered_df = in_arrival_order(stream_df, f"{tmp_path}/arrivals")
        Runner(f"{tmp_path}/checkpoint").run(
            [sort_job], [ranking.job("ranking", ordered_df)]
        )

    def publish_then_crash(folder: Folder, draft: str, name: str) -> None:
        original_publish(folder, draft, name)
        if folder.path.endswith("ranking") and name.startswith("_batches"):
            raise ZeroDivisionError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(Folder, "publish", publish_then_crash)
        run_stream(event(repo_name="a"), event(repo_name="b"))
    run_stream(event(repo_name="b"), event(event_ts=at(hours=2)))
    assert collect_rows(ranking.read(), "place", "repo_name", "events_count") == [
        (1, "b", 2),
        (2, "a", 1),
    ]


def test_ids_are_deduplicated_only_within_horizon(spark, tmp_path):
    for hours, ids in [(0, "aab"), (0.5, "a"), (5, "c"), (6, "b"), (-100, "d")]:
        events = [event(id, ingest_ts=at(hours=hours)) for id in [*ids, "", None]]
        stream_df = stream_parquet(
            spark,
            append_file(tmp_path / "events", "repo_events", events),
            schemas.EVENT_SCHEMA,
        )
        sort_job, ordered_df = in_arrival_order(
            stream_df, f"{tmp_path}/arrivals", clock="ingest_ts"
        )
        dedup_job = create_parquet_job(
            "kept", deduplicate_within_horizon(ordered_df), f"{tmp_path}/kept"
        )
        Runner(f"{tmp_path}/checkpoint").run([sort_job], [dedup_job])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/kept"), "id") == [
        ("a",),
        ("b",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_bounded_dedup_preserves_all_ids_with_unordered_files_and_small_batches(
    spark, awkward_dir, configure
):
    configure({MAX_FILES_SETTING: 1})
    deduped_df = ingest.stream_dedup_recent_ids(spark, awkward_dir)
    input_rows = collect_rows(
        spark.read.parquet(f"{awkward_dir}/repo_events.parquet").filter("id != ''"),
        *deduped_df.columns,
    )
    ingest_times = defaultdict(list)
    for id, ingest_ts in collect_rows(deduped_df, "id", "ingest_ts"):
        ingest_times[id].append(ingest_ts)
    assert set(collect_rows(deduped_df)) < set(input_rows) and ingest_times.keys() == {
        row[0] for row in input_rows
    }
    assert all(
        b - a >= timedelta(hours=1)
        for times in ingest_times.values()
        for a, b in pairwise(times)
    )


def test_progress_log_accounts_for_every_row(spark, awkward_dir, awkward_tables):
    rows = ingest.stream_progress_log(spark, awkward_dir).orderBy("batch_id").collect()
    source_count = len(awkward_tables["topic_records"])
    rows_read = Counter()
    for row in rows:
        rows_read[row.query_name] += row.input_rows
        assert (row.total_rows, row.backlog_rows) == (
            rows_read[row.query_name],
            source_count - rows_read[row.query_name],
        )
        assert row.batch_ms >= row.sink_ms >= 0
    assert rows_read == {"types_1h": source_count} and len(rows) > 2
    assert {row.query_name for row in rows if row.state_rows} == {"types_1h"}
    assert any(row.rejected_rows for row in rows)


def test_kafka_backlog_uses_offsets_and_totals_persist_across_restarts(spark, tmp_path):
    for batch_id in range(2):
        report = {
            "name": "ingest",
            "runId": "run",
            "batchId": batch_id,
            "timestamp": "2025-03-06T00:00:00.000Z",
            "numInputRows": 5,
            "durationMs": {"triggerExecution": 20, "addBatch": 10},
            "stateOperators": [],
            "sources": [
                {
                    "endOffset": {"t": {"0": 5, "1": 7}},
                    "latestOffset": {"t": {"0": 9, "1": 8}},
                }
            ],
        }
        log = ProgressLog(spark, str(tmp_path))
        log.record([report])
    assert collect_rows(log.read(), "total_rows", "backlog_rows") == [(5, 5), (10, 5)]

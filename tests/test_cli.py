"""End-to-end CLI tests that chain commands as an operator would."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from feedmill.cli import main
from feedmill.plans.catalog import all_queries
from feedmill.sources.registry import load_bundled_push_schema
from feedmill.sources.tables import read_parquet
from tests import plain_avro
from tests.comparison import read_cross_checked_rows, collect_rows
from tests.made_up import (
    SCHEMAS,
    at,
    commit,
    document,
    event,
    append_file,
    record,
    schema_rows,
    write_tables,
)

ONCE_FROM_EARLIEST = "--start earliest --once"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `~` to `tmp_path`, checks the exit code and returns stdout."""

    def run_command(command: str, exit_code: int = 0) -> str:
        assert (
            main([arg.replace("~", str(tmp_path)) for arg in command.split()], spark)
            == exit_code
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda path, *columns: collect_rows(
        read_parquet(spark, f"{tmp_path}/{path}"), *columns
    )


@pytest.fixture(autouse=True)
def inputs(tmp_path: Path) -> None:
    push = document("1", payload={"size": 1, "commits": [commit("good")]})
    frame = plain_avro.frame(
        1, plain_avro.encode(SCHEMAS[1][2], push | {"id": "framed"})
    )
    records = [
        record(*args)
        for args in enumerate([push, push, document("2", type="WatchEvent"), frame])
    ]
    dead_letter = record(
        0, {"original": document("3"), "reason": "timeout"}, topic="code_events_dlq"
    )
    append_file(tmp_path / "log", "topic_records", [*records, dead_letter])
    append_file(
        tmp_path / "events",
        "repo_events",
        [event("1"), event("9", ingest_ts=at(days=1))],
    )
    append_file(
        tmp_path / "lexicon", "sentiment_lexicon", [{"token": "good", "valence": 2.0}]
    )
    append_file(tmp_path / "schemas", "avro_schemas", schema_rows())


def test_ingest_to_metrics_and_report_end_to_end(run, stored):
    for _ in range(2):
        run(
            f"ingest --source ~/log --output ~/lake --checkpoint ~/c --progress ~/progress {ONCE_FROM_EARLIEST}"
        )
    assert stored("lake/events", "id") == [("1",), ("2",)]
    assert stored("progress", "query_name", "batch_id") == [("ingest", 0)]
    run(
        "maintain sentiment_1h --events ~/lake/events --lookup ~/lexicon --output ~/mood --checkpoint ~/c --once"
    )
    assert stored("mood", "sentiment", "count") == [("positive", 1)]
    assert '{"metric":"top_repos","item":"acme/api","n":2}' in run(
        "profile --parquet ~/lake/events"
    )
    assert '"label":"positive"' in run(
        "dashboard --parquet ~/lake/events --lexicon ~/lexicon"
    )
    assert (
        "- acme/api: 2"
        in Path(
            run("report --parquet ~/lake/events --output ~/reports").strip()
        ).read_text()
    )


def test_consume_writes_six_metrics_and_spans(run, stored, tmp_path):
    run(
        f"consume --source ~/log --lexicon ~/lexicon --output ~/out --checkpoint ~/c {ONCE_FROM_EARLIEST}"
    )
    assert stored("out/types_24h", "type", "count") == [
        ("PushEvent", 2),
        ("WatchEvent", 1),
    ]
    assert stored("out/spans", "event_id") == [("1",), ("1",), ("2",)]
    for metric in (
        "events_by_repo_1h",
        "types_1h",
        "types_24h",
        "commits_1h",
        "tz_24h",
        "sentiment_1h",
    ):
        assert list((tmp_path / "out" / metric).rglob("date=2025-03-06/*.parquet"))


def test_consume_accepts_custom_scorer(run, stored):
    # This scorer returns 0 for every message, whereas the lexicon scores the duplicated commit as positive.
    run(
        f"consume --source ~/log --scorer pandas:isna --output ~/out --checkpoint ~/c {ONCE_FROM_EARLIEST}"
    )
    assert stored("out/sentiment_1h", "sentiment", "count") == [("neutral", 2)]


def test_raw_api_responses_are_published_consumed_and_ranked(run, stored, tmp_path):
    response_path = tmp_path / "answers" / "poller" / "1.json"
    response_path.parent.mkdir(parents=True)
    response_path.write_text(json.dumps([document("2"), document("")], indent=2))
    feed_args = "--input ~/answers --raw-answers --topic-prefix feed --dead-letter-topic lost --checkpoint ~/c --once"
    run(f"publish-feed {feed_args} --output ~/topics")
    assert stored("topics", "topic") == [("feed.PushEvent",), ("lost",)]
    run(
        f"ingest --source ~/topics --topic-prefix feed --output ~/lake --checkpoint ~/c {ONCE_FROM_EARLIEST}"
    )
    assert stored("lake/events", "id") == [("2",)]
    run(f"feed-to-top-repos {feed_args} --output ~/out")
    assert stored("out/top_repos_1h", "place", "repo_name") == [(1, "acme/api")]


@pytest.mark.parametrize(
    "command, path, column, expected",
    [
        (
            "ingest-mixed --registry ~/schemas",
            "out/events",
            "id",
            ["1", "1", "2", "framed"],
        ),
        ("consume-avro --registry ~/schemas", "out/events", "id", ["framed"]),
        ("trace", "out", "event_id", ["1", "1", "2"]),
        ("track-issues", "out/items", "repo_name", []),
        ("track-renames", "out/periods", "repo_name", []),
        ("throughput", "out/readings", "events_processed", [4]),
    ],
)
def test_consumer_commands_write_expected_output(
    run, stored, command, path, column, expected
):
    run(
        f"{command} --source ~/log --output ~/out --checkpoint ~/c {ONCE_FROM_EARLIEST}"
    )
    assert [value for (value,) in stored(path, column)] == expected


@pytest.mark.parametrize(
    "command, topics",
    [
        ("republish --parquet ~/events", [".PushEvent"] * 2),
        (
            f"relay --source ~/log --refused ~/refused --checkpoint ~/c {ONCE_FROM_EARLIEST}",
            [".PushEvent"] * 4,
        ),
        ("publish-audit --source ~/log", ["_audit"] * 4),
        ("forward --source ~/log", [".PushEvent"] * 4),
        ("quarantine --source ~/log --rejects ~/rejects", ["_dlq"]),
        ("replay-dead-letters --source ~/log --rejects ~/rejects", [".PushEvent"]),
        (
            "upgrade-avro --source ~/log --registry ~/schemas --rejects ~/rejects",
            [".PushEvent"],
        ),
    ],
)
def test_producer_commands_publish_to_expected_topics(run, stored, command, topics):
    run(f"{command} --output ~/topics")
    assert stored("topics", "topic") == [(f"code_events{suffix}",) for suffix in topics]


def test_synthetic_pushes_are_framed_with_registered_schema(run, stored, tmp_path):
    (tmp_path / "push.avsc").write_text(load_bundled_push_schema())
    assert (
        run(
            "register-schema --registry ~/registry --event-type PushEvent --schema-file ~/push.avsc"
        )
        == "1\n"
    )
    run("synthesize --count 3 --output ~/pushes")
    run("publish-avro --parquet ~/pushes --registry ~/registry --output ~/topics")
    frames = [value for (value,) in stored("topics", "msg_value")]
    assert {frame[:5] for frame in frames} == {b"\0\0\0\0\1"}
    decoded = [
        plain_avro.decode(json.loads(load_bundled_push_schema()), frame[5:])
        for frame in frames
    ]
    assert sorted(push["payload"]["size"] for push in decoded) == [1, 2, 3]


def test_duplicate_records_in_topic_directory_are_all_delivered(run, stored):
    for _ in range(2):
        run("publish-avro --parquet ~/events --registry ~/registry --output ~/topics")
    assert json.loads(run("check-delivery --source ~/topics"))["delivered"] == 4
    run(
        f"consume-avro --source ~/topics --registry ~/registry --output ~/out --checkpoint ~/c {ONCE_FROM_EARLIEST}"
    )
    assert stored("out/events", "id") == [("1",), ("1",), ("9",), ("9",)]


def test_resume_starts_from_committed_offsets(run, stored, tmp_path):
    offset_row = dict(
        consumer="me",
        topic="code_events.PushEvent",
        partition_no=0,
        next_offset=2,
        committed_at=at(),
    )
    append_file(tmp_path / "positions", "consumer_offsets", [offset_row])
    run(
        "resume --source ~/log --positions ~/positions --consumer me --output ~/out --checkpoint ~/c"
    )
    assert stored("out/records", "msg_offset") == [(2,), (3,)]
    assert stored("out/positions", "next_offset") == [(4,)]


def test_archive_merge_compaction_and_backfill(spark, run, stored, tmp_path):
    run("merge --table ~/archive --parquet ~/events --source ~/log --rejects ~/rejects")
    small_files = sorted(
        file.name for file in tmp_path.glob("archive/date=*/*.parquet")
    )
    run("compact --table ~/archive")
    assert [
        Path(line).name for line in run("superseded --table ~/archive").splitlines()
    ] == small_files
    assert read_cross_checked_rows(spark, tmp_path / "archive", "id") == [
        ("1",),
        ("2",),
        ("9",),
    ]
    run("backfill --table ~/counts --parquet ~/archive")
    assert stored("counts", "events_count", "late_count") == [(3, 1)]


def test_compact_supports_any_table_but_rejects_overwrite(run, stored):
    run("compact --parquet ~/events --table ~/archive")
    with pytest.raises(SystemExit):
        run("compact --parquet ~/events --table ~/archive")
    run("republish --parquet ~/archive --output ~/topics")
    for _ in range(2):
        run(
            f"trace --source ~/topics --output ~/spans --checkpoint ~/c {ONCE_FROM_EARLIEST}"
        )
        run("compact --table ~/topics")
    assert stored("topics", "id") == stored("spans", "event_id") == [("1",), ("9",)]
    run(
        "maintain types_24h --events ~/archive --output ~/types --checkpoint ~/c --once"
    )
    assert stored("types", "count") == [(2,)]


def test_incremental_metrics_match_rebuild_after_correction_and_compaction(
    spark, run, stored, tmp_path
):
    def refresh_metric(name: str) -> list[tuple]:
        run(
            f"maintain types_24h --events ~/lake/events --output ~/{name} --checkpoint ~/c/{name} --once"
        )
        return read_cross_checked_rows(spark, tmp_path / name, "type", "count")

    ingest_command = (
        f"ingest --source ~/log --output ~/lake --checkpoint ~/c {ONCE_FROM_EARLIEST}"
    )
    run(ingest_command)
    assert refresh_metric("old") == [("PushEvent", 1), ("WatchEvent", 1)]
    earlier_duplicate = record(7, document("2", type="ForkEvent"), ingest_ts=at(-1))
    append_file(
        tmp_path / "log",
        "topic_records",
        [
            earlier_duplicate,
            record(8, document("3", created_at="2025-03-06T09:00:00Z")),
        ],
    )
    run(ingest_command)
    run("compact --table ~/lake/events")
    assert (
        refresh_metric("old")
        == refresh_metric("new")
        == [("ForkEvent", 1), ("PushEvent", 2)]
    )
    run(
        "maintain closed_top_repos_1h --events ~/lake/events --output ~/closed --checkpoint ~/c --once"
    )
    assert stored("closed", "window_start", "events_count") == [(at(), 2)]


def test_check_delivery_exits_with_code_2_on_offset_gap_or_timeout(run, tmp_path):
    run("check-delivery --source ~/log")
    run("check-delivery --source ~/log --timeout 0", exit_code=2)
    append_file(tmp_path / "log", "topic_records", [record(9, None)])
    run("check-delivery --source ~/log", exit_code=2)
    run("check-delivery --source ~/log --max-rows 4")


def test_queries_are_listed_and_run_by_name(run, tmp_path):
    assert set(all_queries()) <= set(run("--list-queries").splitlines())
    write_tables(tmp_path / "data", repo_events=[event()])
    assert json.loads(run("query active_actors_daily --data-dir ~/data"))["active"] == 1

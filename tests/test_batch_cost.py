"""Test that a small batch's I/O (files read, bytes written) does not grow with ten times as much history."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from feedmill.operators.scoring import Lexicon
from feedmill.sinks import rewrites
from feedmill.streaming.activity import ActorSessions, ForkFollowUps, RepoTotals
from feedmill.streaming.alerts import CredentialAlerts, MassForkAlerts
from feedmill.streaming.consumer import MetricsConsumer
from feedmill.streaming.ingest import DistinctEvents, EventIngest
from feedmill.streaming.metrics import Throughput, TopRepos
from tests.made_up import at, commit, document, event, create_df, record

IDS_PER_DAY = 10**10


def make_day_events(day: int, hours: range) -> list[dict]:
    return [
        event(
            str((50 + day) * IDS_PER_DAY + hour * 10**8),
            type="ForkEvent",
            event_ts=at(days=day, hours=hour),
        )
        for hour in hours
    ]


def as_record(row: dict) -> dict:
    content = document(row["id"], created_at=f"{row['event_ts'].isoformat()}Z")
    return record(
        int(row["ingest_ts"].timestamp()), content, ingest_ts=row["ingest_ts"]
    )


def consumer(spark, output: str):
    return MetricsConsumer(
        spark, output, Lexicon(create_df(spark, "sentiment_lexicon", []))
    ).log


VIEWS: dict[str, tuple[Callable, str]] = {
    "ingest": (EventIngest, "topic_records"),
    "consumer": (consumer, "topic_records"),
    "throughput": (Throughput, "topic_records"),
    "distinct": (DistinctEvents, "repo_events"),
    "top_repos": (TopRepos, "repo_events"),
    "sessions": (ActorSessions, "repo_events"),
    "forks": (ForkFollowUps, "repo_events"),
    "mass_forks": (MassForkAlerts, "repo_events"),
}
KEYED_VIEWS = {"repo_totals": RepoTotals, "credentials": CredentialAlerts}


def list_data_files(path: Path) -> set[Path]:
    """Return the data files that a Parquet reader would discover at `path`."""
    visible_files = (
        file
        for file in path.rglob("*.parquet")
        if "/_" not in f"/{file.relative_to(path)}"
    )
    return {path} if path.is_file() else set(visible_files)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, run_selected):
    """Measure the files read and bytes written by one batch, with a short and a long history."""
    root = tmp_path_factory.mktemp("costs")
    original_parquet = DataFrameReader.parquet
    files_read = []

    def track_parquet_reads(reader, *paths, **options):
        files_read.extend(
            file for path in paths for file in list_data_files(Path(path))
        )
        return original_parquet(reader, *paths, **options)

    def measure_batch_io(name: str, history_days: int) -> tuple[int, int]:
        (view_factory, table), output = VIEWS[name], root / f"{name}-{history_days}"
        view = view_factory(spark, str(output))

        def process_batch(batch_id: str, rows: list[dict]) -> set[Path]:
            rows = list(map(as_record, rows)) if table == "topic_records" else rows
            view.process(
                view.prepare(create_df(spark, table, rows).coalesce(1)), batch_id
            )
            return set(output.rglob("*.parquet"))

        process_batch(
            "history",
            [
                row
                for day in range(-history_days, 0)
                for row in make_day_events(day, range(0, 24, 6))
            ],
        )
        files_before = process_batch("morning", make_day_events(0, range(3)))
        start_index = len(files_read)
        correction = make_day_events(-1, range(1))[0] | {"ingest_ts": at(-1, days=-1)}
        new_files = (
            process_batch("noon", [*make_day_events(0, range(3, 6)), correction])
            - files_before
        )
        return len(files_before.intersection(files_read[start_index:])), sum(
            file.stat().st_size for file in new_files
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", track_parquet_reads)
        return run_selected(
            lambda name: name in VIEWS
            and (measure_batch_io(name, 3), measure_batch_io(name, 30))
        )


@pytest.mark.parametrize("name", VIEWS)
def test_batch_io_does_not_grow_with_history(results, name):
    (baseline_files_read, baseline_bytes_written), (files_read, bytes_written) = (
        results[name].result()
    )
    assert (
        0 < files_read <= baseline_files_read
        and 0 < bytes_written <= 1.1 * baseline_bytes_written
    )


@pytest.mark.parametrize("name", KEYED_VIEWS)
def test_table_without_date_partitions_rewrites_only_files_with_changed_keys(
    spark, tmp_path, configure, monkeypatch, name
):
    configure({"spark.sql.files.maxRecordsPerFile": 50})
    monkeypatch.setattr(rewrites, "SMALL_FILE_BYTES", 1)
    # Fake credentials for testing.
    events = [
        event(repo_name=f"repo/{n}", commits=[commit(f"token=made-up-secret-{n:04}")])
        for n in range(1_000)
    ]
    bytes_written = []
    for num_keys in (100, 1_000):
        view, file_snapshots = KEYED_VIEWS[name](spark, f"{tmp_path}/{num_keys}"), []
        for batch_id, rows in enumerate([events[:num_keys], events[7:8]]):
            view.process(
                view.prepare(create_df(spark, "repo_events", rows)), str(batch_id)
            )
            file_snapshots.append(set(tmp_path.glob(f"{num_keys}/**/*.parquet")))
        bytes_written.append(
            sum(file.stat().st_size for file in file_snapshots[1] - file_snapshots[0])
        )
    assert 0 < bytes_written[1] <= 1.1 * bytes_written[0]

"""Test that maintenance jobs are idempotent and atomic, and do not rewrite unaffected date partitions."""

from __future__ import annotations

import pytest

from feedmill.jobs import archive
from feedmill.schemas import EVENT_COLUMNS
from feedmill.sinks import table as table_module
from feedmill.sinks.parquet import write_parquet
from feedmill.sinks.table import Table
from feedmill.sources.tables import read_table
from tests.comparison import read_cross_checked_rows, collect_rows
from tests.made_up import at, commit, document, event, create_df, record

INACTIVE_DAY = at(days=-3)


def list_inactive_day_files(table: Table) -> list[str]:
    files = table.read({str(INACTIVE_DAY.date())}).inputFiles()
    assert files
    return files


def test_merge_moves_corrected_event_to_new_date_partition(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/events")
    rejects = Table(spark, f"{tmp_path}/rejects")
    existing = [
        event("quiet", event_ts=INACTIVE_DAY),
        event("moved", event_ts=at(days=-1)),
        event("tie", repo_name="old"),
    ]
    archive.upsert_latest(table, create_df(spark, "repo_events", existing))
    files_before = list_inactive_day_files(table)
    values = [
        document("tie"),
        document("moved", repo=None),
        document("new"),
        document(""),
    ]
    records_df = create_df(
        spark, "topic_records", [record(*item) for item in enumerate(values)]
    )
    for _ in range(2):
        archive.merge_records(table, records_df, rejects)
        assert collect_rows(table.read(), "id", "repo_name", "date") == [
            ("moved", None, at().date()),
            ("new", "acme/api", at().date()),
            ("quiet", "acme/api", INACTIVE_DAY.date()),
            ("tie", "old", at().date()),
        ]
        assert len(read_cross_checked_rows(spark, table.path, "id", "repo_name")) == 4
        assert collect_rows(rejects.read(), "reason") == [("missing_id",)]
    assert list_inactive_day_files(table) == files_before


def test_backfill_rerun_does_not_double_count_late_events(spark, tmp_path):
    ingest_times = [at(minutes=70), at(0.000001, minutes=70), at(days=2)]
    events = [event(ingest_ts=ingest_ts) for ingest_ts in ingest_times] + [
        event(event_ts=INACTIVE_DAY)
    ]
    events = create_df(spark, "repo_events", events)
    counts_table = Table(spark, str(tmp_path))
    counts_table.append(archive.count_hourly_events(events, late=False))
    files_before = list_inactive_day_files(counts_table)
    for _ in range(2):
        archive.backfill(counts_table, events)
        actual = read_cross_checked_rows(
            spark, tmp_path, "window_start", "events_count", "late_count"
        )
        assert actual == [(INACTIVE_DAY, 1, 0), (at(), 3, 2)]
    assert list_inactive_day_files(counts_table) == files_before


def test_in_place_compaction_preserves_all_rows(spark, awkward_dir, tmp_path):
    events_df = read_table(spark, awkward_dir, "repo_events")
    table = Table(spark, str(tmp_path))
    archive.write_and_verify(table, archive.with_event_date(events_df))
    table.append(table.read())
    archive.compact(table)
    assert read_cross_checked_rows(spark, tmp_path, *EVENT_COLUMNS) == collect_rows(
        events_df.union(events_df)
    )
    assert len(table.read().inputFiles()) == len(table.partitions)


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.distinct(),
        lambda df: df.replace("ann", None),
        lambda df: df.selectExpr(
            "* EXCEPT (commits)", "array_compact(commits) AS commits"
        ),
    ],
)
def test_compaction_that_changes_rows_is_not_committed(
    spark, tmp_path, monkeypatch, damage
):
    table = Table(spark, str(tmp_path))
    table.append(
        archive.with_event_date(
            create_df(spark, "repo_events", [event(commits=[commit("fix"), None])] * 2)
        )
    )
    files_before = table.read().inputFiles()
    monkeypatch.setattr(
        table_module,
        "write_parquet",
        lambda df, *args: write_parquet(damage(df), *args),
    )
    with pytest.raises(archive.RewriteValidationError):
        archive.compact(table)
    assert table.read().inputFiles() == files_before

"""Streaming results do not depend on batching, arrival order or crashes between writes."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from feedmill.plans.catalog import all_queries, expected_sql
from feedmill.plans.workspace import Workspace
from feedmill.sinks import rewrites
from feedmill.sinks.files import Folder
from feedmill.sources.streams import MAX_FILES_SETTING
from tests.comparison import assert_same_table, run_sql

QUERIES = all_queries()
DETERMINISTIC_STREAMS = [
    "publish_feed",
    "feed_to_top_repos",
    "ingest_events",
    "consume_metrics",
    "mixed_format_ingest",
    "avro_consume_framed",
    "stream_dedup_events",
    "stream_resume_from_offsets",
    "stream_trace_spans",
    "stream_throughput_30s",
    "stream_timezones_24h",
    "stream_languages_1h",
    "stream_top_repos_1h",
    "stream_repo_totals_upsert",
    "stream_actor_sessions",
    "stream_fork_to_pull_request",
    "stream_mass_fork_alerts",
    "stream_credential_alerts",
    "stream_watchlist_activity",
    "stream_issue_lifecycle",
    "stream_repo_name_history",
    "metrics_follow_corrections",
    "divert_unsendable_records",
    "consume_closed_metrics",
    "stream_closed_top_repos_1h",
    "stream_late_drops",
]
CRASH_MESSAGE = "simulated crash"
# A job's writes are numbered from 1. Crashes are injected just before or just after the listed writes
# commit, and midway through the job's first swap that removes a file.
CRASH_BEFORE, CRASH_AFTER = (2,), (1, 4, 5)


def make_jobs_crash(monkeypatch: pytest.MonkeyPatch) -> None:
    """Inject crashes into selected writes of every job, and restart the job until it succeeds."""
    write_counts, interrupted_roots = Counter(), set()
    original_publish = Folder.publish
    original_remove = Folder.remove
    original_run = Workspace.run

    def find_job_root(folder: Folder) -> str | None:
        return next(
            (root for root in list(write_counts) if folder.path.startswith(root)), None
        )

    def flaky_publish(folder, draft, name):
        root, write_number = find_job_root(folder), 0
        if root and name.startswith("_swapping"):
            write_number = write_counts[root] = write_counts[root] + 1
        if write_number not in CRASH_BEFORE:
            original_publish(folder, draft, name)
        if write_number in CRASH_BEFORE + CRASH_AFTER:
            raise RuntimeError(CRASH_MESSAGE)

    def flaky_remove(folder, name):
        original_remove(folder, name)
        if (root := find_job_root(folder)) and root not in interrupted_roots:
            interrupted_roots.add(root)
            raise RuntimeError(CRASH_MESSAGE)

    def run_with_restarts(workspace, *stages):
        write_counts[workspace.root], crashed = 0, False
        while True:
            try:
                original_run(workspace, *stages)
                break
            except StreamingQueryException as error:
                if CRASH_MESSAGE not in str(error):
                    raise
                crashed = True
        assert crashed
        del write_counts[workspace.root]

    monkeypatch.setattr(Folder, "publish", flaky_publish)
    monkeypatch.setattr(Folder, "remove", flaky_remove)
    monkeypatch.setattr(Workspace, "run", run_with_restarts)


@pytest.fixture(scope="module")
def results(spark, awkward_dir, run_selected):
    """Run the selected queries with one file per micro-batch, a low compaction threshold and injected crashes."""
    spark.conf.set(MAX_FILES_SETTING, 1)
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(rewrites, "MERGE_AT", 3)
        make_jobs_crash(monkeypatch)
        futures = run_selected(lambda name: QUERIES[name](spark, awkward_dir).toArrow())
    spark.conf.unset(MAX_FILES_SETTING)
    return futures


@pytest.mark.parametrize("name", DETERMINISTIC_STREAMS)
def test_out_of_order_batches_and_crashes_do_not_change_results(
    spark, awkward_dir, results, name
):
    query = QUERIES[name]
    sql = expected_sql(QUERIES[name])
    expected = run_sql(sql, awkward_dir) if sql else query(spark, awkward_dir).toArrow()
    assert_same_table(results[name].result(), expected)

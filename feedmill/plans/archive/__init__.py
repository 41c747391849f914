"""Queries that derive, update and compact stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.columns import or_zero
from feedmill.jobs import archive
from feedmill.jobs.publishing import republish
from feedmill.operators.events import explode_commits
from feedmill.operators.metrics import EVENTS_BY_REPO_1H
from feedmill.plans.workspace import Workspace
from feedmill.schemas import EVENT_SCHEMA
from feedmill.scratch import materialize
from feedmill.sources.streams import Intake, stream_changes, stream_table
from feedmill.sources.tables import read_table
from feedmill.streaming.metrics import MetricFolder


def commit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the commits nested in events into a separate table, partitioned by date.

    Returns one row per array element, including null elements, with the event's id, repository and timestamp.
    """
    commits = explode_commits(read_table(spark, data_dir, "repo_events"))
    return Workspace(spark, "commit_table").store("commits", commits, rebalance=False)


def republish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored events to their topics as nested JSON.

    This lets a new consumer rebuild its state. Events without an id are dropped; duplicates are
    republished.
    """
    topics = Workspace(spark, "republish_archive").topics()
    republish(read_table(spark, data_dir, "repo_events"), topics)
    return topics.read().selectExpr(
        "id",
        "topic",
        "string(msg_key) AS msg_key",
        "created_at",
        "string(msg_value) AS msg_value",
    )


def merge_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid broker events into the archive and return the merge outcome for each id.

    The record with the latest `ingest_ts` takes precedence. `outcome` is inserted, updated or kept.
    """
    workspace = Workspace(spark, "merge_into_archive")
    event_table = workspace.table("events")
    archive.upsert_latest(event_table, read_table(spark, data_dir, "repo_events"))
    pre_merge_snapshot = materialize(event_table.read().select("id", "ingest_ts"))
    archive.merge_records(
        event_table,
        read_table(spark, data_dir, "topic_records"),
        workspace.table("dead_letters"),
    )
    return archive.classify_merge_outcomes(pre_merge_snapshot, event_table.read())


def metrics_follow_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly repository counts from an event table's change feed across a load, merge and compaction.

    The table is loaded with the stored events, then broker events are upserted, keeping the latest record
    per id. A replaced event is retracted from its group. `initial_count` is the count before the merge
    and `events_count` is the final count; each is 0 if the group did not exist at that point.
    """
    workspace = Workspace(spark, "metrics_follow_corrections")
    latest_view = archive.LatestEventsView(spark, workspace.output)
    archive.upsert_latest(
        latest_view.events, read_table(spark, data_dir, "repo_events"), "load"
    )
    metric_table = MetricFolder(
        spark, f"{workspace.output}/{EVENTS_BY_REPO_1H.name}", EVENTS_BY_REPO_1H
    )
    changes = stream_changes(
        latest_view.events,
        EVENT_SCHEMA,
        f"{workspace.checkpoint}/start",
        Intake.of(spark),
    )
    baseline = materialize(workspace.maintain(metric_table, changes)).withColumnRenamed(
        "events_count", "initial_count"
    )

    workspace.run(
        [latest_view.job("merge", stream_table(spark, data_dir, "topic_records"))]
    )
    archive.compact(latest_view.events)
    combined_counts = baseline.unionByName(
        workspace.maintain(metric_table, changes), allowMissingColumns=True
    )
    agg_exprs = [
        or_zero(F.sum(name)).alias(name) for name in ("initial_count", "events_count")
    ]
    return combined_counts.groupBy("window_start", "repo_name").agg(*agg_exprs)


def backfill_late_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly counts of on-time events, then backfill them with late-arriving events.

    An event is late if it arrived more than ten minutes after its hourly window ended. Returns the
    backfilled table, where `events_count` includes `late_count`.
    """
    events = read_table(spark, data_dir, "repo_events")
    metric_table = Workspace(spark, "backfill_late_metrics").table(
        EVENTS_BY_REPO_1H.name
    )
    metric_table.append(archive.count_hourly_events(events, late=False))
    archive.backfill(metric_table, events)
    return metric_table.read()


def compact_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events to hourly files as a stream would, compact them by date, and summarize each partition.

    All rows are preserved unchanged, including duplicates. Events without a timestamp get a null date.
    """
    workspace = Workspace(spark, "compact_event_table")
    events = archive.with_arrival_hour(read_table(spark, data_dir, "repo_events"))
    landed_events = workspace.store("landed", events, partition_by=archive.ARRIVAL_HOUR)
    compacted_table = workspace.table("events")
    archive.write_and_verify(compacted_table, archive.with_event_date(landed_events))
    return archive.summarize_date_partitions(compacted_table.read())


def rollup_stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly repository counts and roll them up to daily, per-owner and grand totals.

    `level` is repo, owner, day or total. Each group reports its event count, number of active hours
    and peak hourly event count.
    """
    counts = EVENTS_BY_REPO_1H.count(read_table(spark, data_dir, "repo_events"))
    return archive.roll_up_hourly_counts(
        Workspace(spark, "rollup_stored_metrics").store(EVENTS_BY_REPO_1H.name, counts)
    )

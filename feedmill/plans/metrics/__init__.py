"""Streaming queries that incrementally maintain windowed metrics.

Windows are UTC-aligned and based on event time; events with a null event time are excluded. Unless a
query specifies a watermark, late events are counted and the latest window is included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.operators import metrics
from feedmill.operators.scoring import Lexicon
from feedmill.plans.workspace import Workspace
from feedmill.sources.streams import NO_BYTE_LIMIT, stream_table
from feedmill.sources.tables import read_table
from feedmill.streaming.metrics import HeavyRepos, MetricFolder, Throughput, TopRepos
from feedmill.streaming.watermarked import AuditedWindows, ClosedTopRepos


def stream_events_by_repo_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour and repository.

    Only events with a non-null id are counted, so a group's count can be 0. Events with a null
    repository form their own group.
    """
    return _run_streaming_metric(spark, data_dir, metrics.EVENTS_BY_REPO_1H)


def stream_types_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour and event type.

    Only events with a non-null id are counted, so a group's count can be 0. Events with a null type
    form their own group.
    """
    return _run_streaming_metric(spark, data_dir, metrics.TYPES_1H)


def stream_types_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per UTC day and event type, using the same rules as `stream_types_1h`."""
    return _run_streaming_metric(spark, data_dir, metrics.TYPES_24H)


def stream_commits_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits that have a message, per hour and repository.

    A group's count is 0 if none of its commits has a message.
    """
    return _run_streaming_metric(spark, data_dir, metrics.COMMITS_1H)


def stream_sentiment_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, negative and neutral commit messages per hour.

    Labels match `commit_sentiment`. A commit without a message is labeled neutral but does not
    increase the count.
    """
    lexicon = Lexicon(read_table(spark, data_dir, "sentiment_lexicon"))
    return _run_streaming_metric(spark, data_dir, metrics.sentiment_1h(lexicon))


def stream_timezones_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per UTC day and actor time zone.

    The time zone is the raw value from the actor's current profile, or null if missing.
    """
    profiles = read_table(spark, data_dir, "actor_profiles")
    return _run_streaming_metric(spark, data_dir, metrics.timezones_24h(profiles))


def stream_languages_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per hour and repository language as of the push.

    The language comes from the latest snapshot fetched at or before the push, or is null if none exists.
    """
    snapshots = read_table(spark, data_dir, "repo_snapshots")
    return _run_streaming_metric(spark, data_dir, metrics.languages_1h(snapshots))


def stream_top_repos_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active repositories per hour, including late events and the open window.

    Ties are broken by name. Only windows updated by a micro-batch are re-ranked.
    """
    workspace = Workspace(spark, "top_repos_1h")
    return workspace.maintain(
        TopRepos(spark, workspace.output), stream_table(spark, data_dir, "repo_events")
    )


def stream_closed_top_repos_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active repositories per hourly window closed by a ten-minute watermark.

    Unlike in `stream_top_repos_1h`, a ranking is final once emitted.
    """
    workspace = Workspace(spark, "closed_top_repos_1h")
    return workspace.maintain(
        ClosedTopRepos(spark, workspace.output),
        _stream_in_arrival_order(spark, data_dir, workspace),
    )


def stream_late_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event counts and dropped late-row counts under a ten-minute watermark.

    One row per closed window and repository: `events_count` is the emitted count, and `dropped_rows`
    counts rows that arrived after the window closed, including those with a null id. Events are replayed
    in arrival order, and the watermark advances every ten seconds of arrival time, as in a live stream.
    """
    workspace = Workspace(spark, "late_drops")
    windows = AuditedWindows(spark, workspace.output, metrics.EVENTS_BY_REPO_1H)
    workspace.run(windows.jobs(_stream_in_arrival_order(spark, data_dir, workspace)))
    return windows.read()


def stream_throughput_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record rate and running total of the event topics per 30-second window.

    Windows are based on broker timestamps. Each record is counted once, regardless of its payload.
    """
    workspace = Workspace(spark, "throughput_30s")
    return workspace.maintain(
        Throughput(spark, workspace.output),
        stream_table(spark, data_dir, "topic_records"),
    )


def stream_heavy_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter repositories (at least 0.5% of all events) using a fixed-size sketch.

    `events_estimate` never overcounts, and undercounts by less than 0.05% of `total_events`. Repositories
    within that margin of the threshold may also be included.
    """
    workspace = Workspace(spark, "heavy_repos")
    return workspace.maintain(
        HeavyRepos(spark, workspace.output),
        stream_table(spark, data_dir, "repo_events"),
    )


def _stream_in_arrival_order(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> DataFrame:
    events = stream_table(spark, data_dir, "repo_events", NO_BYTE_LIMIT)
    return workspace.in_arrival_order(
        events.select("id", "repo_name", "event_ts", "ingest_ts")
    )


def _run_streaming_metric(
    spark: SparkSession, data_dir: str, metric: metrics.Metric
) -> DataFrame:
    workspace = Workspace(spark, metric.name)
    metric_table = MetricFolder(spark, workspace.output, metric)
    return workspace.maintain(
        metric_table, stream_table(spark, data_dir, "repo_events")
    )

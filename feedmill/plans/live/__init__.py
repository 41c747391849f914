"""Queries that incrementally update serving tables, digests and alerts from the event stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedmill.plans.workspace import Workspace
from feedmill.sources.streams import stream_table
from feedmill.sources.tables import read_table
from feedmill.streaming.activity import ActorSessions, ForkFollowUps, RepoTotals
from feedmill.streaming.alerts import CredentialAlerts, MassForkAlerts
from feedmill.streaming.histories import IssueLifecycles, RepoNameHistory
from feedmill.streaming.runner import View
from feedmill.streaming.watchlists import WatchlistDigest


def stream_repo_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row of running totals per repository, upserted in each micro-batch.

    Tracks event, star, fork and commit counts, the first and last event times, and the latest actor.
    Recency is based on event time, so a late event never overwrites a newer one.
    """
    return _run_streaming_view(spark, data_dir, "repo_totals", RepoTotals)


def stream_actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each developer's events, ending a session after more than 30 minutes of inactivity.

    Open sessions are included, and a late event can merge two sessions.
    """
    return _run_streaming_view(spark, data_dir, "actor_sessions", ActorSessions)


def stream_fork_to_pull_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each fork to the developer's first pull request to that repository within a day.

    `pull_ts` and `wait_seconds` are null until a match is found. The two events may arrive in either order.
    """
    return _run_streaming_view(spark, data_dir, "fork_follow_ups", ForkFollowUps)


def stream_mass_fork_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when ten or more accounts fork the same repository within a ten-minute window.

    Windows slide every five minutes, so one burst can raise two alerts.
    """
    return _run_streaming_view(spark, data_dir, "mass_fork_alerts", MassForkAlerts)


def stream_credential_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on credentials leaked in commit messages, identifying each only by its fingerprint.

    Returns one row per secret and repository, with the secret's SHA-256 hash, the number of commits
    containing it and the earliest arrival time of those commits.
    """
    return _run_streaming_view(spark, data_dir, "credential_alerts", CredentialAlerts)


def stream_watchlist_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily activity digest of each team's watched repositories.

    Counts events, pushes, releases and issues that occurred while a repository was on the team's watchlist.
    Name matching is case-insensitive, and overlapping entries do not double-count events.
    """
    watchlists = read_table(spark, data_dir, "watchlists")
    return _run_streaming_view(
        spark, data_dir, "watchlist_activity", WatchlistDigest, watchlists
    )


def stream_issue_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the open, first-response and close times of each issue and pull request.

    A response is a comment or review by someone other than the author. Events may arrive out of order;
    `response_ts` and `closed_ts` are null until there is a matching event at or after the open time.
    """
    workspace = Workspace(spark, "issue_lifecycle")
    return workspace.maintain(
        IssueLifecycles(spark, workspace.output),
        stream_table(spark, data_dir, "topic_records"),
    )


def stream_repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the name history of each repository id (SCD Type 2) so that metrics can be joined across renames.

    Returns one row per validity period, from its first event to the start of the next period. Event-time
    ties are broken by latest arrival. Late events can split or merge periods.
    """
    workspace = Workspace(spark, "repo_name_history")
    return workspace.maintain(
        RepoNameHistory(spark, workspace.output),
        stream_table(spark, data_dir, "topic_records"),
    )


def _run_streaming_view(
    spark: SparkSession,
    data_dir: str,
    name: str,
    view_factory: Callable[..., View],
    *lookups: DataFrame,
) -> DataFrame:
    workspace = Workspace(spark, name)
    return workspace.maintain(
        view_factory(spark, workspace.output, *lookups),
        stream_table(spark, data_dir, "repo_events"),
    )

"""Queries about repository and developer activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics import developers, repositories
from feedmill.plans.workspace import Workspace
from feedmill.sources.tables import read_table


def trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten repositories by day-over-day growth in stars.

    Stars are deduplicated by account, repository and day. Only repositories with positive growth are ranked.
    """
    return repositories.rank_trending_repos(read_table(spark, data_dir, "repo_events"))


def repo_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes in repository activity against a trailing 24-hour baseline.

    A spike has at least ten events and at least five times the mean of the previous 24 hours. The first
    day has no baseline, so it produces no spikes.
    """
    return repositories.detect_activity_spikes(
        read_table(spark, data_dir, "repo_events")
    )


def commits_across_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that appear in multiple repositories, along with where each first appeared.

    `spread_ts` is when the commit first appeared in another repository.
    """
    return repositories.find_cross_repo_commits(
        read_table(spark, data_dir, "repo_events")
    )


def contribution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count developers per repository at each funnel step: star, fork and pull request.

    Steps must occur in that order, with no time limit between them.
    """
    return repositories.compute_contribution_funnel(
        read_table(spark, data_dir, "repo_events")
    )


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each repository's contributor concentration (bus factor) as an indicator of dependency risk.

    Developers are weighted by distinct commits. `key_people` is the minimum number of developers who
    account for half of those commits.
    """
    return repositories.compute_contributor_concentration(
        read_table(spark, data_dir, "repo_events")
    )


def approx_repo_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct actors per repository.

    Uses at most 16 KB per repository, with a standard error below 1%. `events` is an exact count.
    """
    return repositories.estimate_distinct_actors(
        read_table(spark, data_dir, "repo_events")
    )


def top_developers_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten developers per language by distinct commits, excluding known bots.

    A repository's language comes from its latest snapshot.
    """
    return developers.rank_developers_by_language(
        read_table(spark, data_dir, "repo_events"),
        read_table(spark, data_dir, "repo_snapshots"),
        read_table(spark, data_dir, "actor_profiles"),
    )


def active_actors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily active, weekly active, new and day-over-day returning developers.

    `active_7d` covers the row's date and the six preceding days.
    """
    return developers.count_active_developers(
        read_table(spark, data_dir, "repo_events")
    )


def actor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily developer retention, with cohorts defined by first active date.

    Each cohort has a row for every day through the end of the data, even if no developers returned.
    """
    return developers.retention(read_table(spark, data_dir, "repo_events"))


def local_activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by time zone, weekday and hour in each developer's local time.

    Monday is weekday 1. Accounts without a valid Area/City time zone are excluded.
    """
    return developers.aggregate_activity_by_local_time(
        read_table(spark, data_dir, "repo_events"),
        read_table(spark, data_dir, "actor_profiles"),
    )


def approx_weekly_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a cardinality sketch per event type and day, then estimate distinct developers per trailing week.

    Sketches are mergeable, so a weekly estimate counts each developer once without rescanning events.
    """
    sketches = developers.build_daily_actor_sketches(
        read_table(spark, data_dir, "repo_events")
    )
    stored_sketches = Workspace(spark, "approx_weekly_actors").store(
        "actor_sketches", sketches
    )
    return developers.estimate_weekly_actors(stored_sketches)

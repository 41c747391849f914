"""Repository trend, risk and engagement metrics.

Events are aggregated before any window function, so a window partition holds at most one row per
day or hour of history, even for the busiest repository.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    hll_sketch_estimate,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from feedmill.functions.columns import or_zero, all_not_null
from feedmill.functions.sketches import distinct_sketch
from feedmill.functions.times import HOUR, period_index, utc_date
from feedmill.operators.events import explode_commit_shas
from feedmill.operators.joins import lookup
from feedmill.operators.metrics import TOP_N
from feedmill.operators.ranking import top_n_per_group
from feedmill.schemas import FORK, PULL_REQUEST, STAR
from feedmill.scratch import materialize

_BASELINE_HOURS = 24


def rank_trending_repos(events: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each day's top repositories by day-over-day growth in daily distinct stargazers."""
    stars = events.filter(
        (col("type") == STAR) & all_not_null("actor_login", "repo_name", "event_ts")
    )
    daily_stars = stars.groupBy("repo_name", utc_date("event_ts").alias("date")).agg(
        count_distinct("actor_login").alias("stars")
    )
    previous_day_window = (
        Window.partitionBy("repo_name").orderBy(unix_date("date")).rangeBetween(-1, -1)
    )
    trending = (
        daily_stars.withColumn(
            "previous_stars", or_zero(F.max("stars").over(previous_day_window))
        )
        .withColumn("growth", col("stars") - col("previous_stars"))
        .filter("growth > 0")
    )
    ranked = top_n_per_group(
        trending, ["date"], [desc("growth"), desc("stars"), "repo_name"], top_n
    )
    return ranked.select(
        "date", "place", "repo_name", "stars", "previous_stars", "growth"
    )


def detect_activity_spikes(
    events: DataFrame, min_events: int = 10, factor: int = 5
) -> DataFrame:
    """Find hours when a repository's event count is at least `factor` times its mean over the prior 24 hours."""
    valid_events = events.filter(all_not_null("repo_name", "event_ts"))
    hourly_counts = valid_events.groupBy(
        "repo_name", period_index("event_ts", HOUR).alias("hour")
    ).agg(count("*").alias("events"))
    baseline_window = (
        Window.partitionBy("repo_name")
        .orderBy("hour")
        .rangeBetween(-_BASELINE_HOURS, -1)
    )
    first_hour = valid_events.agg(period_index(F.min("event_ts"), HOUR)).scalar()
    return (
        hourly_counts.withColumn(
            "previous_events", or_zero(F.sum("events").over(baseline_window))
        )
        .filter(
            f"events >= {min_events} AND events * {_BASELINE_HOURS} >= previous_events * {factor}"
        )
        .filter(col("hour") >= first_hour + _BASELINE_HOURS)
        .withColumn("window_start", timestamp_seconds(col("hour") * HOUR))
        .select("repo_name", "window_start", "events", "previous_events")
    )


def find_cross_repo_commits(events: DataFrame) -> DataFrame:
    """Find commits pushed to multiple repositories, with their origin and when they first appeared elsewhere."""
    commits = explode_commit_shas(
        events.filter(all_not_null("repo_name", "event_ts")), "repo_name", "event_ts"
    )
    origins = (
        commits.filter("sha != ''")
        .groupBy("sha")
        .agg(
            F.min(
                struct(
                    col("event_ts").alias("first_ts"),
                    col("repo_name").alias("origin_repo"),
                )
            ).alias("origin"),
            (F.min("repo_name") != F.max("repo_name")).alias("has_spread"),
        )
    )
    # Cross-repo commits are rare. Materialize them so Spark knows their size and avoids reshuffling all commits.
    cross_repo_commits = materialize(
        origins.filter("has_spread").select("sha", "origin.*")
    )
    commit_stats = (
        lookup(commits, cross_repo_commits, "sha")
        .groupBy(*cross_repo_commits.columns)
        .agg(
            count_distinct("repo_name").alias("repos"),
            F.min(when(col("repo_name") != col("origin_repo"), col("event_ts"))).alias(
                "spread_ts"
            ),
        )
    )
    return commit_stats.select("sha", "repos", "origin_repo", "first_ts", "spread_ts")


def compute_contribution_funnel(events: DataFrame) -> DataFrame:
    """Count developers per repository at each funnel stage: star, then fork, then pull request."""
    keys = ["actor_login", "repo_name"]
    event_type = col("type")
    ts = col("event_ts")
    valid_events = events.filter(all_not_null(*keys, "event_ts"))
    stargazers = (
        valid_events.filter(event_type.isin(STAR, PULL_REQUEST))
        .groupBy(*keys)
        .agg(
            F.min(when(event_type == STAR, ts)).alias("first_star"),
            F.max(when(event_type == PULL_REQUEST, ts)).alias("last_pull"),
        )
        .filter(isnotnull("first_star"))
    )
    forkers = (
        lookup(valid_events.filter(event_type == FORK), stargazers, keys)
        .filter(ts >= col("first_star"))
        .groupBy(*keys)
        .agg(bool_or(ts <= col("last_pull")).alias("pulled"))
        .withColumn("fork", lit(True))
    )
    funnel_stages = stargazers.unionByName(forkers, allowMissingColumns=True)
    return funnel_stages.groupBy("repo_name").agg(
        count("first_star").alias("starred"),
        count("fork").alias("forked"),
        count_if("pulled").alias("contributed"),
    )


def compute_contributor_concentration(events: DataFrame) -> DataFrame:
    """Return each repository's top committer and the fewest contributors covering half its commits (`key_people`)."""
    commits = explode_commit_shas(
        events.filter(all_not_null("actor_login", "repo_name")),
        "repo_name",
        "actor_login",
    )
    # Group contributors with equal commit counts into tiers. n commits yield at most about sqrt(2n)
    # tiers, few enough to sort in a single task.
    tiers = (
        commits.groupBy("repo_name", "actor_login")
        .agg(count_distinct("sha").alias("weight"))
        .groupBy("repo_name", "weight")
        .agg(count("*").alias("people"), F.min("actor_login").alias("first_actor"))
        .withColumn("mass", col("weight") * col("people"))
    )
    repo_window = Window.partitionBy("repo_name")
    higher_tier_commits = F.sum("mass").over(repo_window.orderBy(desc("weight"))) - col(
        "mass"
    )
    contributors_needed = ceil(
        (F.sum("mass").over(repo_window) / 2 - higher_tier_commits) / col("weight")
    )
    return (
        tiers.withColumn(
            "needed", greatest(least(contributors_needed, "people"), lit(0))
        )
        .groupBy("repo_name")
        .agg(
            F.sum("people").alias("contributors"),
            F.sum("mass").alias("commits"),
            max_by("first_actor", "weight").alias("top_actor"),
            (F.max("weight") / F.sum("mass")).alias("top_share"),
            F.sum("needed").alias("key_people"),
        )
    )


def estimate_distinct_actors(events: DataFrame) -> DataFrame:
    """Return the event count and approximate distinct actor count per repository."""
    estimate = hll_sketch_estimate(distinct_sketch("actor_login"))
    valid_events = events.filter(all_not_null("repo_name", "actor_login"))
    return valid_events.groupBy("repo_name").agg(
        count("*").alias("events"), estimate.alias("actors_estimate")
    )

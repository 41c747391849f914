"""Fork and dependency graph analytics, based on the latest repository snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, col, explode, isnull, lower

from feedmill.functions.columns import or_zero, all_not_null
from feedmill.operators.dimensions import latest_snapshots
from feedmill.operators.graphs import (
    find_root_ancestors,
    page_rank,
    shortest_path_lengths,
)
from feedmill.operators.joins import lookup, shuffled_lookup
from feedmill.schemas import RELEASE
from feedmill.scratch import materialize


def resolve_fork_networks(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Return each repository's root repository, fork depth and the event count of its fork network.

    All three are null if the repository's parent chain never reaches a root.
    """
    repos = materialize(
        latest_snapshots(snapshots).selectExpr("repo_name AS node", "fork_of AS parent")
    )
    forks = find_root_ancestors(repos.filter(all_not_null("parent")))
    event_counts = (
        events.filter(all_not_null("repo_name"))
        .groupBy(col("repo_name").alias("node"))
        .count()
    )
    network_counts = (
        event_counts.join(forks, "node", "left")
        .groupBy(coalesce("root", "node").alias("root"))
        .agg(F.sum("count").alias("events"))
    )
    roots = repos.filter(isnull("parent")).selectExpr(
        "node", "node AS root", "0L AS depth"
    )
    resolved = lookup(forks.union(roots), network_counts, "root", "left").withColumn(
        "events", or_zero("events")
    )
    return repos.join(resolved, "node", "left").selectExpr(
        "node AS repo_name",
        "root AS root_repo",
        "CAST(depth AS int) AS depth",
        "events AS network_events",
    )


def compute_dependency_exposure(
    watchlists: DataFrame, snapshots: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the direct and transitive dependencies of each team's watchlist, with their latest release times."""
    repo_key = lower("repo_name")
    sources = watchlists.filter(isnull("removed_at")).select(
        col("team_id").alias("origin"), repo_key.alias("node")
    )
    latest = latest_snapshots(snapshots.withColumn("repo_name", repo_key))
    dependencies = latest.select(
        col("repo_name").alias("node"), explode("depends_on").alias("target")
    )
    edges = dependencies.filter(all_not_null("target")).withColumn(
        "target", lower("target")
    )
    releases = (
        events.filter(col("type") == RELEASE)
        .groupBy(repo_key.alias("node"))
        .agg(F.max("event_ts").alias("last_release_ts"))
    )
    exposure = shuffled_lookup(
        shortest_path_lengths(sources, edges), releases, "node", "left"
    )
    return exposure.selectExpr(
        "origin AS team_id", "node AS repo_name", "hops", "last_release_ts"
    )


def compute_dependency_pagerank(
    snapshots: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each repository's importance by running PageRank on the dependency graph."""
    dependencies = F.filter(
        "depends_on", lambda dependency: dependency != col("repo_name")
    )
    adjacency = latest_snapshots(snapshots).select(
        col("repo_name").alias("node"), array_distinct(dependencies).alias("targets")
    )
    return page_rank(adjacency, iterations, damping).toDF(
        "repo_name", "score", "dependents"
    )

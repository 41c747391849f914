"""Queries over the collaboration, star, fork and dependency graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics import collaboration, ecosystem
from feedmill.sources.tables import read_table


def collaboration_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find handoffs between developers from consecutive pushes to a repository.

    One row per ordered developer pair, with the handoff count, repository count and latest handoff time.
    """
    return collaboration.handoffs(read_table(spark, data_dir, "repo_events"))


def coordinated_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that starred three or more repositories within a minute of each other.

    This pattern suggests purchased stars. Only an account's first star on a repository is counted.
    """
    return collaboration.detect_coordinated_stars(
        read_table(spark, data_dir, "repo_events")
    )


def related_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each repository's five nearest neighbors by shared stargazers.

    `similarity` is the Jaccard index of the two stargazer sets, which must share at least two accounts.
    """
    return collaboration.find_related_repos(read_table(spark, data_dir, "repo_events"))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of developers and repositories linked by pushes and pull requests.

    One row per developer and per repository. `component` is the component's first repository name in sort order.
    """
    return collaboration.find_contribution_components(
        read_table(spark, data_dir, "repo_events")
    )


def developer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the collaboration graph.

    Splits the connected components from `collaboration_components` by modularity. The result is
    deterministic.
    """
    return collaboration.detect_communities(read_table(spark, data_dir, "repo_events"))


def fork_network_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root of each repository's fork network and summarize the network's activity.

    `depth` is the number of fork hops to the root. Repositories with a cyclic parent chain get nulls.
    """
    return ecosystem.resolve_fork_networks(
        read_table(spark, data_dir, "repo_snapshots"),
        read_table(spark, data_dir, "repo_events"),
    )


def dependency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive dependencies of each team's watched repositories, with their latest releases.

    `hops` is the shortest distance from a repository that the team currently watches. Names are
    lowercased.
    """
    return ecosystem.compute_dependency_exposure(
        read_table(spark, data_dir, "watchlists"),
        read_table(spark, data_dir, "repo_snapshots"),
        read_table(spark, data_dir, "repo_events"),
    )


def dependency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repositories by PageRank on the dependency graph.

    Runs 20 iterations over the latest dependencies. Scores sum to 1; `dependents` covers direct
    dependents only.
    """
    return ecosystem.compute_dependency_pagerank(
        read_table(spark, data_dir, "repo_snapshots")
    )

"""Graph analytics on developers and repositories linked by contributions and stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    unix_micros,
    when,
)

from feedmill.functions.columns import all_not_null
from feedmill.functions.times import MICROS_PER_SECOND, MINUTE
from feedmill.operators.communities import detect_bipartite_communities
from feedmill.operators.graphs import connected_components
from feedmill.operators.joins import lookup, shuffled_lookup
from feedmill.operators.ordered import consecutive_pairs, time_block
from feedmill.operators.overlap import overlapping_pairs
from feedmill.operators.similarity import nearest_by_jaccard
from feedmill.schemas import PULL_REQUEST, PUSH, STAR
from feedmill.scratch import materialize

ACTOR, REPO = "actor", "repo"


def handoffs(events: DataFrame) -> DataFrame:
    """Count handoffs (consecutive pushes to a repository by different developers) per developer pair."""
    pushes = events.filter(
        (col("type") == PUSH) & all_not_null("repo_name", "event_ts", "actor_login")
    )
    pairs = consecutive_pairs(
        pushes, ["repo_name"], time_block("event_ts"), ["event_ts", "actor_login"]
    )
    return (
        pairs.filter("earlier.actor_login != later.actor_login")
        .groupBy(
            col("earlier.actor_login").alias("from_actor"),
            col("later.actor_login").alias("to_actor"),
        )
        .agg(
            count("*").alias("handoffs"),
            count_distinct("repo_name").alias("repos"),
            F.max("later.event_ts").alias("last_ts"),
        )
    )


def detect_coordinated_stars(
    events: DataFrame, min_repos: int = 3, within_seconds: int = MINUTE
) -> DataFrame:
    """Find account pairs that first starred at least `min_repos` repositories at nearly the same time."""
    grouped_stars = _filter_star_events(
        events.filter(all_not_null("event_ts"))
    ).groupBy("actor_login", "repo_name")
    first_stars = grouped_stars.agg(unix_micros(F.min("event_ts"))).toDF(
        "item", "token", "at"
    )
    pairs = overlapping_pairs(
        first_stars, min_repos, within_seconds * MICROS_PER_SECOND
    )
    return pairs.selectExpr(
        "item_a AS actor_a",
        "item_b AS actor_b",
        "shared AS repos",
        "timestamp_micros(first_at) AS first_ts",
    )


def find_related_repos(
    events: DataFrame, top_n: int = 5, min_shared: int = 2
) -> DataFrame:
    """Find each repository's nearest neighbours by Jaccard similarity of their stargazers."""
    stargazers = (
        _filter_star_events(events)
        .selectExpr("repo_name AS item", "actor_login AS token")
        .distinct()
    )
    neighbours = nearest_by_jaccard(stargazers, top_n, min_shared)
    return neighbours.toDF(
        "repo_name", "place", "related_repo", "shared_actors", "similarity"
    )


def find_contribution_components(events: DataFrame) -> DataFrame:
    """Find the contribution graph's connected components, each labelled with its smallest repository name."""
    edges = materialize(_get_contribution_edges(events))
    # Link each developer's repositories to one anchor repository to connect them without generating all pairs.
    anchor_repos = edges.groupBy("actor_login").agg(F.min("repo_name").alias("node"))
    repo_edges = lookup(edges, anchor_repos, "actor_login").selectExpr(
        "node AS u", "repo_name AS v"
    )
    components = materialize(connected_components(materialize(repo_edges.distinct())))
    nodes = _union_actor_and_repo_nodes(
        lookup(anchor_repos, components, "node"),
        components.withColumnRenamed("node", "repo_name"),
        "leader",
    )
    is_repo = col("node_kind") == REPO
    component_stats = nodes.groupBy("leader").agg(
        F.min(when(is_repo, col("node_name"))).alias("component"),
        count_if(~is_repo).alias("actors"),
        count_if(is_repo).alias("repos"),
    )
    return lookup(nodes, component_stats, "leader").drop("leader")


def detect_communities(events: DataFrame) -> DataFrame:
    """Detect communities in the developer-repository graph, each labelled with a repository name."""
    memberships = detect_bipartite_communities(
        materialize(_get_contribution_edges(events)), "actor_login", "repo_name"
    )
    nodes = _union_actor_and_repo_nodes(*memberships, "community")
    sizes = nodes.groupBy("community").agg(count("*").alias("community_size"))
    return shuffled_lookup(nodes, sizes, "community").select(
        *nodes.columns, "community_size"
    )


def _filter_star_events(events: DataFrame) -> DataFrame:
    return events.filter(
        (col("type") == STAR) & all_not_null("actor_login", "repo_name")
    )


def _get_contribution_edges(events: DataFrame) -> DataFrame:
    contributions = events.filter(col("type").isin(PUSH, PULL_REQUEST))
    return (
        contributions.select("actor_login", "repo_name")
        .filter(all_not_null("actor_login", "repo_name"))
        .distinct()
    )


def _union_actor_and_repo_nodes(
    actors: DataFrame, repos: DataFrame, label_col: str
) -> DataFrame:
    def to_nodes(df: DataFrame, node_kind: str, name_col: str) -> DataFrame:
        return df.select(
            lit(node_kind).alias("node_kind"),
            col(name_col).alias("node_name"),
            label_col,
        )

    return to_nodes(actors, ACTOR, "actor_login").union(
        to_nodes(repos, REPO, "repo_name")
    )

"""Community detection in bipartite graphs by greedy modularity optimization.

Nodes on the same side are never adjacent, so a whole side can be reassigned in parallel without
the oscillation that parallel Louvain suffers from (Barber, Phys. Rev. E 76, 2007). The sides are updated
alternately, and each iteration merges communities where that improves modularity. Labels only propagate along
edges and ties go to the smaller label, so the result is deterministic and respects connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from feedmill.operators.graphs import explode_both_directions
from feedmill.operators.joins import shuffled_lookup
from feedmill.operators.ranking import first_per_group
from feedmill.scratch import materialize, materialize_with_aggregate

# Convergence tolerance. Modularity ranges from -0.5 to 1, so a smaller improvement is negligible.
TOLERANCE = 1e-3


def detect_bipartite_communities(
    edges: DataFrame, left: str, right: str
) -> tuple[DataFrame, DataFrame]:
    """Assign a `community` to the nodes on each side, given distinct edges; labels are right-side nodes.

    Iterates until modularity converges, and returns the best assignment.
    """
    nodes = {side: _index_nodes(edges, side) for side in (left, right)}
    for side, node_index in nodes.items():
        edges = (
            shuffled_lookup(edges, node_index, side, "left")
            .drop(side)
            .withColumnRenamed("number", side)
        )

    def restore_node_names(labels: DataFrame, side: str) -> DataFrame:
        for column, lookup_side in ((side, side), ("community", right)):
            names = nodes[lookup_side].select(
                col("number").alias(column), col(lookup_side).alias("_name")
            )
            labels = (
                shuffled_lookup(labels, names, column)
                .drop(column)
                .withColumnRenamed("_name", column)
            )
        return materialize(labels)

    left_labels, right_labels = _optimize_modularity(edges, left, right)
    return restore_node_names(left_labels, left), restore_node_names(
        right_labels, right
    )


def _index_nodes(edges: DataFrame, side: str) -> DataFrame:
    """Return one side's nodes with their degree and a `number` that sorts like the name but is cheaper to shuffle."""
    degrees = edges.groupBy(side).agg(count("*").alias(_degree(side)))
    return materialize(
        degrees.orderBy(side).withColumn("number", monotonically_increasing_id())
    )


def _optimize_modularity(
    edges_with_degrees: DataFrame, left: str, right: str
) -> tuple[DataFrame, DataFrame]:
    """Assign a `community` to the nodes on each side, given edges with the degrees of both endpoints."""
    edges, num_edges = materialize_with_aggregate(edges_with_degrees, count("*"))
    num_edges = float(num_edges)

    right_labels = edges.select(
        right, _degree(right), col(right).alias("community")
    ).distinct()
    left_labels = _assign_communities(edges, num_edges, left, right, right_labels)
    best = (-1.0, left_labels, right_labels)
    while True:
        right_labels = _assign_communities(edges, num_edges, right, left, left_labels)
        community_edges, volumes = _aggregate_community_edges(
            edges, left, right, left_labels, right_labels
        )
        improvement = _modularity(volumes, num_edges) - best[0]
        if improvement > 0:
            best = (best[0] + improvement, left_labels, right_labels)
        if improvement < TOLERANCE:
            return best[1].select(left, "community"), best[2].select(right, "community")
        right_labels = _merge_communities(
            community_edges, volumes, num_edges, right_labels
        )
        left_labels = _assign_communities(edges, num_edges, left, right, right_labels)


def _assign_communities(
    edges: DataFrame,
    num_edges: float,
    side: str,
    other_side: str,
    other_labels: DataFrame,
) -> DataFrame:
    """Assign each node of `side` to the adjacent community with the highest modularity gain."""
    volumes = other_labels.groupBy("community").agg(
        F.sum(_degree(other_side)).alias("volume")
    )
    candidates = (
        shuffled_lookup(edges, other_labels.select(other_side, "community"), other_side)
        .groupBy(side, _degree(side), "community")
        .agg(count("*").alias("links"))
    )
    gain = col("links") * num_edges - col(_degree(side)).cast("double") * col("volume")
    best = first_per_group(
        shuffled_lookup(candidates, volumes, "community"),
        [side],
        [gain.desc(), "community"],
    )
    return materialize(best.select(side, _degree(side), "community"))


def _aggregate_community_edges(
    edges: DataFrame,
    left: str,
    right: str,
    left_labels: DataFrame,
    right_labels: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return `node, other, links` for community pairs, and each community's `volume` and internal links (`inside`)."""
    endpoints = shuffled_lookup(
        edges, left_labels.select(left, col("community").alias("u")), left
    )
    endpoints = shuffled_lookup(
        endpoints, right_labels.select(right, col("community").alias("v")), right
    )
    community_edges = materialize(
        endpoints.select(explode_both_directions("u", "v"))
        .groupBy("node", "other")
        .agg(count("*").alias("links"))
    )
    internal_links = expr("sum(if(node = other, links, 0)) AS inside")
    return community_edges, materialize(
        community_edges.groupBy("node").agg(
            F.sum("links").cast("double").alias("volume"), internal_links
        )
    )


def _modularity(volumes: DataFrame, num_edges: float) -> float:
    """Compute modularity from exact integer sums, so that the result is deterministic for a given assignment."""
    volume = col("volume").cast("decimal(18)")
    internal_links, sum_of_squares = volumes.agg(
        F.sum("inside"), F.sum(volume * volume)
    ).first()
    return (
        internal_links / (2 * num_edges) - float(sum_of_squares) / (2 * num_edges) ** 2
        if num_edges
        else 0.0
    )


def _merge_communities(
    community_edges: DataFrame,
    volumes: DataFrame,
    num_edges: float,
    right_labels: DataFrame,
) -> DataFrame:
    """Merge each community in `right_labels` into its highest-gain target, if that is larger and not itself moving."""
    volumes = volumes.drop("inside")
    candidates = shuffled_lookup(
        community_edges.filter("node != other"), volumes, "node"
    )
    candidates = shuffled_lookup(
        candidates, volumes.toDF("other", "other_volume"), "other"
    )

    gain = col("links") * 2 * num_edges - col("volume") * col("other_volume")
    best = first_per_group(
        candidates.filter(gain > 0), ["node"], [gain.desc(), "other"]
    )
    proposed_merges = best.filter(
        "volume < other_volume OR (volume = other_volume AND node > other)"
    )
    proposed_merges = materialize(
        proposed_merges.select(col("node").alias("community"), "other")
    )
    merges = shuffled_lookup(
        proposed_merges,
        proposed_merges.select(col("community").alias("other")),
        "other",
        "left_anti",
    )
    with_targets = shuffled_lookup(right_labels, merges, "community", "left")
    return materialize(
        with_targets.withColumn("community", coalesce("other", "community")).drop(
            "other"
        )
    )


def _degree(side: str) -> str:
    return f"{side}_degree"

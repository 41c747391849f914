"""Graph algorithms implemented as iterative joins.

Iterations are materialized to shared storage, which truncates lineage and limits recomputation after
an executor failure to a few iterations. The joins are shuffled because broadcasts would accumulate
across iterations, and Spark splits the skewed keys of a large lookup. Only a few scalars per
iteration are collected to the driver.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode_outer,
    get,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from feedmill.operators.joins import shuffled_lookup
from feedmill.scratch import ScratchTable, materialize

# Reusing a hash order lets the leaves of a hub merge into the same leader; reseeding escapes an unfavourable order.
_PASSES_PER_ORDER = 4
_PROPAGATION_STEPS_PER_WRITE = 5


def explode_both_directions(u: str, v: str) -> Column:
    """Explode an undirected edge into one `node, other` row per direction."""
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in ((u, v), (v, u))
    ]
    return inline(array(*directed_edges))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, leader` for undirected edges `u, v`, where `leader` identifies the component.

    In each iteration every node selects its neighbour with the lowest hash, itself included, and merges
    into that neighbour's selection. A random order shrinks any component by a constant factor on average,
    so even a long chain needs only O(log n) iterations (Bögeholz, Brand and Todor, ICDE 2020).
    """
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        seed = lit(len(mappings) // _PASSES_PER_ORDER)
        sort_keys = [
            struct(xxhash64(end, seed), col(end).alias("id"))
            for end in ("node", "other")
        ]
        directed_edges = edges.select(explode_both_directions("u", "v"))
        choices = directed_edges.groupBy("node").agg(
            F.min(least(*sort_keys))["id"].alias("choice")
        )
        leaders = materialize(
            shuffled_lookup(choices, choices.toDF("choice", "leader"), "choice").drop(
                "choice"
            )
        )
        mappings.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = shuffled_lookup(
            earlier, later.toDF("leader", "final"), "leader", "left"
        )
        return joined.select("node", coalesce("final", "leader").alias("leader"))

    return reduce(compose_mappings, reversed(mappings))


def find_root_ancestors(parents: DataFrame) -> DataFrame:
    """Return `node, root, depth`, given one `node, parent` row per node that has a parent.

    Nodes whose ancestry leads into a cycle are excluded. Pointer jumping doubles the distance
    covered in each iteration; once an iteration resolves no new node, only those nodes remain.
    """
    unresolved = parents.selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS arrived"
    )
    resolved = unresolved.filter("arrived")
    while True:
        ancestors = unresolved.union(resolved).toDF(
            "ancestor", "next", "further", "next_is_root"
        )
        updated = materialize(
            shuffled_lookup(unresolved, ancestors, "ancestor", "left").selectExpr(
                "node",
                "coalesce(next, ancestor) AS ancestor",
                "depth + coalesce(further, 0) AS depth",
                "coalesce(next_is_root, true) AS arrived",
            )
        )
        if updated.filter("arrived").isEmpty():
            return resolved.selectExpr("node", "ancestor AS root", "depth")
        unresolved = updated.filter("NOT arrived")
        resolved = resolved.union(updated.filter("arrived"))


def shortest_path_lengths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `origin, node, hops` for all nodes reachable from `origin, node` rows over `node, target` edges.

    Runs a breadth-first search from all origins at once; each iteration expands only the frontier.
    """
    edges = materialize(edges)
    visited = ScratchTable(sources.sparkSession)
    frontier = sources.select("origin", "node").distinct()
    for hops in count():
        layer = visited.append(frontier.withColumn("hops", lit(hops)))
        if layer.isEmpty():
            break
        neighbours = shuffled_lookup(layer, edges, "node").select(
            "origin", col("target").alias("node")
        )
        frontier = neighbours.distinct().join(
            visited.read().hint("merge"), ["origin", "node"], "left_anti"
        )
    return visited.read()


def page_rank(adjacency: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank as `node, score, in_degree` from one `node, targets` (a distinct array) row per source.

    Each iteration uniformly redistributes the score that does not flow along edges, and this teleport
    mass propagates in later iterations. A score is therefore a weighted sum of path weights: the weight
    for length k is what a node receives over paths of k edges if every node sends 1. Path weights need
    no global aggregation between steps, and only cover the nodes that such paths still reach.
    """
    edge_weight = try_divide(lit(damping), array_size("targets")).alias("share")
    edges = materialize(
        adjacency.select("node", edge_weight, explode_outer("targets").alias("target"))
    )
    valid_edges = edges.filter(isnotnull("target"))
    endpoints = edges.select("node", lit(0).alias("n")).union(
        valid_edges.select("target", lit(1))
    )
    nodes = materialize(endpoints.groupBy("node").agg(F.sum("n").alias("in_degree")))

    path_weights = _propagate_weights(nodes, valid_edges, iterations)
    totals = dict(path_weights.groupBy("length").agg(F.sum("weight")).collect())
    teleport_masses: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            mass * totals.get(length, 0.0)
            for length, mass in enumerate(teleport_masses, start=1)
        )
        teleport_masses.insert(0, (1 - propagated_mass) / totals.get(0, 1.0))

    score = F.sum(col("weight") * get(lit(teleport_masses), "length")).alias("score")
    return path_weights.groupBy("node").agg(score).join(nodes.hint("merge"), "node")


def _propagate_weights(
    nodes: DataFrame, edges: DataFrame, max_length: int
) -> DataFrame:
    """Return `node, weight, length` for the weights propagated over paths of 0 to `max_length` edges."""
    scratch_table = ScratchTable(nodes.sparkSession)
    weights = nodes.select("node", lit(1.0).alias("weight"))
    pending = []
    for length in range(max_length + 1):
        if length:
            # Weights are already partitioned by node, and steps written together reuse one shuffle of the edges.
            contributions = edges.join(weights.hint("merge"), "node").groupBy(
                col("target").alias("node")
            )
            weights = contributions.agg(
                F.sum(col("weight") * col("share")).alias("weight")
            )
        pending.append(weights.withColumn("length", lit(length)))
        if length == max_length or (
            length and length % _PROPAGATION_STEPS_PER_WRITE == 0
        ):
            written = scratch_table.append(reduce(DataFrame.union, pending))
            weights = written.filter(col("length") == length).drop("length")
            pending = []
    return scratch_table.read()


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for end in ("u", "v"):
        edges = (
            shuffled_lookup(edges, leaders.toDF(end, "leader"), end)
            .drop(end)
            .withColumnRenamed("leader", end)
        )
    return (
        edges.filter("u != v")
        .selectExpr("least(u, v) AS u", "greatest(u, v) AS v")
        .distinct()
    )

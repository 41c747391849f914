"""Tests that compare graph queries against simple in-memory reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedmill.operators import overlap, similarity
from feedmill.operators.graphs import (
    find_root_ancestors,
    connected_components,
    shortest_path_lengths,
)
from feedmill.plans import networks
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import read_rows, write_tables


def read_contribution_edges(data_dir: str) -> set[tuple]:
    return {
        (("actor", row["actor_login"]), ("repo", row["repo_name"]))
        for row in read_rows(data_dir, "repo_events")
        if row["type"] in ("PushEvent", "PullRequestEvent")
        and None not in (row["actor_login"], row["repo_name"])
    }


def compute_hop_distances(sources: set, adjacency: dict) -> dict:
    hops, frontier, distance = {}, sources, 0
    while frontier:
        hops.update(dict.fromkeys(frontier, distance))
        frontier, distance = {
            target for node in frontier for target in adjacency.get(node, ())
        } - hops.keys(), distance + 1
    return hops


def find_connected_components(edges: set[tuple]) -> list[set]:
    adjacency = defaultdict(set)
    for u, v in edges:
        adjacency[u].add(v)
        adjacency[v].add(u)
    unvisited, components = set(adjacency), []
    while unvisited:
        components.append(
            set(compute_hop_distances({next(iter(unvisited))}, adjacency))
        )
        unvisited -= components[-1]
    return components


def read_dependencies(data_dir: str, normalize=str) -> dict[str, set[str]]:
    snapshots = sorted(
        read_rows(data_dir, "repo_snapshots"),
        key=lambda r: (r["fetched_at"], r["snapshot_id"]),
    )
    return {
        normalize(row["repo_name"]): {
            normalize(name) for name in row["depends_on"] or [] if name is not None
        }
        for row in snapshots
    }


def test_collaboration_components_match_reference(spark, data_dir):
    expected = []
    for nodes in find_connected_components(read_contribution_edges(data_dir)):
        repos = sorted(name for kind, name in nodes if kind == "repo")
        expected += [
            (*node, repos[0], len(nodes) - len(repos), len(repos)) for node in nodes
        ]
    assert_same_rows(
        collect_rows(networks.collaboration_components(spark, data_dir)), expected
    )


def test_each_long_path_forms_one_component(spark):
    edges_df = (
        spark.range(1999).filter("id != 999").selectExpr("id AS u", "id + 1 AS v")
    )
    sizes_df = connected_components(edges_df).groupBy("leader").count()
    assert collect_rows(sizes_df, "count") == [(1000,), (1000,)]


def test_communities_have_high_modularity_and_stay_within_components(spark, sample_dir):
    rows = collect_rows(networks.developer_communities(spark, sample_dir))
    edges = read_contribution_edges(sample_dir)
    label_by_node = {(kind, name): label for kind, name, label, _ in rows}
    assert len(rows) == len(label_by_node) and label_by_node.keys() == {
        node for edge in edges for node in edge
    }
    assert {(label, size) for _, _, label, size in rows} == set(
        Counter(label_by_node.values()).items()
    )
    labels_by_component = [
        {label_by_node[node] for node in nodes}
        for nodes in find_connected_components(edges)
    ]
    assert sum(map(len, labels_by_component)) == len(set(label_by_node.values()))

    internal_edge_fraction = sum(
        label_by_node[u] == label_by_node[v] for u, v in edges
    ) / len(edges)
    volumes = Counter(label_by_node[node] for edge in edges for node in edge)
    assert (
        internal_edge_fraction
        - sum((volume / 2 / len(edges)) ** 2 for volume in volumes.values())
        > 0.7
    )


def test_communities_ignore_row_order_and_duplicates(
    spark, awkward_dir, awkward_tables, tmp_path
):
    duplicated_dir = write_tables(
        tmp_path, files=2, repo_events=awkward_tables["repo_events"][::-1] * 2
    )
    expected_df, actual_df = (
        networks.developer_communities(spark, path)
        for path in (awkward_dir, duplicated_dir)
    )
    assert collect_rows(expected_df) == collect_rows(actual_df)


def test_find_root_ancestors_resolves_long_chains_and_excludes_cycles(spark):
    chain_edges = [(f"n{n}", f"n{n - 1}") for n in range(1, 70)]
    cycle_edges = [("self", "self"), ("a", "b"), ("b", "c"), ("c", "a"), ("tail", "a")]
    roots_df = find_root_ancestors(
        spark.createDataFrame(chain_edges + cycle_edges, "node string, parent string")
    )
    assert_same_rows(collect_rows(roots_df), [(f"n{n}", "n0", n) for n in range(1, 70)])


def test_dependency_exposure_matches_reference(spark, data_dir):
    repos_by_team = defaultdict(set)
    release_times = defaultdict(list)
    for row in read_rows(data_dir, "watchlists"):
        if row["removed_at"] is None:
            repos_by_team[row["team_id"]].add(row["repo_name"].lower())
    for row in read_rows(data_dir, "repo_events"):
        if (
            row["type"] == "ReleaseEvent"
            and row["repo_name"] is not None
            and row["event_ts"]
        ):
            release_times[row["repo_name"].lower()].append(
                row["event_ts"].replace(tzinfo=None)
            )
    dependencies = read_dependencies(data_dir, str.lower)
    expected = [
        (team, repo, hops, max(release_times[repo], default=None))
        for team, repos in repos_by_team.items()
        for repo, hops in compute_hop_distances(repos, dependencies).items()
    ]
    assert_same_rows(
        collect_rows(networks.dependency_exposure(spark, data_dir)), expected
    )


def test_shortest_path_lengths_on_cycle_with_shortcut(spark):
    edges = [(n, (n + 1) % 14) for n in range(14)] + [(1, 5)]
    sources_df = spark.createDataFrame([("team", 0)], "origin string, node long")
    distances_df = shortest_path_lengths(
        sources_df, spark.createDataFrame(edges, "node long, target long")
    )
    assert collect_rows(distances_df, "node", "hops") == [
        (n, n if n < 5 else n - 3) for n in range(14)
    ]


def test_dependency_pagerank_matches_reference(spark, data_dir):
    dependencies = {
        name: targets - {name} for name, targets in read_dependencies(data_dir).items()
    }
    nodes = set(dependencies).union(*dependencies.values())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not dependencies.get(node)
        )
        contributions = Counter()
        for node, targets in dependencies.items():
            contributions.update(
                {target: scores[node] / len(targets) for target in targets}
            )
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * (contributions[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    in_degrees = Counter(
        target for targets in dependencies.values() for target in targets
    )
    expected = [(node, scores[node], in_degrees[node]) for node in nodes]
    assert_same_rows(collect_rows(networks.dependency_rank(spark, data_dir)), expected)


@pytest.mark.parametrize("min_shared, tolerance", [(2, 0), (3, 2)])
def test_overlapping_pairs_match_brute_force(spark, monkeypatch, min_shared, tolerance):
    monkeypatch.setattr(overlap, "SLICE_SIZE", 3)
    rng = random.Random(min_shared)
    token_times = [
        {
            t: rng.randint(-1, 2 * tolerance)
            for t in range(14)
            if rng.random() < 2 / (t + 2)
        }
        for _ in range(60)
    ]
    expected = []
    for (a, left), (b, right) in combinations(enumerate(token_times), 2):
        shared_times = [
            min(left[t], right[t])
            for t in left.keys() & right.keys()
            if abs(left[t] - right[t]) <= tolerance
        ]
        if len(shared_times) >= min_shared:
            expected.append((a, b, len(shared_times), min(shared_times)))
    rows = [
        (item, *token_time)
        for item, tokens in enumerate(token_times)
        for token_time in tokens.items()
    ]
    item_tokens_df = spark.createDataFrame(rows, "item long, token long, at long")
    assert expected
    assert_same_rows(
        collect_rows(overlap.overlapping_pairs(item_tokens_df, min_shared, tolerance)),
        expected,
    )


def test_overlapping_pairs_avoid_self_join_on_hot_token(spark):
    # A self-join on the token shared by all 300,000 items would take hours.
    item_tokens_df = spark.range(300_000).selectExpr(
        "id AS item", "explode(array(-1, id div 2)) AS token", "0L AS at"
    )
    assert overlap.overlapping_pairs(item_tokens_df, 2).count() == 150_000


@pytest.mark.parametrize("min_shared, busy", [(2, 4), (3, 4), (2, 1), (2, 200)])
def test_nearest_neighbors_match_brute_force(spark, monkeypatch, min_shared, busy):
    monkeypatch.setattr(similarity, "_BLOCK", 64)
    monkeypatch.setattr(similarity, "CROWDED_FROM", 60)
    rng = random.Random(min_shared)
    probabilities = [0.7] * busy + [0.04] * 36
    token_sets = {
        f"item{n}": {str(t) for t, p in enumerate(probabilities) if rng.random() < p}
        for n in range(150)
    }
    expected = []
    for item, tokens in token_sets.items():
        overlaps = {
            other: len(tokens & other_tokens)
            for other, other_tokens in token_sets.items()
            if other != item
        }
        ranked = sorted(
            (-n / len(tokens | token_sets[other]), other, n)
            for other, n in overlaps.items()
            if n >= min_shared
        )
        expected += [
            (item, rank, other, n, -score)
            for rank, (score, other, n) in enumerate(ranked[:3], 1)
        ]
    rows = [(item, token) for item, tokens in token_sets.items() for token in tokens]
    item_tokens_df = spark.createDataFrame(rows, "item string, token string")
    assert_same_rows(
        collect_rows(similarity.nearest_by_jaccard(item_tokens_df, 3, min_shared)),
        expected,
    )


def test_nearest_neighbors_with_many_hot_tokens_do_not_materialize_all_pairs(spark):
    incidence = np.random.default_rng(1).random((3_000, 200)) < 0.8
    item_ids, token_ids = np.nonzero(incidence)
    item_tokens_df = spark.createDataFrame(
        pa.table({"item": item_ids + 1_000, "token": token_ids})
    )
    neighbors_df = similarity.nearest_by_jaccard(
        item_tokens_df.selectExpr("string(item)", "string(token)"), 5, 2
    )
    overlaps = incidence.astype(float) @ incidence.T
    scores = overlaps / (
        incidence.sum(axis=1)[:, None] + incidence.sum(axis=1) - overlaps
    ) - np.eye(len(incidence))
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5] + 1_000
    assert [
        int(other) for *_, other in collect_rows(neighbors_df, "item", "place", "other")
    ] == expected.ravel().tolist()
    assert spark.read.schema("item string").parquet(
        *neighbors_df.inputFiles()
    ).count() < len(item_ids)


def test_nearest_neighbors_with_identical_token_sets_avoid_all_pairs_join(spark):
    # All pairs (over a billion) meet the minimum overlap.
    item_tokens_df = spark.range(50_000).selectExpr(
        "string(id) AS item", "explode(array('a', 'b', 'c')) AS token"
    )
    assert similarity.nearest_by_jaccard(item_tokens_df, 5, 2).count() == 5 * 50_000

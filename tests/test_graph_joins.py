"""Graph algorithms must avoid broadcast joins, which would collect the graph to the driver on every iteration."""

from __future__ import annotations

import pytest

from feedmill.analytics import collaboration, ecosystem
from feedmill.operators.graphs import (
    find_root_ancestors,
    connected_components,
    page_rank,
)
from feedmill.scratch import ScratchTable, materialize
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import at, event, create_df


@pytest.fixture
def without_broadcasts(monkeypatch, capsys):
    """Provide a function that collects a DataFrame and asserts that no intermediate or final plan broadcasts."""
    original_append = ScratchTable.append

    def explain_and_append(table, df):
        # Adaptive query execution (AQE) only finalizes a plan once it has run.
        df.collect()
        df.explain()
        return original_append(table, df)

    def collect_and_check_plans(df) -> list[tuple]:
        rows = collect_rows(materialize(df))
        plans = capsys.readouterr().out
        assert "isFinalPlan=true" in plans and plans.count("BroadcastExchange") == 0
        return rows

    monkeypatch.setattr(ScratchTable, "append", explain_and_append)
    return collect_and_check_plans


def test_community_detection_avoids_broadcasts(spark, without_broadcasts):
    pushes = [
        ("ann", "a/one"),
        ("ann", "a/two"),
        ("bob", "a/one"),
        ("bob", "a/two"),
        ("cy", "c/own"),
    ]
    events_df = create_df(
        spark,
        "repo_events",
        [event(actor_login=actor, repo_name=repo) for actor, repo in pushes],
    )
    community_nodes = [
        ("actor", "ann"),
        ("actor", "bob"),
        ("repo", "a/one"),
        ("repo", "a/two"),
    ]
    expected = [(*node, "a/one", 4) for node in community_nodes] + [
        ("actor", "cy", "c/own", 2),
        ("repo", "c/own", "c/own", 2),
    ]
    assert_same_rows(
        without_broadcasts(collaboration.detect_communities(events_df)), expected
    )


def test_dependency_exposure_avoids_broadcasts(spark, without_broadcasts):
    dependencies_by_repo = {"a/app": ["a/Lib", None], "a/lib": ["a/core", "a/app"]}
    snapshots = [
        dict(snapshot_id=n, repo_name=name, fetched_at=at(), depends_on=dependencies)
        for n, (name, dependencies) in enumerate(dependencies_by_repo.items())
    ]
    exposure_df = ecosystem.compute_dependency_exposure(
        create_df(
            spark, "watchlists", [dict(team_id=1, repo_name="a/App", added_at=at())]
        ),
        create_df(spark, "repo_snapshots", snapshots),
        create_df(
            spark, "repo_events", [event(type="ReleaseEvent", repo_name="a/core")]
        ),
    )
    rows = without_broadcasts(
        exposure_df.selectExpr(
            "team_id", "repo_name", "hops", "unix_seconds(last_release_ts) AS ts"
        )
    )
    assert_same_rows(
        rows,
        [
            (1, "a/app", 0, None),
            (1, "a/lib", 1, None),
            (1, "a/core", 2, int(at().timestamp())),
        ],
    )


def test_connected_components_avoids_broadcasts(spark, without_broadcasts):
    edges_df = spark.range(7).filter("id != 3").selectExpr("id AS u", "id + 1 AS v")
    component_ids = dict(without_broadcasts(connected_components(edges_df)))
    assert (
        component_ids == {node: component_ids[node // 4 * 4] for node in range(8)}
        and component_ids[0] != component_ids[4]
    )


def test_find_root_ancestors_avoids_broadcasts(spark, without_broadcasts):
    parents_df = spark.range(1, 4).selectExpr("id AS node", "id - 1 AS parent")
    assert_same_rows(
        without_broadcasts(find_root_ancestors(parents_df)),
        [(node, 0, node) for node in range(1, 4)],
    )


def test_pagerank_avoids_broadcasts(spark, without_broadcasts):
    cycle_df = spark.range(4).selectExpr("id AS node", "array((id + 1) % 4) AS targets")
    assert_same_rows(
        without_broadcasts(page_rank(cycle_df, 2, 0.85)),
        [(node, 0.25, 1) for node in range(4)],
    )

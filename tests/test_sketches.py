"""Tests that approximate queries stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from feedmill.plans import community, metrics, quality
from feedmill.sources.tables import read_parquet
from feedmill.streaming.metrics import HeavyRepos
from tests.comparison import collect_rows
from tests.made_up import event, read_non_null_events, create_df


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate: int, actors: list) -> bool:
    return abs(estimate - len(set(actors))) <= max(0.05 * len(set(actors)), 2)


def test_approx_repo_audience(spark, data_dir):
    actors = defaultdict(list)
    for row in read_non_null_events(data_dir, "repo_name", "actor_login"):
        actors[row["repo_name"]].append(row["actor_login"])
    rows = collect_rows(community.approx_repo_audience(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (name, len(logins)) for name, logins in actors.items()
    )
    assert all(
        estimate >= 1 and is_within_tolerance(estimate, actors[name])
        for name, _, estimate in rows
    )


def test_approx_weekly_actors(spark, data_dir):
    actors = defaultdict(list)
    for row in read_non_null_events(data_dir, "type", "actor_login", "event_ts"):
        actors[row["type"], row["event_ts"].date()].append(row["actor_login"])
    rows = collect_rows(community.approx_weekly_actors(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(logins)) for key, logins in actors.items()
    )
    for event_type, date, _, daily, weekly in rows:
        assert is_within_tolerance(daily, actors[event_type, date])
        assert is_within_tolerance(
            weekly,
            [a for lag in range(7) for a in actors[event_type, date - timedelta(lag)]],
        )


def test_approx_latency_percentiles(spark, data_dir):
    latencies = defaultdict(list)
    for row in read_non_null_events(data_dir, "event_ts"):
        latencies[row["type"]].append(
            (row["ingest_ts"] - row["event_ts"]) // timedelta(milliseconds=1)
        )
    rows = collect_rows(quality.approx_latency_percentiles(spark, data_dir))
    assert {row[:2] for row in rows} == {
        (event_type, len(values)) for event_type, values in latencies.items()
    }
    for event_type, count, *estimates in rows:
        sorted_latencies = sorted(latencies[event_type])
        tolerance = 0.001 * count + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(sorted_latencies, estimate) + 1
            max_rank = bisect_right(sorted_latencies, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def assert_heavy_hitters(
    rows: list[tuple], counts: Counter, min_share: float, error: float
) -> None:
    total = counts.total()
    assert {name for name, count in counts.items() if count >= min_share * total} <= {
        row[0] for row in rows
    }
    for name, estimate, reported_total in rows:
        assert reported_total == total
        assert (
            counts[name] >= (min_share - error) * total
            and 0 <= counts[name] - estimate <= error * total
        )


def test_heavy_hitter_repos(spark, data_dir):
    counts = Counter(
        row["repo_name"] for row in read_non_null_events(data_dir, "repo_name")
    )
    assert_heavy_hitters(
        collect_rows(metrics.stream_heavy_repos(spark, data_dir)), counts, 0.005, 0.001
    )


def test_heavy_hitter_state_stays_bounded_across_restarts(spark, tmp_path):
    counts = Counter()
    for batch_id in range(4):
        # "steady" is never the most frequent repo in a batch, but is a heavy hitter overall.
        names = (
            ["steady"] * 30
            + [f"burst{batch_id}"] * 90
            + [f"rare{batch_id}-{n}" for n in range(150)]
        )
        counts.update(names)
        batch_df = create_df(
            spark, "repo_events", [event(repo_name=name) for name in [*names, None]]
        )
        view = HeavyRepos(spark, str(tmp_path), min_share=0.1, counters=49)
        view.process(view.prepare(batch_df), str(batch_id))
    view.process(view.prepare(batch_df), str(batch_id))
    assert read_parquet(spark, str(tmp_path)).count() <= 50
    assert_heavy_hitters(collect_rows(view.read()), counts, 0.1, 0.02)

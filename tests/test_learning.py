"""Tests that models outperform their baselines on held-out data, without data leakage."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pytest

from feedmill.learning import bots, forecast, recommender, sentiment_model
from feedmill.learning.common import evaluate_accuracy
from feedmill.plans import learning
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import (
    at,
    event,
    read_non_null_events,
    create_df,
    read_rows,
    write_tables,
)

LABELS = ("positive", "negative", "neutral")


def gain_over_majority(pairs: list[tuple]) -> float:
    """Return the accuracy of `(label, prediction)` pairs minus the majority-class baseline accuracy."""
    majority_count = max(Counter(label for label, _ in pairs).values())
    return (
        sum(label == predicted for label, predicted in pairs) - majority_count
    ) / len(pairs)


def read_profiles_by_login(data_dir: str) -> dict[str, dict]:
    rows = sorted(
        read_rows(data_dir, "actor_profiles"), key=lambda row: row["actor_id"]
    )
    return defaultdict(dict, {row["login"]: row for row in rows})


def test_sentiment_model_beats_majority_baseline(spark, sample_dir):
    labels = {
        row["label_id"]: row["sentiment"]
        for row in read_rows(sample_dir, "commit_labels")
    }
    rows = collect_rows(learning.learn_commit_sentiment(spark, sample_dir))
    assert [row[0] for row in rows] == sorted(
        n for n, label in labels.items() if n % 5 == 0 or label not in LABELS
    )
    assert all(
        predicted in LABELS and 0 <= confidence <= 1
        for _, predicted, confidence in rows
    )
    assert (
        gain_over_majority(
            [(labels[n], predicted) for n, predicted, _ in rows if labels[n]]
        )
        > 0.2
    )


def test_sentiment_model_predicts_after_save_and_load(spark, tmp_path):
    examples = [("yeet it", "negative"), ("not yeet", "neutral"), (None, "neutral")] * 5
    labeled_df = create_df(
        spark,
        "commit_labels",
        [dict(message=text, sentiment=label) for text, label in examples],
    )
    sentiment_model.train(labeled_df).save(f"{tmp_path}/model")
    scored_df = sentiment_model.predict(
        sentiment_model.load(f"{tmp_path}/model"), labeled_df
    )
    assert_same_rows(
        collect_rows(evaluate_accuracy(scored_df, "sentiment", "predicted")),
        [(15, 1.0, 2 / 3)],
    )


def test_timezone_model_beats_majority_baseline(spark, large_dir):
    profiles = read_profiles_by_login(large_dir)
    rows = collect_rows(learning.infer_actor_timezone(spark, large_dir))
    zones = {predicted for _, _, predicted in rows}
    held_out = [
        (profiles[login], zone)
        for login, _, zone in rows
        if profiles[login].get("timezone") in zones
    ]
    assert len(held_out) > 200 and all(
        profile["actor_id"] % 5 == 0 for profile, _ in held_out
    )
    assert (
        gain_over_majority(
            [(profile["timezone"], predicted) for profile, predicted in held_out]
        )
        > 0.25
    )


def test_bots_score_higher_than_humans(spark, large_dir):
    profiles = read_profiles_by_login(large_dir)
    scores = defaultdict(list)
    for login, _, score in collect_rows(learning.classify_bot_actors(spark, large_dir)):
        assert 0 <= score <= 1
        scores[profiles[login].get("account_kind")].append(score)
    assert np.greater.outer(scores["bot"], scores["human"]).mean() > 0.85


def test_auc_counts_ties_as_half(spark):
    scores = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.7, None)]
    auc_df = bots.compute_auc(
        spark.createDataFrame(scores, "bot_score double, is_bot boolean")
    )
    assert collect_rows(auc_df) == [(2, 2, 0.875)]


@pytest.mark.parametrize(
    "query",
    [
        learning.learn_commit_sentiment,
        learning.infer_actor_timezone,
        learning.classify_bot_actors,
    ],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, awkward_dir, awkward_tables, tmp_path, query
):
    def override_held_out_labels(table: str, key: str, **overrides: str) -> dict:
        return {
            table: [
                row | overrides if row[key] % 5 == 0 else row
                for row in awkward_tables[table]
            ]
        }

    tables = awkward_tables | override_held_out_labels(
        "commit_labels", "label_id", sentiment="neutral"
    )
    tables |= override_held_out_labels(
        "actor_profiles", "actor_id", timezone="Pacific/Fiji", account_kind="bot"
    )
    original = collect_rows(query(spark, awkward_dir))
    assert original
    assert_same_rows(
        collect_rows(query(spark, write_tables(tmp_path, files=3, **tables))), original
    )


@pytest.mark.parametrize(
    "known",
    [[], [dict(actor_id=1, login="ann", timezone="Asia/Tokyo", account_kind="bot")]],
)
def test_models_handle_empty_or_single_class_training_data(spark, tmp_path, known):
    data_dir = write_tables(
        tmp_path, repo_events=[event(), event(actor_login="bob")], actor_profiles=known
    )
    assert collect_rows(learning.infer_actor_timezone(spark, data_dir))[-1] == (
        "bob",
        1,
        "Asia/Tokyo" if known else None,
    )
    assert collect_rows(learning.classify_bot_actors(spark, data_dir))[-1] == (
        "bob",
        1,
        len(known),
    )


def test_clustering_halves_variance_of_event_type_shares(spark, sample_dir):
    type_counts = defaultdict(Counter)
    types = ["Push", "PullRequest", "Issues", "IssueComment", "Watch", "Fork"]
    for row in read_rows(sample_dir, "repo_events"):
        type_counts[row["actor_login"]][row["type"]] += 1
    logins, counts, clusters, distances = zip(
        *collect_rows(learning.cluster_actor_behaviour(spark, sample_dir))
    )
    assert dict(zip(logins, counts)) == {
        login: counter.total()
        for login, counter in type_counts.items()
        if login is not None
    }
    shares = np.array(
        [
            [
                type_counts[login][f"{t}Event"] / type_counts[login].total()
                for t in types
            ]
            for login in logins
        ]
    )
    centroids = np.array(
        [shares[np.equal(clusters, cluster)].mean(axis=0) for cluster in range(5)]
    )
    assert np.allclose(
        distances, np.linalg.norm(shares - centroids[list(clusters)], axis=1)
    )
    assert (
        np.square(distances).sum() <= np.square(shares - shares.mean(axis=0)).sum() / 2
    )


def test_forecast_beats_mean_baseline(spark, large_dir):
    events = [
        (row["type"], row["event_ts"])
        for row in read_non_null_events(large_dir, "type", "event_ts")
    ]
    dates = sorted({ts.date() for _, ts in events})
    train_counts = Counter(
        event_type for event_type, ts in events if ts.date() < dates[-1]
    )
    actuals = Counter(
        (event_type, ts.hour) for event_type, ts in events if ts.date() == dates[-1]
    )
    rows = collect_rows(learning.forecast_hourly_volume(spark, large_dir))
    assert [
        (event_type, start.date(), start.hour, actual)
        for event_type, start, actual, _ in rows
    ] == [
        (event_type, dates[-1], hour, actuals[event_type, hour])
        for event_type in sorted(train_counts)
        for hour in range(24)
    ]
    train_hours = (dates[-1] - dates[0]).days * 24
    baseline_error = sum(
        abs(actual - train_counts[event_type] / train_hours)
        for event_type, _, actual, _ in rows
    )
    assert (
        sum(abs(actual - predicted) for _, _, actual, predicted in rows)
        < 0.8 * baseline_error
    )


def test_forecast_is_exact_for_constant_daily_seasonality(spark):
    events = [
        event(event_ts=at(days=day, hours=hour))
        for day in range(9)
        for hour in (9, 9, 17)
    ]
    rows = collect_rows(
        forecast.forecast_next_day(create_df(spark, "repo_events", events)),
        "window_start",
        "forecast",
    )
    assert_same_rows(
        rows,
        [
            (at(days=9, hours=hour), {9: 2.0, 17: 1.0}.get(hour, 0.0))
            for hour in range(24)
        ],
    )


def split_pairs(data_dir: str) -> tuple[dict[str, set], set]:
    rows = read_non_null_events(data_dir, "actor_login", "repo_name", "event_ts")
    cutoff_date = max(row["event_ts"] for row in rows).date() - timedelta(2)
    train_repos, test_pairs = defaultdict(set), set()
    for row in rows:
        if row["event_ts"].date() < cutoff_date:
            train_repos[row["actor_login"]].add(row["repo_name"])
        else:
            test_pairs.add((row["actor_login"], row["repo_name"]))
    return train_repos, test_pairs


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    train_repos, test_pairs = split_pairs(large_dir)
    popularity = Counter(repo for repos in train_repos.values() for repo in repos)
    popular = sorted(popularity, key=lambda repo: (-popularity[repo], repo))
    baseline = {
        (a, repo)
        for a, seen in train_repos.items()
        for repo in islice((r for r in popular if r not in seen), 10)
    }
    recommended = set(
        collect_rows(
            learning.recommend_repos(spark, large_dir), "actor_login", "repo_name"
        )
    )
    assert len(recommended) == len(baseline)
    assert len(recommended & test_pairs) > 1.2 * len(baseline & test_pairs)


def test_recommendations_are_top_scoring_unseen_repos(spark, data_dir):
    train_repos, _ = split_pairs(data_dir)
    popularity = Counter(repo for repos in train_repos.values() for repo in repos)
    owner = {repo: repo.split("/")[0] for repo in popularity}
    owner_popularity = Counter(owner[repo] for repo in popularity.elements())

    def log_likelihood(weight: float) -> float:
        affinities = [
            sum(owner[other] == owner[repo] for other in seen - {repo})
            / (len(seen) - 1)
            / owner_popularity[owner[repo]]
            for seen in train_repos.values()
            for repo in seen
            if len(seen) > 1
        ]
        return sum(
            math.log(weight / popularity.total() + (1 - weight) * affinity)
            for affinity in affinities
        )

    weight = max(recommender.CANDIDATE_WEIGHTS, key=log_likelihood)
    expected = []
    for actor, seen in train_repos.items():
        owner_counts = Counter(owner[repo] for repo in seen)
        owner_rates = {
            name: weight / popularity.total()
            + (1 - weight) * owner_counts[name] / len(seen) / size
            for name, size in owner_popularity.items()
        }
        scores = sorted(
            (
                popularity[repo] * owner_rates[owner[repo]]
                for repo in popularity.keys() - seen
            ),
            reverse=True,
        )
        expected += [
            (actor, rank, score) for rank, score in enumerate(scores[:10], start=1)
        ]
    result = learning.recommend_repos(spark, data_dir).toArrow()
    assert_same_rows(collect_rows(result, "actor_login", "place", "score"), expected)
    assert not any(
        repo in train_repos[actor]
        for actor, repo in collect_rows(result, "actor_login", "repo_name")
    )


def test_sudden_change_is_more_anomalous_than_constant_high_activity(spark, tmp_path):
    def make_daily_events(actor: str, per_day: int) -> list[dict]:
        return [
            event(actor_login=actor, event_ts=at(days=day)) for day in range(14)
        ] * per_day

    events = [
        row for n in range(30) for row in make_daily_events(f"dev{n}", 1 + n % 3)
    ] + make_daily_events("busy", 40)
    deletion = event(actor_login="dev7", type="DeleteEvent", event_ts=at(days=5))
    events += [deletion | {"repo_name": f"r/{n}"} for n in range(12)]
    events += [
        event(actor_login=None),
        event(event_ts=None),
        event(type=None, repo_name=None),
    ]
    ranked_df = learning.unusual_actor_days(
        spark, write_tables(tmp_path, repo_events=events)
    )
    rows = collect_rows(
        ranked_df, "place", "actor_login", "date", "main_signal", "score"
    )
    assert rows[0][:4] == (1, "dev7", at(days=5).date(), "deletions")
    assert [row[0] for row in rows] == list(range(1, 31 * 14 + 2))
    assert all(
        math.isfinite(row[4]) and row[4] >= next_row[4]
        for row, next_row in zip(rows, rows[1:])
    )

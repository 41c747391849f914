"""Tests for commit sentiment scoring with small and large lexicons, rules and custom scorers."""

from __future__ import annotations

import math

import pytest

from feedmill.analytics.sentiment import score_commits
from feedmill.functions.sentiment import plain_score, rule_score
from feedmill.operators.scoring import Lexicon
from feedmill.plans.sentiment import commit_sentiment_custom_scorer
from feedmill.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import commit, event, create_df, write_tables


def make_push_events(*messages: str | None) -> list[dict]:
    return [event(commits=[commit(message) for message in messages])]


@pytest.mark.parametrize("formula", [plain_score, rule_score])
def test_large_and_small_lexicons_produce_same_scores(spark, awkward_dir, formula):
    events_df, entries_df = (
        read_table(spark, awkward_dir, name)
        for name in ("repo_events", "sentiment_lexicon")
    )
    padded_df = entries_df.union(
        spark.range(200_000).selectExpr("'unused' || id", "1D")
    )
    expected_df, actual_df = (
        score_commits(events_df, Lexicon(df, formula)) for df in (entries_df, padded_df)
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_rule_score_matches_worked_examples(spark):
    raw_scores = {
        "GOOD": 2,
        "very good": 2.293,
        "isn't really that good": -1.48,
        "not a b c good": 2,
        "good!!!!!!": 2 + 4 * 0.292,
        "good bad!": 0,
        "filler " * 20_000 + "bad": -2,
    }
    entries = [{"token": "good", "valence": 2.0}, {"token": "bad", "valence": -2.0}]
    lexicon = Lexicon(create_df(spark, "sentiment_lexicon", entries), rule_score)
    scored_df = score_commits(
        create_df(spark, "repo_events", make_push_events(*raw_scores)), lexicon
    )
    expected = enumerate(
        score / math.sqrt(score**2 + 15) for score in raw_scores.values()
    )
    assert_same_rows(collect_rows(scored_df, "commit_pos", "compound"), expected)


def test_custom_scorer_uses_label_thresholds_and_receives_no_nulls(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        repo_events=make_push_events("0.05", "0.049", "-0.049", "-0.05", "nan", None),
    )
    scored_df = commit_sentiment_custom_scorer(
        spark, data_dir, lambda messages: messages.map(float)
    )
    labels = [label for _, label in collect_rows(scored_df, "commit_pos", "sentiment")]
    assert labels == [
        "positive",
        "neutral",
        "neutral",
        "negative",
        "neutral",
        "neutral",
    ]


def test_default_scorer_prefers_longest_phrase(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        repo_events=make_push_events("Great", "not great", "done :-(", "greater", ""),
    )
    labels = [
        label
        for _, label in collect_rows(
            commit_sentiment_custom_scorer(spark, data_dir), "commit_pos", "sentiment"
        )
    ]
    assert labels == ["positive", "negative", "negative", "neutral", "neutral"]

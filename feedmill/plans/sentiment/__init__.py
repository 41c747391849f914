"""Sentiment analysis queries over commit messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics import sentiment
from feedmill.functions.sentiment import plain_score, rule_score
from feedmill.operators.scoring import (
    CustomScorer,
    Formula,
    Lexicon,
    ScoreFunction,
    make_phrase_scorer,
)
from feedmill.sources.tables import read_table

# Phrase valences for the default scorer, used when the caller does not supply one.
_EXAMPLE_PHRASES = {
    ":-)": 1.5,
    ":-(": -1.5,
    "well done": 2.0,
    "looks good": 2.0,
    "great": 3.0,
    "excellent": 3.0,
    "not great": -1.5,
    "does not work": -2.0,
    "broken": -2.0,
    "ugly": -2.0,
}


def commit_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each commit message using the lexicon valences of its words.

    `compound` ranges from -1 to 1. Scores within 0.05 of zero and missing messages are labeled
    neutral.
    """
    return sentiment.score_commits(
        read_table(spark, data_dir, "repo_events"), _load_lexicon(spark, data_dir)
    )


def commit_sentiment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each commit message, accounting for negations, intensifiers and exclamation marks.

    Unlike in `commit_sentiment`, "not good" is negative and "very good!" scores higher than "good".
    """
    events = read_table(spark, data_dir, "repo_events")
    return sentiment.score_commits(
        events, _load_lexicon(spark, data_dir, rule_score)
    ).drop("sha")


def commit_sentiment_custom_scorer(
    spark: SparkSession, data_dir: str, scorer: ScoreFunction | None = None
) -> DataFrame:
    """Label each commit message with a custom scorer, defaulting to a phrase and emoticon scorer.

    `scorer` maps a pandas Series of messages to their scores. Null messages are never passed to it and
    are labeled neutral.
    """
    events = read_table(spark, data_dir, "repo_events")
    return sentiment.score_commits(
        events, CustomScorer(scorer or make_phrase_scorer(_EXAMPLE_PHRASES))
    )


def lexicon_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lexicon's labels with human ratings.

    Returns a nine-row confusion matrix. `rated_share` is a cell's share of all messages with that rating.
    """
    return sentiment.compute_confusion_matrix(
        read_table(spark, data_dir, "commit_labels"), _load_lexicon(spark, data_dir)
    )


def repo_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each repository's sentiment by day and over a trailing seven-day window.

    `mood_7d` is (positive - negative) / total messages in that window.
    """
    return sentiment.aggregate_daily_repo_sentiment(
        read_table(spark, data_dir, "repo_events"), _load_lexicon(spark, data_dir)
    )


def _load_lexicon(
    spark: SparkSession, data_dir: str, formula: Formula = plain_score
) -> Lexicon:
    return Lexicon(read_table(spark, data_dir, "sentiment_lexicon"), formula)

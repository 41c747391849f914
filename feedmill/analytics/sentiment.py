"""Sentiment analysis of commit messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, unix_date

from feedmill.functions.columns import all_not_null
from feedmill.functions.sentiment import LABELS, NEGATIVE, POSITIVE
from feedmill.functions.times import DAYS_PER_WEEK, utc_date
from feedmill.operators.events import explode_commit_messages, explode_commits
from feedmill.operators.scoring import Scorer
from feedmill.sources.tables import create_literal_df


def score_commits(events: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the `compound` score and `sentiment` label for each commit entry."""
    commits = explode_commits(events).select("id", "commit_pos", "sha", "message")
    return scorer.score(commits).drop("message")


def compute_confusion_matrix(ratings: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the 3x3 confusion matrix of human ratings against the scorer's predicted labels."""
    labeled = ratings.filter(col("sentiment").isin(*LABELS)).selectExpr(
        "sentiment AS rated", "message"
    )
    predictions = scorer.score(labeled).selectExpr(
        "rated", "sentiment AS scored", "1L AS n"
    )
    zero_counts = [
        {"rated": actual, "scored": predicted, "n": 0}
        for actual in LABELS
        for predicted in LABELS
    ]
    matrix = (
        predictions.union(
            create_literal_df(
                ratings.sparkSession, zero_counts, "rated string, scored string, n long"
            )
        )
        .groupBy("rated", "scored")
        .agg(F.sum("n").alias("messages"))
    )
    rated_total = F.sum("messages").over(Window.partitionBy("rated"))
    return matrix.withColumn("rated_share", try_divide("messages", rated_total))


def aggregate_daily_repo_sentiment(events: DataFrame, scorer: Scorer) -> DataFrame:
    """Count sentiment labels per repository and day, with rolling 7-day net sentiment as `mood_7d`."""
    valid_events = events.filter(all_not_null("repo_name", "event_ts"))
    messages = explode_commit_messages(
        valid_events, "repo_name", utc_date("event_ts").alias("date")
    ).dropna()
    daily_counts = (
        scorer.score(messages)
        .groupBy("repo_name", "date")
        .agg(
            count("*").alias("messages"),
            count_if(col("sentiment") == POSITIVE).alias("positives"),
            count_if(col("sentiment") == NEGATIVE).alias("negatives"),
        )
    )
    window_7d = (
        Window.partitionBy("repo_name")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    net_positives = F.sum(col("positives") - col("negatives")).over(window_7d)
    return daily_counts.withColumn(
        "mood_7d", net_positives / F.sum("messages").over(window_7d)
    )

"""Queries that train a model and apply it to unseen data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.learning import (
    anomalies,
    bots,
    forecast,
    recommender,
    segments,
    sentiment_model,
    timezones,
)
from feedmill.learning.common import evaluate_accuracy
from feedmill.plans.workspace import Workspace
from feedmill.sources.tables import read_table


def learn_commit_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier on labeled commits and store the model, predictions and holdout accuracy.

    Returns a predicted label and confidence for each message that is unlabeled or in the 20% holdout set.
    """
    workspace = Workspace(spark, "learn_commit_sentiment")
    train_df, scoring_df = sentiment_model.split_ratings(
        read_table(spark, data_dir, "commit_labels")
    )
    model = sentiment_model.train(train_df)
    model.save(f"{workspace.output}/model")
    predictions = workspace.store(
        "labels", sentiment_model.predict(model, scoring_df).drop("message"), None
    )
    workspace.store(
        "quality", evaluate_accuracy(predictions, "sentiment", "predicted"), None
    )
    return predictions.select("label_id", "predicted", "confidence")


def infer_actor_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer time zones from hourly activity and store the predictions and holdout accuracy.

    Returns a prediction for each developer who has no valid declared time zone or is in the 20% holdout set.
    """
    workspace = Workspace(spark, "infer_actor_timezone")
    predictions = timezones.infer_timezones(
        read_table(spark, data_dir, "repo_events"),
        read_table(spark, data_dir, "actor_profiles"),
    )
    stored_predictions = workspace.store("timezones", predictions, None)
    workspace.store(
        "quality",
        evaluate_accuracy(stored_predictions, "declared", "predicted_timezone"),
        None,
    )
    return stored_predictions.drop("declared")


def classify_bot_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for bot-like activity and store the scores and holdout AUC.

    Returns a `bot_score` from 0 to 1 for each account that is unlabeled or in the 20% holdout set.
    """
    workspace = Workspace(spark, "classify_bot_actors")
    scores = bots.score_accounts(
        read_table(spark, data_dir, "repo_events"),
        read_table(spark, data_dir, "actor_profiles"),
    )
    stored_scores = workspace.store("bot_scores", scores, None)
    workspace.store("quality", bots.compute_auc(stored_scores), None)
    return stored_scores.drop("is_bot")


def cluster_actor_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster developers into five segments by their distribution of event types.

    `distance` measures how far a developer's distribution is from their cluster's centroid.
    """
    return segments.segment_actors(read_table(spark, data_dir, "repo_events"))


def forecast_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast of hourly event counts per type on the last day, training on the preceding days.

    Returns forecasts alongside actuals to evaluate the accuracy of `forecast_next_day`.
    """
    return forecast.backtest_last_day(read_table(spark, data_dir, "repo_events"))


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly event counts per type for the day after the data ends, for broker and cluster sizing."""
    return forecast.forecast_next_day(read_table(spark, data_dir, "repo_events"))


def recommend_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten repositories to each developer that they have not interacted with.

    The last three days are held out from training so that the recommendations can be evaluated.
    """
    train_df, _ = recommender.split_by_time(read_table(spark, data_dir, "repo_events"))
    return recommender.recommend(train_df)


def unusual_actor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all account-days by anomaly score against a learned baseline, for security review.

    Each row includes the `score`, its top contributing feature (`main_signal`) and the daily counts.
    """
    return anomalies.score_daily_anomalies(read_table(spark, data_dir, "repo_events"))

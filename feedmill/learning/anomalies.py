"""Anomaly detection on daily account activity, for security review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
)

from feedmill.functions.columns import all_not_null
from feedmill.functions.times import utc_date
from feedmill.operators.events import commit_count
from feedmill.operators.ordered import with_global_row_number
from feedmill.schemas import DELETE, FORK, PULL_REQUEST, PUSH, STAR
from feedmill.scratch import materialize_with_aggregate

_EVENT_TYPE_FEATURES = {
    "pushes": PUSH,
    "pull_requests": PULL_REQUEST,
    "stars": STAR,
    "forks": FORK,
    "deletions": DELETE,
}
FEATURE_COLUMNS = ("events", "repos", "commits", *_EVENT_TYPE_FEATURES)

# Weight of the global mean in an account's baseline, in days of the account's own activity.
_PRIOR_DAYS = 3
# Standard deviation floor, so a low-variance feature cannot make a single event look extreme.
_MIN_SPREAD = 0.25


def score_daily_anomalies(events: DataFrame) -> DataFrame:
    """Rank all account-days by anomaly `score`, reporting the top contributing feature as `main_signal`.

    Features are log-scaled daily counts. The baseline is the mean of the account's other days,
    shrunk towards the global mean, so consistently busy accounts are not flagged.
    The score is the L2 norm of the positive z-scores relative to that baseline.
    """
    daily_features, global_stats = materialize_with_aggregate(
        _build_daily_features(events),
        array(
            *[
                array(avg(log1p(name)), stddev_pop(log1p(name)))
                for name in FEATURE_COLUMNS
            ]
        ),
    )
    account_window = Window.partitionBy("actor_login")
    other_days_count = count("*").over(account_window) - 1
    clipped_z_scores = []
    for name, (mean, stddev) in zip(FEATURE_COLUMNS, global_stats):
        log_count = log1p(name)
        other_days_sum = F.sum(log_count).over(account_window) - log_count
        baseline = (other_days_sum + (mean or 0.0) * _PRIOR_DAYS) / (
            other_days_count + _PRIOR_DAYS
        )
        clipped_z_scores.append(
            greatest((log_count - baseline) / max(stddev or 0.0, _MIN_SPREAD), lit(0.0))
        )

    l2_norm = sqrt(aggregate("excess", lit(0.0), lambda acc, x: acc + x * x))
    top_feature_index = array_position("excess", array_max("excess")).cast("int") - 1
    scored = daily_features.withColumn("excess", array(*clipped_z_scores)).withColumns(
        {
            "score": F.round(l2_norm, 6),
            "main_signal": get(lit(list(FEATURE_COLUMNS)), top_feature_index),
        }
    )
    ranked = with_global_row_number(scored, [desc("score"), "actor_login", "date"])
    return ranked.select(
        "place", "actor_login", "date", "score", "main_signal", *FEATURE_COLUMNS
    )


def _build_daily_features(events: DataFrame) -> DataFrame:
    valid_events = events.filter(all_not_null("actor_login", "event_ts")).withColumn(
        "entries", commit_count()
    )
    return valid_events.groupBy("actor_login", utc_date("event_ts").alias("date")).agg(
        count("*").alias("events"),
        count_distinct("repo_name").alias("repos"),
        F.sum("entries").alias("commits"),
        *[
            count_if(col("type") == event_type).alias(name)
            for name, event_type in _EVENT_TYPE_FEATURES.items()
        ],
    )

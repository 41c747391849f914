"""Bot detection from account activity and timing. Account names are never used as features."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    avg,
    col,
    cos,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    log1p,
    signum,
    sin,
    try_divide,
    unix_seconds,
    when,
)

from feedmill.functions.columns import or_zero, all_not_null
from feedmill.functions.times import DAY, utc_weekday
from feedmill.learning.common import is_held_out
from feedmill.learning.segments import SEGMENT_EVENT_TYPES, type_shares
from feedmill.operators.dimensions import BOT, HUMAN, current_profiles
from feedmill.operators.ordered import total, with_running_aggregates
from feedmill.schemas import CREATE, DELETE, REVIEW
from feedmill.scratch import materialize_with_aggregate

# Like the main event types, branch maintenance and reviews help distinguish bots from humans.
_FEATURE_EVENT_TYPES = (*SEGMENT_EVENT_TYPES, CREATE, DELETE, REVIEW)
# Automated dependency updates include a version number in their commit messages.
_VERSION_PATTERN = r"\d\.\d"
_SCORE_BUCKETS = 1024


def build_account_features(events: DataFrame) -> DataFrame:
    """Build each account's `events` count and `traits` feature array: timing, commit messages and event mix."""
    commit_messages = array_compact("commits.message")
    event_features = events.filter(all_not_null("actor_login")).withColumns(
        {
            "angle": unix_seconds("event_ts") % DAY * (2 * math.pi / DAY),
            "messages": array_size(commit_messages),
            "lengths": aggregate(
                commit_messages,
                lit(0.0),
                lambda acc, message: acc + log1p(length(message)),
            ),
            "updates": array_size(
                F.filter(
                    commit_messages, lambda message: message.rlike(_VERSION_PATTERN)
                )
            ),
        }
    )

    # Squared resultant length of the time-of-day unit vectors: about 1 per event for uniformly random
    # times, and much higher with daily seasonality.
    squared_resultant = F.pow(F.sum(sin("angle")), 2) + F.pow(F.sum(cos("angle")), 2)
    timestamp_count = count("angle")
    message_count = F.sum("messages")
    features = [
        log(count("*")),
        try_divide(squared_resultant - timestamp_count, F.pow(timestamp_count, 2)),
        log1p(try_divide(squared_resultant, timestamp_count)),
        avg((utc_weekday("event_ts") > 5).cast("int")),
        signum(message_count),
        try_divide(F.sum("lengths"), message_count),
        try_divide(F.sum("updates"), message_count),
        *type_shares(_FEATURE_EVENT_TYPES),
    ]
    return event_features.groupBy("actor_login").agg(
        count("*").alias("events"), array(*map(or_zero, features)).alias("traits")
    )


def score_accounts(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return `actor_login, events, bot_score, is_bot` for every account outside the training set.

    The model is a logistic regression. `is_bot` is the held-out label, where available.
    """
    account_kind = col("account_kind")
    accounts = (
        build_account_features(events)
        .join(current_profiles(profiles), "actor_login", "left")
        .withColumn("is_bot", when(account_kind.isin(BOT, HUMAN), account_kind == BOT))
        .withColumn(
            "label", when(~is_held_out("actor_id"), col("is_bot").cast("double"))
        )
    )
    accounts, bot_share = materialize_with_aggregate(accounts, avg("label"))
    accounts = accounts.withColumn("features", array_to_vector(col("traits")))

    # Training requires examples of both classes; otherwise fall back to a constant score.
    scoring_set = accounts.filter(isnull("label"))
    score = lit(bot_share or 0.0)
    if bot_share and bot_share < 1:
        estimator = LogisticRegression(maxIter=20, regParam=0.01)
        scoring_set = estimator.fit(accounts.filter(isnotnull("label"))).transform(
            scoring_set
        )
        score = vector_to_array(col("probability"))[1]
    return scoring_set.select(
        "actor_login", "events", F.round(score, 6).alias("bot_score"), "is_bot"
    )


def compute_auc(scores: DataFrame) -> DataFrame:
    """Return one row with the labelled bot and human counts and the area under the ROC curve, `auc`."""
    counts_by_score = scores.groupBy("bot_score").agg(
        count_if("is_bot").alias("bots"), count_if(~col("is_bot")).alias("humans")
    )
    score_bucket = floor(col("bot_score") * _SCORE_BUCKETS)
    ranked = with_running_aggregates(
        counts_by_score,
        [],
        score_bucket,
        ["bot_score"],
        {"beaten": total("humans")},
        include_current=False,
    )
    return ranked.selectExpr(
        "coalesce(sum(bots), 0) AS bots",
        "coalesce(sum(humans), 0) AS humans",
        "try_divide(sum(bots * (beaten + humans / 2)), double(sum(bots)) * sum(humans)) AS auc",
    )

"""Time zone inference from developers' hourly activity."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    count,
    expr,
    get,
    isnotnull,
    lit,
    when,
)

from feedmill.functions.columns import all_not_null
from feedmill.functions.times import utc_hour
from feedmill.learning.common import is_held_out
from feedmill.operators.dimensions import current_profiles, valid_timezone_or_null
from feedmill.scratch import materialize_with_aggregate


def infer_timezones(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return `actor_login, events, predicted_timezone, declared` for developers outside the training set.

    Fits multinomial naive Bayes on event counts per UTC hour, using declared time zones as labels.
    `declared` is the held-out ground truth, where available.
    """
    hourly_counts = [expr(f"count_if(hour = {hour})") for hour in range(24)]
    hourly_activity = (
        events.filter(all_not_null("actor_login", "event_ts"))
        .withColumn("hour", utc_hour("event_ts"))
        .groupBy("actor_login")
        .agg(
            count("*").alias("events"),
            array(*hourly_counts).cast("array<double>").alias("hours"),
        )
    )
    is_train = isnotnull("declared") & ~is_held_out("actor_id")
    actors = hourly_activity.join(current_profiles(profiles), "actor_login", "left")
    actors = actors.withColumn(
        "declared", valid_timezone_or_null(col("timezone"))
    ).withColumn("trains", is_train)
    # Safe to collect: there are only a few hundred IANA time zones.
    actors, zones = materialize_with_aggregate(
        actors, collect_set(when(col("trains"), col("declared")))
    )

    actors = actors.withColumn("features", array_to_vector(col("hours")))
    inference_df = actors.filter("NOT trains")
    predicted = lit(None).cast("string")
    if zones:
        zone_names = lit(sorted(zones))
        train_df = actors.filter("trains").withColumn(
            "label", array_position(zone_names, col("declared")) - 1
        )
        inference_df = NaiveBayes().fit(train_df).transform(inference_df)
        predicted = get(zone_names, col("prediction").cast("int"))
    return inference_df.select(
        "actor_login", "events", predicted.alias("predicted_timezone"), "declared"
    )

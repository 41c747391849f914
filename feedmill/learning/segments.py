"""Behavioural segmentation of developers, using k-means on their event type distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    sqrt,
)

from feedmill.functions.columns import all_not_null
from feedmill.schemas import FORK, ISSUE, ISSUE_COMMENT, PULL_REQUEST, PUSH, STAR
from feedmill.scratch import materialize_with_aggregate

SEGMENT_EVENT_TYPES = (PUSH, PULL_REQUEST, ISSUE, ISSUE_COMMENT, STAR, FORK)


def type_shares(event_types: Sequence[str] = SEGMENT_EVENT_TYPES) -> list[Column]:
    """Return aggregate expressions for each event type's share of a group's events."""
    return [
        count_if(col("type") == event_type) / count("*") for event_type in event_types
    ]


def segment_actors(
    events: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each developer a `segment` and compute their Euclidean `distance` to its centroid."""
    distributions = (
        events.filter(all_not_null("actor_login"))
        .groupBy("actor_login")
        .agg(count("*").alias("events"), array(*type_shares()).alias("mix"))
    )
    actors, num_actors = materialize_with_aggregate(
        distributions.sortWithinPartitions("actor_login"), count("*")
    )
    actors = actors.withColumn("features", array_to_vector(col("mix")))
    if num_actors:
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=15, tol=1e-3, predictionCol="segment"
        )
        clustered = kmeans.fit(actors).transform(actors)
    else:
        clustered = actors.withColumn("segment", lit(0))

    # The model's centroids lag one iteration behind its assignments, so recompute them from the members.
    dimensions = range(len(SEGMENT_EVENT_TYPES))
    centroids = clustered.groupBy("segment").agg(
        array(*[expr(f"avg(mix[{i}])") for i in dimensions]).alias("mean")
    )
    squared_distance = " + ".join(f"pow(mix[{i}] - mean[{i}], 2)" for i in dimensions)
    return clustered.join(broadcast(centroids), "segment").select(
        "actor_login",
        "events",
        "segment",
        sqrt(expr(squared_distance)).alias("distance"),
    )

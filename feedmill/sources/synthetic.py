"""Synthetic push events for testing a broker or deployment before real traffic exists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    current_timestamp,
    lit,
    sequence,
    sha1,
    struct,
    transform,
    unix_millis,
)

from feedmill.schemas import COMMITS_TYPE, PUSH

_REPOSITORIES = 100
_MAX_COMMITS = 5


def generate_push_events(spark: SparkSession, count: int) -> DataFrame:
    """Generate `count` numbered push events in the event table's schema, all with the current timestamp."""
    row_id, now = col("id"), current_timestamp()
    commits = transform(
        sequence(lit(0), (row_id % _MAX_COMMITS).cast("int")),
        lambda index: struct(
            sha1(concat_ws("-", row_id, index)),
            concat(lit("synthetic commit "), index),
            struct(lit("Synthetic Author")),
        ),
    )
    return spark.range(count).select(
        concat_ws("-", lit("synthetic"), unix_millis(now), row_id).alias("id"),
        lit(PUSH).alias("type"),
        lit("synthetic").alias("actor_login"),
        concat(lit("synthetic/repo-"), row_id % _REPOSITORIES).alias("repo_name"),
        commits.cast(COMMITS_TYPE).alias("commits"),
        now.alias("event_ts"),
        now.alias("ingest_ts"),
    )

"""Queries over raw poll responses from the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from feedmill.analytics import feed
from feedmill.functions.topics import DEFAULT_TOPICS
from feedmill.jobs.publishing import publish_polled_events
from feedmill.operators.avro_values import AVRO
from feedmill.plans.workspace import Workspace, delivered
from feedmill.sources.registry import SchemaRegistry
from feedmill.sources.streams import NO_BYTE_LIMIT, Intake, stream_table
from feedmill.sources.tables import read_table
from feedmill.streaming.consumer import FeedToTopRepos
from feedmill.streaming.producer import FeedPublisher


def publish_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish polled events above each poller's high-water mark, using one topic per event type.

    Consecutive polls overlap, so an event is published only if its numeric id exceeds the first id in the
    poller's previous response. Events without a numeric id are dead-lettered. Returns the published
    records with their poll id, position in the response and full JSON payload.
    """
    workspace = Workspace(spark, "publish_feed")
    topics = workspace.topics()
    publisher = FeedPublisher(spark, topics, f"{workspace.checkpoint}/marks")
    workspace.run(
        *publisher.stages(
            stream_table(spark, data_dir, "feed_polls", NO_BYTE_LIMIT), Intake.of(spark)
        )
    )
    return delivered(topics).selectExpr(
        "poll_id",
        "pos",
        "id",
        "topic",
        "string(msg_key) AS msg_key",
        "string(msg_value) AS msg_value",
    )


def feed_to_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream polls through the topics and event table to rank each hour's top ten repositories by event count.

    Valid events are deduplicated across polls and pollers, keeping the earliest polled copy. Ties are
    broken by repository name.
    """
    workspace = Workspace(spark, "feed_to_top_repos")
    pipeline = FeedToTopRepos(spark, workspace.output)
    workspace.run(*pipeline.stages(stream_table(spark, data_dir, "feed_polls")))
    return pipeline.read().select("window_start", "place", "repo_name", "events_count")


def encode_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each polled event as Avro if its type has a schema, otherwise as JSON.

    Returns one row per polled event with an id. `encoding` is avro, json or encode_failed. Events that do
    not match their type's latest schema fail to encode and are dead-lettered; their `topic` is the
    intended destination. `avro_hex` is the hex-encoded Avro payload.
    """
    topics = Workspace(spark, "encode_feed_values").topics()
    registry = SchemaRegistry.from_table(read_table(spark, data_dir, "avro_schemas"))
    publish_polled_events(read_table(spark, data_dir, "feed_polls"), registry, topics)
    return topics.read().select(
        "poll_id",
        "pos",
        DEFAULT_TOPICS.name_for(col("msg_key").cast("string")).alias("topic"),
        "encoding",
        when(col("encoding") == AVRO, F.hex("msg_value")).alias("avro_hex"),
    )


def poll_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect event loss from gaps between polled pages and new ids skipped by the high-water mark.

    Returns one row per successful poll. `ids` counts distinct numeric ids, `new_ids` counts those the poller
    had not seen, and `skipped_ids` counts new ids filtered out by the high-water mark. `possible_gap` means
    the page does not extend back to the high-water mark, so the polling interval is too long.
    """
    return feed.compute_poll_coverage(read_table(spark, data_dir, "feed_polls"))


def poll_health_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hourly failures and rate-limit waits for each poller.

    A poll succeeds if it returns a JSON array with status 200; status 304 is neither a success nor a failure.
    `wait_seconds` sums the time until the rate limit resets for responses with at most one request remaining.
    """
    return feed.summarize_poll_health(read_table(spark, data_dir, "feed_polls"))


def feed_freshness_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from event time to first poll, for tuning the polling interval.

    Each valid event is counted once, in the hour of its first poll. Percentiles are exact, in milliseconds.
    """
    return feed.compute_feed_freshness(read_table(spark, data_dir, "feed_polls"))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each polled event as delivered, dead-lettered, pending or missing.

    Returns one row per polled id with counts of its JSON event-topic records and dead-letter records.
    An id with neither is pending if it was first polled after the latest record in the log, and missing
    otherwise.
    """
    return feed.reconcile_deliveries(
        read_table(spark, data_dir, "feed_polls"),
        read_table(spark, data_dir, "topic_records"),
    )

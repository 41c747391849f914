"""Queries over the broker log: completeness, partition load, consumer lag and dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics import broker
from feedmill.jobs.publishing import replay_dead_letters
from feedmill.plans.workspace import Workspace
from feedmill.sources.tables import read_table


def delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each topic's record count against its offset ranges.

    `expected` counts every offset from each partition's minimum to its maximum. Duplicate reads of a
    record are counted once.
    """
    return broker.check_delivery(read_table(spark, data_dir, "topic_records"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are missing from the log and need to be refetched.

    Each gap includes the broker timestamps of the records immediately before and after it.
    """
    return broker.find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume, traffic share and peak rate of each partition.

    Shows the partition skew caused by keying on event type. The peak rate covers the busiest 30-second window.
    """
    return broker.compute_partition_load(read_table(spark, data_dir, "topic_records"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag at each offset commit.

    `end_offset` is the partition's log end offset at commit time. Both it and `offset_lag` are null if
    the partition had no records yet.
    """
    return broker.compute_consumer_lag(
        read_table(spark, data_dir, "consumer_offsets"),
        read_table(spark, data_dir, "topic_records"),
    )


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that moved a consumer's offset backwards.

    `offsets_repeated` counts the offsets that are reprocessed, which explains downstream duplicates.
    """
    return broker.find_consumer_rewinds(read_table(spark, data_dir, "consumer_offsets"))


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the producer's publish failures by day, reason and event type.

    `letters` counts dead-letter records and `distinct_events` counts the unique events in them. Records
    that are not JSON objects get the reason "unreadable".
    """
    return broker.summarize_dead_letters(read_table(spark, data_dir, "topic_records"))


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish dead-lettered events that were never delivered, once per event.

    Uses each event's earliest dead-letter record. Records without a valid event are quarantined.
    """
    workspace = Workspace(spark, "dead_letter_replay")
    topics = workspace.topics()
    replay_dead_letters(
        read_table(spark, data_dir, "topic_records"),
        topics,
        workspace.table("unusable"),
    )
    return topics.read().selectExpr(
        "id",
        "topic",
        "letter_reason AS reason",
        "letters",
        "string(msg_value) AS msg_value",
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's payload fields and their JSON types to detect schema drift.

    A field whose type changed has one row per type. `in_schema` is false for fields that are not in the
    documented schema.
    """
    return broker.profile_payload_fields(read_table(spark, data_dir, "topic_records"))

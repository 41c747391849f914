"""Latency and data quality queries over the stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics import quality
from feedmill.sources.tables import read_table


def ingest_latency_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ingestion latency percentiles per ingestion hour.

    Latency is ingestion time minus event time in milliseconds, and can be negative due to clock skew.
    Percentiles are observed values, with no interpolation.
    """
    return quality.compute_hourly_latency(read_table(spark, data_dir, "repo_events"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ingestion latency percentiles per event type, using bounded memory.

    Each percentile is an observed latency within 0.01% of the target rank.
    """
    return quality.estimate_latency_by_type(read_table(spark, data_dir, "repo_events"))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each of four watermark delays would drop, per day.

    Assumes ten-second micro-batches. An event is `behind` if it is older than its batch's watermark, and
    `lost` if its hourly window had already closed.
    """
    return quality.compute_watermark_losses(read_table(spark, data_dir, "repo_events"))


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events, to show how long deduplication state must retain ids.

    `spread_seconds` is the time between the first and last arrival; `conflicting` duplicates differ in
    more than arrival time.
    """
    return quality.find_redeliveries(read_table(spark, data_dir, "repo_events"))


def event_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that fail each of eight data quality checks, per ingestion date.

    The checks cover missing fields, future timestamps, empty pushes and commits without a message.
    """
    return quality.count_daily_quality_issues(
        read_table(spark, data_dir, "repo_events")
    )

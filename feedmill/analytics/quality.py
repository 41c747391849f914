"""Data quality metrics for stored events: latency, completeness and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    exists,
    isnull,
    percentile_approx,
    struct,
    to_json,
    unix_micros,
    xxhash64,
)

from feedmill.functions.columns import (
    is_non_empty,
    length_or_zero,
    unpivot_cases,
    all_not_null,
)
from feedmill.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    millis_between,
    period_start,
    seconds_between,
    utc_date,
)
from feedmill.operators.joins import lookup
from feedmill.operators.ordered import highest, with_running_aggregates
from feedmill.operators.quantiles import exact_percentiles
from feedmill.schemas import PUSH

LATENCY_PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
CANDIDATE_DELAY_MINUTES = (1, 10, 60, 1440)

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def compute_hourly_latency(events: DataFrame) -> DataFrame:
    """Compute exact percentiles and the maximum of delivery latency per ingestion hour."""
    latencies = _with_latency(events).withColumn(
        "window_start", period_start("ingest_ts", HOUR)
    )
    percentiles = LATENCY_PERCENTILES | {"max_ms": 100}
    latency_stats = exact_percentiles(
        latencies, ["window_start"], "latency", percentiles
    )
    return latency_stats.withColumnRenamed("size", "events")


def estimate_latency_by_type(events: DataFrame) -> DataFrame:
    """Estimate all-time latency percentiles per event type using a bounded-size sketch."""
    quantiles = [percentile / 100 for percentile in LATENCY_PERCENTILES.values()]
    latency_stats = (
        _with_latency(events)
        .groupBy("type")
        .agg(
            count("*").alias("events"),
            percentile_approx("latency", quantiles, _PERCENTILE_ACCURACY).alias(
                "found"
            ),
        )
    )
    percentile_cols = [
        col("found")[index].alias(name)
        for index, name in enumerate(LATENCY_PERCENTILES)
    ]
    return latency_stats.select("type", "events", *percentile_cols)


def compute_watermark_losses(
    events: DataFrame,
    delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES,
    trigger_seconds: int = 10,
) -> DataFrame:
    """Count late events (`behind`) and those hourly windows would drop (`lost`) per day and watermark delay."""
    batch_start = period_start("ingest_ts", trigger_seconds).alias("batch")
    batched_events = events.filter(all_not_null("event_ts")).select(
        batch_start, "event_ts"
    )
    batches = batched_events.groupBy("batch").agg(
        F.max(unix_micros("event_ts")).alias("newest")
    )
    max_event_times = with_running_aggregates(
        batches,
        [],
        utc_date("batch"),
        ["batch"],
        {"seen": highest("newest")},
        include_current=False,
    )

    lateness = col("seen") - unix_micros("event_ts")
    time_past_window_end = (
        col("seen")
        - unix_micros(period_start("event_ts", HOUR))
        - HOUR * MICROS_PER_SECOND
    )
    aggs = [count("*").alias("events")]
    for minutes in delay_minutes:
        delay_micros = minutes * MINUTE * MICROS_PER_SECOND
        aggs.append(count_if(lateness > delay_micros).alias(f"behind_{minutes}"))
        aggs.append(
            count_if(time_past_window_end >= delay_micros).alias(f"lost_{minutes}")
        )
    daily_counts = (
        lookup(batched_events, max_event_times, "batch")
        .groupBy(utc_date("batch").alias("date"))
        .agg(*aggs)
    )
    cases = {
        minutes: {"events": col("events")}
        | {name: col(f"{name}_{minutes}") for name in ("behind", "lost")}
        for minutes in delay_minutes
    }
    return daily_counts.select("date", unpivot_cases("delay_minutes", cases))


def find_redeliveries(events: DataFrame) -> DataFrame:
    """Return duplicate event IDs with their counts, ingestion time span and whether their content conflicts.

    Duplicates are compared by a 64-bit content hash to avoid shuffling the commits.
    """
    content = struct(
        "type", "actor_login", "repo_name", unix_micros("event_ts"), "commits"
    )
    hashed_events = events.filter("id != ''").withColumn(
        "digest", xxhash64(to_json(content))
    )
    return (
        hashed_events.groupBy("id")
        .agg(
            count("*").alias("copies"),
            count_distinct("ingest_ts").alias("arrivals"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            seconds_between(F.min("ingest_ts"), F.max("ingest_ts")).alias(
                "spread_seconds"
            ),
            (F.min("digest") != F.max("digest")).alias("conflicting"),
        )
        .filter("copies > 1")
    )


def count_daily_quality_issues(events: DataFrame) -> DataFrame:
    """Count events with data quality issues that distort metrics, per ingestion date and check."""
    checks = {
        "missing_id": ~is_non_empty("id"),
        "missing_type": isnull("type"),
        "missing_actor": isnull("actor_login"),
        "missing_repo": isnull("repo_name"),
        "missing_time": isnull("event_ts"),
        "future_time": col("event_ts") > col("ingest_ts"),
        "push_without_commits": (col("type") == PUSH)
        & (length_or_zero("messages") == 0),
        "missing_message": exists("messages", lambda message: message.isNull()),
    }
    daily_counts = (
        events.withColumn("messages", col("commits.message"))
        .groupBy(utc_date("ingest_ts").alias("date"))
        .agg(
            count("*").alias("rows"),
            *[count_if(condition).alias(name) for name, condition in checks.items()],
        )
    )
    cases = {name: {"row_count": col("rows"), "failed": col(name)} for name in checks}
    results = daily_counts.select("date", unpivot_cases("check_name", cases))
    return results.withColumn("failed_share", col("failed") / col("row_count"))


def _with_latency(events: DataFrame) -> DataFrame:
    latency = millis_between("event_ts", "ingest_ts")
    return events.filter(all_not_null("event_ts")).withColumn("latency", latency)

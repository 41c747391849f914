"""Poller health metrics and delivery reconciliation for polled events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    struct,
    transform,
    unix_seconds,
    when,
)

from feedmill.analytics.quality import compute_hourly_latency
from feedmill.functions import json_text
from feedmill.functions.columns import with_pushdown_barrier, or_zero
from feedmill.functions.times import HOUR, period_start
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.operators.events import filter_valid, parse_events
from feedmill.operators.partitioning import ensure_parallelism
from feedmill.operators.polls import (
    HTTP_OK,
    POLL_COLUMNS,
    POLL_ORDER,
    element_number,
    parse_successful_polls,
    is_successful_poll,
    explode_page_elements,
    with_id_and_type,
    with_poll_cursors,
)
from feedmill.operators.ranking import first_per_group
from feedmill.operators.records import deduplicate_records
from feedmill.scratch import materialize

HTTP_NOT_MODIFIED = 304


def summarize_poll_health(polls: DataFrame) -> DataFrame:
    """Summarize successful polls, failed polls and rate-limit wait time per poller and hour."""

    def parse_int_header(name: str) -> Column:
        return when(col(name).rlike(r"^[0-9]{1,12}\z"), col(name).try_cast("bigint"))

    status = col("http_status")
    remaining = parse_int_header("rate_remaining")
    wait_seconds = greatest(
        parse_int_header("rate_reset") - unix_seconds("polled_at") + 1, lit(0)
    )
    return (
        ensure_parallelism(polls)
        .withColumn("good", is_successful_poll())
        .groupBy("poller_id", period_start("polled_at", HOUR).alias("window_start"))
        .agg(
            count("*").alias("polls"),
            count_if("good").alias("good_polls"),
            count_if(~col("good") & ~status.eqNullSafe(HTTP_NOT_MODIFIED)).alias(
                "failed_polls"
            ),
            F.min(remaining).alias("min_remaining"),
            F.sum(
                when((status == HTTP_OK) & (remaining <= 1), wait_seconds).otherwise(0)
            ).alias("wait_seconds"),
        )
    )


def compute_poll_coverage(polls: DataFrame) -> DataFrame:
    """Count each successful poll's new IDs and those skipped by the high-water mark, and flag possible gaps."""
    numeric_ids = transform("elements", element_number).alias("numbers")
    pages = materialize(
        parse_successful_polls(polls).select(*POLL_COLUMNS, numeric_ids)
    )
    pages_with_cursors = materialize(
        with_poll_cursors(pages.withColumn("head", get("numbers", 0)))
    )
    distinct_ids = array_distinct(array_compact("numbers"))

    occurrence = struct(*POLL_ORDER, (col("number") <= col("mark")).alias("skipped"))
    new_id_counts = (
        pages_with_cursors.withColumn("number", explode(distinct_ids))
        .groupBy("poller_id", "number")
        .agg(F.min(occurrence).alias("first"))
        .groupBy("first.poll_id")
        .agg(
            count("*").alias("new_ids"), count_if("first.skipped").alias("skipped_ids")
        )
    )
    return pages_with_cursors.join(new_id_counts, "poll_id", "left").select(
        "poll_id",
        "poller_id",
        array_size(distinct_ids).cast("bigint").alias("ids"),
        or_zero("new_ids").alias("new_ids"),
        or_zero("skipped_ids").alias("skipped_ids"),
        coalesce(array_min("numbers") > col("mark"), lit(False)).alias("possible_gap"),
    )


def compute_feed_freshness(polls: DataFrame) -> DataFrame:
    """Compute exact hourly percentiles of the age of valid events when first polled."""
    events = filter_valid(
        parse_events(
            explode_page_elements(parse_successful_polls(polls)), col("element")
        )
    )
    first_seen = first_per_group(
        events.select("id", "polled_at", "event_ts"), ["id"], ["polled_at", "event_ts"]
    )
    return compute_hourly_latency(
        first_seen.withColumnRenamed("polled_at", "ingest_ts")
    )


def reconcile_deliveries(
    polls: DataFrame, records: DataFrame, topics: Topics = DEFAULT_TOPICS
) -> DataFrame:
    """Return the delivery status of each polled ID: delivered, dead_lettered, pending or missing."""
    text = json_text.decode_utf8("msg_value")
    is_dead_letter = topics.is_dead_letter()
    original = json_text.extract_field(text, "original", "struct<id: string>")
    event_id = when(is_dead_letter, original["id"]).otherwise(
        json_text.extract_field(text, "id", "string")
    )
    published = ensure_parallelism(
        records.filter(is_dead_letter | topics.is_event_topic())
    ).withColumn("id", with_pushdown_barrier(event_id))
    published = deduplicate_records(published, "id").select(
        "id", is_dead_letter.alias("dead")
    )
    polled = with_id_and_type(
        explode_page_elements(parse_successful_polls(polls))
    ).select("id", "polled_at")

    delivery_counts = (
        polled.unionByName(published, allowMissingColumns=True)
        .filter("id != ''")
        .groupBy("id")
        .agg(
            F.min("polled_at").alias("first_polled_at"),
            count_if(~col("dead")).alias("deliveries"),
            count_if("dead").alias("dead_letters"),
        )
    )
    status = (
        when(col("deliveries") > 0, "delivered")
        .when(col("dead_letters") > 0, "dead_lettered")
        .when(
            col("first_polled_at") <= records.agg(F.max("ingest_ts")).scalar(),
            "missing",
        )
        .otherwise("pending")
    )
    return delivery_counts.filter(isnotnull("first_polled_at")).withColumn(
        "status", status
    )

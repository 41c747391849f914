"""Distributed tracing transforms: header extraction, processing spans and trace context propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
)

from feedmill.functions import headers
from feedmill.functions.columns import with_pushdown_barrier
from feedmill.functions.times import millis_between, utc_date
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.operators.records import deduplicate_records
from feedmill.schemas import RECORD_KEY

SPAN_NAME = "process.event"


def with_trace_context(records: DataFrame) -> DataFrame:
    """Add a `context` column with the trace context extracted from the record headers."""
    return records.withColumn(
        "context", with_pushdown_barrier(headers.extract_trace_context("headers"))
    )


def explode_headers(records: DataFrame) -> DataFrame:
    """Explode headers into one row per record and key, with string `header_key` and `header_value` columns."""
    header_entries = explode(headers.to_carrier("headers")).alias(
        "header_key", "header_value"
    )
    return deduplicate_records(records, "headers").select(*RECORD_KEY, header_entries)


def spans(events: DataFrame) -> DataFrame:
    """Build one processing span per consumed event, with the producer's span as its parent."""
    return with_trace_context(events).select(
        *RECORD_KEY,
        lit(SPAN_NAME).alias("span_name"),
        col("id").alias("event_id"),
        col("type").alias("event_type"),
        col("repo_name").alias("repo"),
        "context.trace_id",
        col("context.span_id").alias("parent_span_id"),
        headers.is_sampled(col("context.flags")).alias("sampled"),
        "ingest_ts",
        utc_date("event_ts").alias("date"),
    )


def propagate_trace_context(records: DataFrame) -> DataFrame:
    """Rebuild `headers` with a new `traceparent` that continues the record's trace or starts a new one."""
    context = col("context")
    topic_partition = concat_ws("/", "topic", "partition_no")
    outgoing_traceparent = headers.traceparent(
        coalesce(context["trace_id"], headers.new_trace_id(*RECORD_KEY)),
        headers.new_span_id(topic_partition, col("msg_offset"), context["span_id"]),
        coalesce(context["flags"], lit(headers.SAMPLED_FLAG)),
    )
    return (
        with_trace_context(records)
        .withColumns(
            {
                "inherited_trace_id": context["trace_id"],
                "traceparent": outgoing_traceparent,
            }
        )
        .withColumn("headers", headers.with_traceparent("headers", col("traceparent")))
        .drop("context")
    )


def summarize_traces(records: DataFrame, topics: Topics = DEFAULT_TOPICS) -> DataFrame:
    """Summarize the size, duration and dead-letter count of each producer trace across all topics."""
    traced_records = with_trace_context(records).filter(isnotnull("context"))
    deduplicated_records = deduplicate_records(
        traced_records, "ingest_ts", "context.trace_id", "context.span_id"
    )
    return deduplicated_records.groupBy("trace_id").agg(
        count("*").alias("records"),
        count_distinct("span_id").alias("parent_spans"),
        count_distinct("topic").alias("topics"),
        count_if(topics.is_dead_letter()).alias("dead_letters"),
        F.min("ingest_ts").alias("first_ts"),
        millis_between(F.min("ingest_ts"), F.max("ingest_ts")).alias("duration_ms"),
    )

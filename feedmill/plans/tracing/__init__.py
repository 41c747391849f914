"""Queries over record headers and their trace context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, sort_array

from feedmill.jobs.publishing import forward
from feedmill.operators import tracing
from feedmill.plans.workspace import Workspace
from feedmill.schemas import RECORD_KEY
from feedmill.sources.streams import stream_table
from feedmill.sources.tables import read_table
from feedmill.streaming.ingest import SpanLog


def header_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's binary headers into string key-value pairs.

    For duplicate keys, the last value is kept. Values that are not valid UTF-8 become null.
    """
    return tracing.explode_headers(read_table(spark, data_dir, "topic_records"))


def forward_trace_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward the event records, propagating their trace context or starting a new trace.

    Each record gets its own `traceparent` and keeps its other headers. `inherited_trace_id` is
    null for records that start a new trace.
    """
    sink = Workspace(spark, "forward_trace_headers").topics()
    forward(read_table(spark, data_dir, "topic_records"), sink)
    header_keys = array_join(sort_array("headers.key"), ",").alias("header_keys")
    return sink.read().select(
        *RECORD_KEY, header_keys, "inherited_trace_id", "traceparent"
    )


def stream_trace_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log one processing span per consumed event, linked to its producer's trace.

    `trace_id`, `parent_span_id` and `sampled` are null unless the record has a well-formed traceparent
    header.
    """
    workspace = Workspace(spark, "stream_trace_spans")
    return workspace.maintain(
        SpanLog(spark, workspace.output), stream_table(spark, data_dir, "topic_records")
    )


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, duration and dead-letter records of each producer trace.

    Covers all topics; records without a well-formed traceparent header are not assigned to a trace.
    """
    return tracing.summarize_traces(read_table(spark, data_dir, "topic_records"))

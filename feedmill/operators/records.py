"""Broker records: deduplication, routing by event type, and dead-letter handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    substr,
    to_json,
    unix_seconds,
    when,
    xxhash64,
)

from feedmill.functions import json_text
from feedmill.functions.columns import with_pushdown_barrier, or_zero
from feedmill.functions.times import utc_date
from feedmill.functions.topics import Topics, record_key
from feedmill.operators.events import rejected
from feedmill.schemas import RECORD_KEY


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the record key and the given columns, dropping duplicate records.

    Duplicates of a record are identical, so projecting first keeps message values out of the shuffle.
    """
    return records.select(*RECORD_KEY, *columns).distinct()


def record_bytes(with_headers: bool = True) -> Column:
    """Return the byte size of a record's key and value, including header keys and values by default."""

    def sum_bytes(*parts: Column | str) -> Column:
        return sum(or_zero(octet_length(part)).cast("bigint") for part in parts)

    if not with_headers:
        return sum_bytes("msg_key", "msg_value")
    header_bytes = aggregate(
        "headers", lit(0).cast("bigint"), lambda acc, x: acc + sum_bytes(x.key, x.value)
    )
    return sum_bytes("msg_key", "msg_value") + or_zero(header_bytes)


def deterministic_batch_name(records: DataFrame) -> str:
    """Derive a deterministic batch name from the records, so that rerunning the write is idempotent."""
    count, digest = records.agg(
        F.count("*"), F.sum(xxhash64(*RECORD_KEY, "ingest_ts").cast("decimal(38)"))
    ).first()
    return f"records-{count}-{digest}"


def rejection_time() -> Column:
    """Return the start time of the current query or micro-batch in epoch seconds."""
    return unix_seconds(current_timestamp())


def dead_letter_json(original_json: Column, *fields: Column | str) -> Column:
    """Build a dead-letter JSON object from the already serialized `original`, followed by the given fields."""
    fields_json = substr(to_json(struct(*fields)), lit(2))
    return concat(lit('{"original":'), original_json, lit(","), fields_json)


def dead_letter_from_bytes(original: Column | str, *fields: Column | str) -> Column:
    """Build a dead-letter payload with the bytes as a JSON string in `original`, or in `original_hex` if not UTF-8."""
    text = json_text.decode_utf8(original)
    original_hex = when(text.isNull(), F.hex(original)).alias("original_hex")
    return dead_letter_json(json_text.to_json_string(text), *fields, original_hex).cast(
        "binary"
    )


def route_to_topics(
    df: DataFrame,
    topics: Topics,
    value: Column,
    passthrough_cols: Sequence[Column | str] = (),
    original_json: Column | None = None,
) -> DataFrame:
    """Convert rows to keyed records with payload `value`, routed to the topic for their `type`.

    If `original_json` is given, rows with a `reason` go to the dead-letter topic instead, in the same pass.
    """
    topic = topics.name_for("type")
    value = value.cast("binary")
    if original_json is not None:
        is_valid = isnull("reason")
        dead_letter = dead_letter_json(
            original_json, "reason", rejection_time().alias("ts")
        )
        topic = when(is_valid, topic).otherwise(topics.dead_letter)
        value = when(is_valid, value).otherwise(dead_letter.cast("binary"))
    key = record_key("type").cast("binary")
    return df.select(
        *passthrough_cols,
        topic.alias("topic"),
        key.alias("msg_key"),
        value.alias("msg_value"),
    )


def value_if_rejected() -> Column:
    """Return `msg_value` only where `select_rejected_records` needs it, to keep cached records small."""
    return when(isnotnull("reason"), col("msg_value")).alias("msg_value")


def select_rejected_records(
    validated: DataFrame, key_cols: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Return the rejected records with their `original` bytes, `reason` and rejection time `ts`."""
    return rejected(validated).select(
        *key_cols,
        "ingest_ts",
        utc_date("ingest_ts").alias("date"),
        col("msg_value").alias("original"),
        "reason",
        rejection_time().alias("ts"),
    )


def to_dead_letters(rejected_records: DataFrame, topics: Topics) -> DataFrame:
    """Convert the output of `select_rejected_records` to records for the dead-letter topic."""
    dead_letter = dead_letter_from_bytes(
        "original", "reason", "ts", struct(*RECORD_KEY).alias("source")
    )
    return rejected_records.select(
        lit(topics.dead_letter).alias("topic"),
        col("reason").cast("binary").alias("msg_key"),
        dead_letter.alias("msg_value"),
    )


def parse_dead_letters(records: DataFrame, topics: Topics) -> DataFrame:
    """Select and parse the records of the dead-letter topic.

    Adds `readable` (whether the value parses as a JSON object), `letter_reason`, and the JSON text
    of `original` if that is an object.
    """
    text = json_text.decode_utf8("msg_value")
    dlq_df = records.filter(topics.is_dead_letter())
    dlq_df = dlq_df.withColumn(
        "_letter", with_pushdown_barrier(json_text.parse_object(text, "reason string"))
    )
    parsed_cols = {
        "readable": json_text.fits(col("_letter")),
        "letter_reason": col("_letter.reason"),
        "original": json_text.extract_nested_object(text, "original"),
    }
    return dlq_df.withColumns(parsed_cols).drop("_letter")

"""Parsing, flattening and serialization of event JSON, and extraction of commits from events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    posexplode,
    struct,
    to_json,
    when,
)

from feedmill.functions import json_text
from feedmill.functions.columns import (
    with_pushdown_barrier,
    is_non_empty,
    length_or_zero,
)
from feedmill.functions.times import format_iso_timestamp, parse_iso_timestamp, utc_date
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.operators.partitioning import ensure_parallelism
from feedmill.schemas import EVENT_JSON_SCHEMA, EVENT_JSON_NESTED_FIELDS

BAD_JSON = "bad_json"
MISSING_ID = "missing_id"
BAD_TIME = "bad_time"

_FLAT_FIELDS = {
    "id": "id",
    "type": "type",
    "actor_login": "actor.display_login",
    "repo_name": "repo.name",
    "commits": "payload.commits",
    "created_at": "created_at",
}


def parse_events(df: DataFrame, text: Column, **extra_fields: str) -> DataFrame:
    """Parse the event JSON in `text` into flat columns, and add a rejection `reason` if it is invalid.

    Malformed input never fails the job: the reason is `bad_json`, `missing_id` or `bad_time`, whichever
    applies first, and null for a valid event. `extra_fields` maps additional columns to paths in `EVENT_JSON_SCHEMA`.
    """
    return flatten_events(df, parse_event_struct(text), **extra_fields)


def parse_event_struct(text: Column) -> Column:
    """Parse event JSON into an `EVENT_JSON_SCHEMA` struct, or null if it does not match the schema."""
    return json_text.null_if_corrupt(
        json_text.parse_object_keep_last(
            text, EVENT_JSON_SCHEMA, EVENT_JSON_NESTED_FIELDS
        )
    )


def flatten_events(df: DataFrame, event: Column, **extra_fields: str) -> DataFrame:
    """Flatten and validate an `EVENT_JSON_SCHEMA` struct, as described in `parse_events`."""
    parsed = df.withColumn("_event", with_pushdown_barrier(event))
    flattened = parsed.withColumns(
        {
            name: col(f"_event.{path}")
            for name, path in (_FLAT_FIELDS | extra_fields).items()
        }
    )
    reason = when(isnull("_event"), BAD_JSON).when(~is_non_empty("id"), MISSING_ID)
    timestamped = flattened.withColumn(
        "event_ts", parse_iso_timestamp(col("created_at"))
    )
    validated = timestamped.withColumns(
        {
            "date": utc_date("event_ts"),
            "reason": reason.when(isnull("event_ts"), BAD_TIME),
        }
    )
    return validated.drop("_event")


def parse_records(
    records: DataFrame, topics: Topics = DEFAULT_TOPICS, **extra_fields: str
) -> DataFrame:
    """Apply `parse_events` to the message values of the broker's event topics."""
    event_records = ensure_parallelism(records.filter(topics.is_event_topic()))
    return parse_events(
        event_records, json_text.decode_utf8("msg_value"), **extra_fields
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows with no rejection `reason`, and drop that column."""
    return validated.filter(col("reason").isNull()).drop("reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows with a rejection `reason`."""
    return validated.filter(col("reason").isNotNull())


def serialize_event_json() -> Column:
    """Serialize a stored event row as nested JSON that `parse_events` can read back."""
    return to_json(
        struct(
            "id",
            "type",
            format_iso_timestamp("event_ts").alias("created_at"),
            struct(col("actor_login").alias("display_login")).alias("actor"),
            struct(col("repo_name").alias("name")).alias("repo"),
            struct("commits").alias("payload"),
        )
    )


def commit_count() -> Column:
    """Count an event's commit entries using one small field, so that nested column pruning skips the messages."""
    return length_or_zero("commits.author")


def explode_commit_messages(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per commit entry with its `message`, including null messages."""
    return events.select(*columns, explode("commits.message").alias("message"))


def explode_commit_shas(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per commit entry with a non-null `sha`."""
    return events.select(*columns, explode("commits.sha").alias("sha")).filter(
        "sha IS NOT NULL"
    )


def explode_commits(events: DataFrame) -> DataFrame:
    """Return one row per commit entry with its event's id, repository and timestamp."""
    entries = events.select(
        "id",
        "repo_name",
        "event_ts",
        utc_date("event_ts").alias("date"),
        posexplode("commits").alias("commit_pos", "entry"),
    )
    author_name = col("entry.author.name").alias("author_name")
    return entries.select("*", "entry.sha", "entry.message", author_name).drop("entry")

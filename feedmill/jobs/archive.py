"""Maintenance jobs for the event and metric tables. Every job is safe to rerun after an interruption."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from feedmill.functions.columns import all_not_null
from feedmill.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    period_index,
    period_start,
    utc_date,
)
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.operators.dimensions import extract_repo_owner
from feedmill.operators.events import filter_valid, commit_count, parse_records
from feedmill.operators.joins import filter_by_key_presence
from feedmill.operators.ranking import first_per_group
from feedmill.operators.records import select_rejected_records, value_if_rejected
from feedmill.schemas import EVENT_COLUMNS, RECORD_KEY
from feedmill.scratch import cached
from feedmill.sinks.files import Folder
from feedmill.sinks.rewrites import ScanBounds, replace_rows
from feedmill.sinks.table import FILE_COLUMN, Table
from feedmill.sinks.topics import FOLDER_COLUMN
from feedmill.sinks.upserts import append_new_records, upsert_by_id
from feedmill.sources.tables import with_partition_offsets
from feedmill.streaming.ingest import EventLog
from feedmill.streaming.watermarked import WATERMARK_DELAY_SECONDS

ARRIVAL_HOUR = "arrival_hour"

# The columns after the first three are only tie-breakers that make deduplication deterministic.
_DEDUP_ORDER_COLUMNS = (
    "ingest_ts",
    "event_ts",
    "repo_name",
    "type",
    "actor_login",
    "commits",
)
_HOURLY_KEY = ("window_start", "date", "repo_name")
_ROLLUP_LEVELS = ("total", "day", "owner", "repo")


class RewriteValidationError(RuntimeError):
    """A rewrite's output did not match its input, so the table was left unchanged."""


class LatestEventsView(EventLog):
    """Upserts a stream of records into `<output>/events`, keeping the last ingested event per id.

    Ties on ingestion time are broken by the later event time, then the greater repository name.
    """

    def store(self, events: DataFrame, batch: str) -> None:
        """Upsert the valid events of a micro-batch."""
        upsert_latest(self.events, events, batch, by=_DEDUP_ORDER_COLUMNS[:3])


def upsert_latest(
    archive: Table,
    events: DataFrame,
    batch: str | None = None,
    by: tuple[str, ...] = _DEDUP_ORDER_COLUMNS[:1],
) -> None:
    """Upsert the last ingested event per id; it replaces a stored row only if its `by` columns compare greater."""
    valid_events = events.filter("id != '' AND event_ts IS NOT NULL").select(
        *EVENT_COLUMNS
    )
    latest_events = first_per_group(
        valid_events, ["id"], [desc(name) for name in _DEDUP_ORDER_COLUMNS]
    )
    upsert_by_id(
        archive, with_event_date(latest_events), struct(*by), batch, wins=operator.gt
    )


def merge_records(
    archive: Table, records: DataFrame, rejects: Table, topics: Topics = DEFAULT_TOPICS
) -> None:
    """Upsert the valid events of a broker log into the archive, and append invalid records to `rejects`."""
    parsed = parse_records(records, topics).select(
        *EVENT_COLUMNS, *RECORD_KEY, "reason", value_if_rejected()
    )
    with cached(parsed):
        append_new_records(rejects, select_rejected_records(parsed), RECORD_KEY)
        upsert_latest(archive, filter_valid(parsed))


def classify_merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each event in the merged archive as inserted, updated or kept."""
    stored_timestamps = before.select("id", col("ingest_ts").alias("stored_ts"))
    outcome = (
        when(isnull("stored_ts"), "inserted")
        .when(col("ingest_ts") > col("stored_ts"), "updated")
        .otherwise("kept")
    )
    joined = after.join(stored_timestamps, "id", "left")
    return joined.select(
        "id", "repo_name", "event_ts", "ingest_ts", outcome.alias("outcome")
    )


def count_hourly_events(
    events: DataFrame, late: bool, delay: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Count events per hour and repository ingested within `delay` seconds of the hour's end, or later if `late`."""
    window_start = period_start("event_ts", HOUR)
    elapsed_micros = unix_micros("ingest_ts") - unix_micros(window_start)
    filtered_events = events.filter(
        all_not_null("id", "event_ts")
        & ((elapsed_micros > (HOUR + delay) * MICROS_PER_SECOND) == late)
    )
    return filtered_events.groupBy(
        window_start.alias("window_start"),
        utc_date("event_ts").alias("date"),
        "repo_name",
    ).agg(count("*").alias("events_count"), count_if(lit(late)).alias("late_count"))


def backfill(
    counts_table: Table, events: DataFrame, delay: int = WATERMARK_DELAY_SECONDS
) -> None:
    """Add late events to the stored output of `count_hourly_events`, rewriting only the affected files.

    `events` must contain all late events for the hours it covers. Each group's late count is set to
    the maximum of the stored and new counts rather than incremented, which makes the job idempotent.
    """
    with cached(count_hourly_events(events, late=True, delay=delay)) as late_counts:
        existing_counts = filter_by_key_presence(
            ScanBounds.of(late_counts, counts_table, "window_start").locate(
                counts_table
            ),
            late_counts,
            _HOURLY_KEY,
        )
        on_time_count = F.sum(col("events_count") - col("late_count"))
        updated_counts = (
            existing_counts.drop(FILE_COLUMN)
            .unionByName(late_counts)
            .groupBy(*_HOURLY_KEY)
            .agg(
                (on_time_count + F.max("late_count")).alias("events_count"),
                F.max("late_count").alias("late_count"),
            )
        )
        replace_rows(
            counts_table,
            existing_counts,
            updated_counts,
            _HOURLY_KEY,
            order=["window_start", "repo_name"],
        )


def with_arrival_hour(events: DataFrame) -> DataFrame:
    """Add the arrival hour, the partition column of landing tables."""
    return events.withColumn(ARRIVAL_HOUR, period_index("ingest_ts", HOUR))


def with_event_date(events: DataFrame) -> DataFrame:
    """Replace the arrival hour with `date`, the partition column of the event table."""
    return events.drop(ARRIVAL_HOUR).withColumn("date", utc_date("event_ts"))


def compact(table: Table) -> None:
    """Compact a table into a few large files per partition without affecting streaming readers.

    Records in a topic directory keep the partitions and offsets derived from their original files.
    """
    files = table.files()
    df = table.scan(files)
    if files and table.partition_by == FOLDER_COLUMN:
        reader = table.spark.read.options(basePath=table.path, mergeSchema=True)
        df = with_partition_offsets(
            reader.parquet(*[f"{table.path}/{name}" for name in files])
        )
    write_and_verify(table, df, list(files))


def write_and_verify(
    table: Table, df: DataFrame, files_to_replace: list[str] | None = None
) -> None:
    """Stage `df` as a few large files, and commit only if their checksum matches the input."""

    def verify_checksum(staging_dir: Folder) -> None:
        if _compute_checksum(
            table.spark.read.schema(df.schema).parquet(staging_dir.path)
        ) != _compute_checksum(df):
            raise RewriteValidationError(f"compacting {table.path} changed its rows")

    table.write(
        df, outgoing=files_to_replace or (), rebalance=True, inspect=verify_checksum
    )


def summarize_date_partitions(events: DataFrame) -> DataFrame:
    """Return row, distinct id, commit and file counts and the ingestion time range per date partition."""
    with_commit_counts = events.select(
        "date", "id", "ingest_ts", commit_count().alias("entries")
    )
    return (
        with_commit_counts.withColumn("file", xxhash64(input_file_name()))
        .groupBy("date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            F.sum("entries").alias("commit_entries"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
            count_distinct("file").alias("files"),
        )
    )


def roll_up_hourly_counts(hourly_counts: DataFrame) -> DataFrame:
    """Roll up hourly counts to daily totals per repository, per owner and overall, plus a grand total."""
    keys = ["date", "owner", "repo_name"]
    valid_counts = hourly_counts.filter("repo_name IS NOT NULL AND events_count > 0")
    grouping_sets = [
        ["window_start", *keys[:depth]] for depth in range(len(_ROLLUP_LEVELS))
    ]
    depth = sum(isnotnull(key).cast("int") for key in keys)
    return (
        valid_counts.withColumn("owner", extract_repo_owner("repo_name"))
        .groupingSets(grouping_sets, "window_start", *keys)
        .agg(F.sum("events_count").alias("in_hour"))
        .groupBy(*keys)
        .agg(
            F.sum("in_hour").alias("events_count"),
            count("*").alias("active_hours"),
            F.max("in_hour").alias("peak_hour_events"),
        )
        .select(get(lit(list(_ROLLUP_LEVELS)), depth).alias("level"), "*")
    )


def _compute_checksum(df: DataFrame) -> tuple:
    """Return the row count and sum of row hashes: order-independent, but sensitive to duplicates."""
    json_options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    row_hash = xxhash64(to_json(struct(*sorted(df.columns)), json_options))
    return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first())

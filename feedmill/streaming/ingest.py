"""Streaming ingestion of broker records into event tables, with a dead-letter table for invalid records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from feedmill.functions import json_text
from feedmill.functions.times import utc_date
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.operators.avro_values import (
    UNKNOWN_SCHEMA,
    decode_frames,
    parse_mixed_records,
)
from feedmill.operators.events import filter_valid, parse_events, parse_records
from feedmill.operators.partitioning import ensure_parallelism
from feedmill.operators.polls import ELEMENT_KEY
from feedmill.operators.ranking import first_per_group
from feedmill.operators.records import select_rejected_records, value_if_rejected
from feedmill.operators.tracing import spans
from feedmill.schemas import EVENT_COLUMNS, RECORD_KEY
from feedmill.scratch import cached
from feedmill.sinks.rewrites import replace_rows
from feedmill.sinks.table import Table
from feedmill.sinks.upserts import ChangeCallback, append_new_records, upsert_by_id
from feedmill.sources.registry import SchemaRegistry, RegistrySource
from feedmill.streaming.runner import View, run_concurrently

STORED_EVENT_COLUMNS = (*EVENT_COLUMNS, "created_at", "headers", "date")


class EventLog(View):
    """Stores each valid JSON record from the event topics once, without deduplicating by event id.

    Under `output`, `events` holds flattened events partitioned by date, and `dead_letters` holds
    rejected records with their raw bytes and a reason. `on_changes` receives each batch's event changes.
    """

    identity: Sequence[str] = RECORD_KEY
    columns: Sequence[str] = STORED_EVENT_COLUMNS
    reject_notes: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        topics: Topics = DEFAULT_TOPICS,
        on_changes: ChangeCallback | None = None,
    ) -> None:
        self.events = Table(spark, f"{output}/events")
        self.dead_letters = Table(spark, f"{output}/dead_letters")
        self.topics = topics
        self._on_changes = on_changes

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter to the event topics, so dead letters are never re-ingested."""
        return stream.filter(self.topics.is_event_topic()).drop("msg_key")

    def process(self, batch_df: DataFrame, batch: str) -> None:
        """Decode a micro-batch once and write both its events and its dead letters."""
        with cached(
            self.check(batch_df).select(
                *self.columns, *self.identity, "reason", value_if_rejected()
            )
        ) as parsed:
            write_rejects = partial(
                append_new_records,
                self.dead_letters,
                self._rejects(parsed),
                self.identity,
                batch,
            )
            write_events = partial(
                self.store, filter_valid(parsed).drop("msg_value"), batch
            )
            run_concurrently(batch_df.sparkSession, [write_rejects, write_events])

    def check(self, records: DataFrame) -> DataFrame:
        """Decode records into `columns`, setting a rejection `reason` on invalid ones."""
        return parse_records(records, self.topics)

    def store(self, events: DataFrame, batch: str) -> None:
        """Write the valid records of a micro-batch."""
        append_new_records(
            self.events, events, self.identity, batch, self._on_changes, logged=True
        )

    def read(self) -> DataFrame:
        """Return the stored events."""
        return self.events.read()

    def _rejects(self, parsed: DataFrame) -> DataFrame:
        return select_rejected_records(parsed, [*self.identity, *self.reject_notes])


class EventIngest(EventLog):
    """Deduplicates events by id with no time limit, keeping the first to reach the broker."""

    def store(self, events: DataFrame, batch: str) -> None:
        """Upsert the earliest record for each id, even when duplicates are read out of order."""
        arrival_order = ["ingest_ts", *self.identity]
        earliest = first_per_group(events, ["id"], arrival_order)
        upsert_by_id(
            self.events, earliest, struct(*arrival_order), batch, self._on_changes
        )


class PublishedFeedIngest(EventIngest):
    """`EventIngest` for a topic directory written from polls, whose records have no offsets."""

    identity = ELEMENT_KEY

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter out dead letters; all other topics in the directory are event topics."""
        return stream.filter(~self.topics.is_dead_letter())

    def check(self, records: DataFrame) -> DataFrame:
        """Parse every record."""
        return parse_events(
            ensure_parallelism(records), json_text.decode_utf8("msg_value")
        )


class AvroLog(EventLog):
    """An `EventLog` that reloads its schema registry before every batch.

    A record with an unknown schema is held in the dead-letter table, then stored as `recovered`
    once the schema has been registered.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        registry: RegistrySource,
        topics: Topics = DEFAULT_TOPICS,
    ) -> None:
        super().__init__(spark, output, topics)
        self._source = registry
        self._registry = SchemaRegistry()

    def process(self, batch_df: DataFrame, batch: str) -> None:
        """Refresh the schema registry, then decode one micro-batch."""
        self.refresh()
        super().process(batch_df.withColumn("recovered", lit(False)), batch)

    def refresh(self) -> None:
        """Reload the registry and, if it has changed, retry dead letters that had an unknown schema."""
        previous_registry, self._registry = self._registry, self._source()
        if (
            self._registry.entries == previous_registry.entries
            or not self.dead_letters.files()
        ):
            return
        pending = self.dead_letters.locate().filter(col("reason") == UNKNOWN_SCHEMA)
        records = pending.withColumns(
            {"msg_value": col("original"), "recovered": lit(True)}
        )
        with cached(
            self.check(records).filter(~col("reason").eqNullSafe(UNKNOWN_SCHEMA))
        ) as resolved:
            if not resolved.isEmpty():
                self.store(
                    filter_valid(resolved).select(*self.columns, *self.identity), None
                )
                stale = pending.join(resolved, list(self.identity), "left_semi")
                replace_rows(
                    self.dead_letters, stale, self._rejects(resolved), self.identity
                )


class MixedFormatLog(AvroLog):
    """`AvroLog` for topics that mix JSON, plain Avro and framed Avro."""

    columns = (*STORED_EVENT_COLUMNS, "encoding", "recovered")
    reject_notes = ("encoding", "headers")

    def check(self, records: DataFrame) -> DataFrame:
        """Decode each value according to its format."""
        return parse_mixed_records(records, self._registry, self.topics)


class FramedAvroLog(AvroLog):
    """Decodes framed Avro from any topic without validating the content, partitioning by ingestion date."""

    _LAYOUT = """
        id string, type string, created_at string, repo struct<name: string>,
        actor struct<display_login: string>, payload struct<size: bigint>"""
    _PATHS = {
        "id": "id",
        "type": "type",
        "created_at": "created_at",
        "repo_name": "repo.name",
        "actor_login": "actor.display_login",
        "payload_size": "payload.size",
    }

    columns = ("schema_id", *_PATHS, "recovered", "ingest_ts", "date")
    reject_notes = ("schema_id",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the record key, ingestion time and message value from all topics."""
        return stream.select(*RECORD_KEY, "ingest_ts", "msg_value")

    def check(self, records: DataFrame) -> DataFrame:
        """Decode each frame with the schema that its schema id refers to."""
        fields = {name: col(f"content.{path}") for name, path in self._PATHS.items()}
        decoded = decode_frames(
            ensure_parallelism(records), self._registry, self._LAYOUT
        )
        return decoded.withColumns({**fields, "date": utc_date("ingest_ts")})

    def read(self) -> DataFrame:
        """Return all records with a `status`: "ok" (with decoded fields and `recovered`) or the failure reason."""
        decoded = self.events.read().withColumn("status", lit("ok"))
        failed = self.dead_letters.read().withColumnRenamed("reason", "status")
        all_records = decoded.unionByName(failed, allowMissingColumns=True)
        return all_records.select(
            *RECORD_KEY, "status", "schema_id", *self._PATHS, "recovered"
        )


class SpanLog(View):
    """Appends one processing span per valid record from the event topics."""

    def __init__(
        self, spark: SparkSession, output: str, topics: Topics = DEFAULT_TOPICS
    ) -> None:
        self._table = Table(spark, output)
        self._topics = topics

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter to the event topics, keeping the record headers."""
        return stream.filter(self._topics.is_event_topic()).drop("msg_key")

    def process(self, batch_df: DataFrame, batch: str) -> None:
        """Append spans for records that do not have one yet."""
        events = filter_valid(parse_records(batch_df, self._topics))
        append_new_records(self._table, spans(events), RECORD_KEY, batch)

    def read(self) -> DataFrame:
        """Return the stored spans."""
        return self._table.read().drop("ingest_ts", "date")


class DistinctEvents(View):
    """Deduplicates a stream of flattened events by id, using the stored ids as its state."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._table = Table(spark, output)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter to events with a non-empty id and add the event date."""
        return stream.filter("id != ''").withColumn("date", utc_date("event_ts"))

    def process(self, batch_df: DataFrame, batch: str) -> None:
        """Insert new ids, and replace a stored event if a duplicate has an earlier arrival time."""
        tiebreakers = ("event_ts", "repo_name", "type", "actor_login")
        order = [
            col("ingest_ts"),
            *[key for name in tiebreakers for key in (isnull(name), col(name))],
        ]
        upsert_by_id(
            self._table,
            first_per_group(batch_df, ["id"], [*order, "commits"]),
            struct(*order),
            batch,
        )

    def read(self) -> DataFrame:
        """Return the deduplicated events."""
        return self._table.read()

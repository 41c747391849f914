"""Batch jobs that publish records to topics. Each accepts any `TopicSink`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    unix_micros,
    when,
)

from feedmill.functions import avro
from feedmill.functions.columns import is_non_empty
from feedmill.functions.times import MICROS_PER_SECOND, format_iso_timestamp
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.operators.avro_values import (
    ENCODE_FAILED,
    encode_elements,
    encode_events,
    encode_rows,
    upgrade_frames,
)
from feedmill.operators.events import (
    BAD_TIME,
    MISSING_ID,
    filter_valid,
    serialize_event_json,
    parse_events,
    parse_records,
)
from feedmill.operators.polls import (
    parse_successful_polls,
    explode_page_elements,
    with_id_and_type,
)
from feedmill.operators.records import (
    to_dead_letters,
    deterministic_batch_name,
    parse_dead_letters,
    route_to_topics,
    select_rejected_records,
)
from feedmill.operators.tracing import propagate_trace_context
from feedmill.schemas import PUSH, RECORD_KEY
from feedmill.scratch import cached
from feedmill.sinks.table import Table
from feedmill.sinks.topics import TopicSink
from feedmill.sinks.upserts import append_new_records
from feedmill.sources.registry import SchemaRegistry
from feedmill.streaming.producer import publish_elements

MISSING_REPO = "missing_repo"
UNREADABLE_LETTER = "unreadable"
VALID = "valid"

_LOG_ORDER = ("partition_no", "msg_offset")


def publish_pushes(
    events: DataFrame,
    schema_json: str,
    sink: TopicSink,
    schema_id: int | None = None,
    topics: Topics = DEFAULT_TOPICS,
) -> None:
    """Publish stored push events as Avro, framed if `schema_id` is given; dead-letter invalid ones."""
    body = col("body")
    value = (
        body
        if schema_id is None
        else avro.add_frame_header(lit(schema_id).cast("bigint"), body)
    )
    reason = (
        when(~is_non_empty("id"), MISSING_ID)
        .when(isnull("repo_name"), MISSING_REPO)
        .when(isnull("event_ts"), BAD_TIME)
        .when(body.isNull(), ENCODE_FAILED)
    )
    pushes = encode_events(events.filter(col("type") == PUSH), schema_json).withColumn(
        "reason", reason
    )
    sink.publish(
        route_to_topics(
            pushes, topics, value, ["id", "ingest_ts"], serialize_event_json()
        ),
        order=["ingest_ts"],
    )


def publish_audit(
    records: DataFrame,
    schema_json: str,
    sink: TopicSink,
    topics: Topics = DEFAULT_TOPICS,
) -> None:
    """Publish an Avro audit record to `<prefix>_audit` for each event-topic record.

    The schema may include any of `verdict` ("valid" or the rejection reason), `original`,
    `received_seconds` and `delay_seconds` (event time to ingestion). A schema mismatch raises an error.
    """
    parsed = parse_records(records.drop("msg_key", "headers").distinct(), topics)
    ingest_micros = unix_micros("ingest_ts")
    delay_seconds = when(
        isnull("reason"), _micros_to_seconds(ingest_micros - unix_micros("event_ts"))
    )
    audit_record = struct(
        coalesce("reason", lit(VALID)).alias("verdict"),
        col("msg_value").alias("original"),
        _micros_to_seconds(ingest_micros).alias("received_seconds"),
        delay_seconds.cast("float").alias("delay_seconds"),
    )
    body = coalesce("body", raise_error("an audit record does not match its schema"))
    messages = encode_rows(parsed, audit_record, schema_json).select(
        lit(f"{topics.prefix}_audit").alias("topic"),
        to_json(struct(*RECORD_KEY)).cast("binary").alias("msg_key"),
        body.alias("msg_value"),
    )
    sink.publish(messages)


def publish_polled_events(
    polls: DataFrame,
    registry: SchemaRegistry,
    sink: TopicSink,
    topics: Topics = DEFAULT_TOPICS,
) -> None:
    """Publish every polled event that has an id: as Avro if its type has a schema, otherwise as JSON."""
    elements = with_id_and_type(
        explode_page_elements(parse_successful_polls(polls))
    ).filter("id != ''")
    encoded = encode_elements(elements, registry)
    validated = encoded.withColumn("reason", when(isnull("value"), ENCODE_FAILED))
    publish_elements(validated, col("value"), sink, topics)


def republish(
    events: DataFrame, sink: TopicSink, topics: Topics = DEFAULT_TOPICS
) -> None:
    """Replay stored events as nested JSON, so that a new consumer can rebuild its state."""
    metadata_columns = [
        "id",
        format_iso_timestamp("event_ts").alias("created_at"),
        "ingest_ts",
    ]
    sink.publish(
        route_to_topics(
            events.filter("id != ''"), topics, serialize_event_json(), metadata_columns
        ),
        order=["ingest_ts"],
    )


def forward(
    records: DataFrame, sink: TopicSink, topics: Topics = DEFAULT_TOPICS
) -> None:
    """Forward each event-topic record with its payload unchanged, as a new span in its trace."""
    sink.publish(
        propagate_trace_context(records.filter(topics.is_event_topic()).distinct()),
        order=_LOG_ORDER,
    )


def upgrade_to_latest_schema(
    records: DataFrame, registry: SchemaRegistry, sink: TopicSink, rejects: Table
) -> None:
    """Republish framed Avro records using their type's latest schema; append failures to `rejects`.

    Rerunning on the same records is idempotent for a directory sink.
    """
    with cached(upgrade_frames(records.distinct(), registry)) as upgrade_results:
        upgraded = (
            filter_valid(upgrade_results)
            .withColumn("msg_value", col("upgraded"))
            .drop("upgraded")
        )
        sink.publish(
            upgraded, f"upgrade-{deterministic_batch_name(upgraded)}", _LOG_ORDER
        )
        failed = select_rejected_records(
            upgrade_results, [*RECORD_KEY, "from_schema_id", "to_schema_id"]
        )
        append_new_records(rejects, failed, RECORD_KEY)


def quarantine(
    records: DataFrame, rejects: Table, sink: TopicSink, topics: Topics = DEFAULT_TOPICS
) -> None:
    """Store invalid event-topic records in `rejects`, and publish each new one to the dead-letter topic."""

    def publish_dead_letters(new_rejects: DataFrame, _: None) -> None:
        sink.publish(
            to_dead_letters(new_rejects, topics),
            f"quarantine-{deterministic_batch_name(new_rejects)}",
        )

    append_new_records(
        rejects,
        select_rejected_records(parse_records(records, topics)),
        RECORD_KEY,
        on_changes=publish_dead_letters,
    )


def replay_dead_letters(
    records: DataFrame, sink: TopicSink, rejects: Table, topics: Topics = DEFAULT_TOPICS
) -> None:
    """Republish dead-lettered events, deduplicated by id, skipping those the log shows as delivered."""
    dead_letters = parse_events(
        parse_dead_letters(records.distinct(), topics), col("original")
    )
    reason = when(col("readable"), col("reason")).otherwise(UNREADABLE_LETTER)
    delivered_ids = filter_valid(parse_records(records, topics)).select("id").distinct()
    with cached(dead_letters.withColumn("reason", reason)) as validated:
        dead_letter = struct(
            "ingest_ts", *_LOG_ORDER, "type", "letter_reason", "original"
        )
        undelivered = (
            filter_valid(validated)
            .groupBy("id")
            .agg(F.min(dead_letter).alias("first"), count("*").alias("letters"))
            .join(delivered_ids, "id", "left_anti")
            .select("id", "letters", "first.*")
        )
        metadata_columns = ["id", "letter_reason", "letters", "ingest_ts"]
        sink.publish(
            route_to_topics(undelivered, topics, col("original"), metadata_columns),
            order=["ingest_ts"],
        )
        append_new_records(rejects, select_rejected_records(validated), RECORD_KEY)


def _micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to seconds as the nearest double; decimal division avoids rounding twice."""
    return (micros.cast("decimal(20)") / MICROS_PER_SECOND).cast("double")

"""Avro encoding and decoding of whole DataFrames, with schemas from the registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from feedmill.functions import avro, json_text
from feedmill.functions.avro_decoding import decode
from feedmill.functions.avro_encoding import encode, encode_json
from feedmill.functions.avro_schema import parse_schema, to_spark_type
from feedmill.functions.columns import any_of, with_pushdown_barrier, map_lookup
from feedmill.functions.times import format_iso_timestamp
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.operators.events import commit_count, flatten_events, parse_event_struct
from feedmill.operators.partitioning import ensure_parallelism
from feedmill.schemas import EVENT_JSON_SCHEMA
from feedmill.sources.registry import SchemaRegistry

EMPTY = "empty"
BAD_FRAME = "bad_frame"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"
UNUSABLE_SCHEMA = "unusable_schema"
ENCODE_FAILED = "encode_failed"
UNRESOLVABLE = "unresolvable"
JSON = "json"
AVRO = "avro"
AVRO_PLAIN = "avro_plain"
AVRO_FRAMED = "avro_framed"


def encode_events(events: DataFrame, schema_json: str) -> DataFrame:
    """Add each stored event's Avro `body`, or null if the event lacks a field that the schema requires."""
    record = struct(
        "id",
        "type",
        format_iso_timestamp("event_ts").alias("created_at"),
        struct(col("repo_name").alias("name")).alias("repo"),
        when(
            isnotnull("actor_login"), struct(col("actor_login").alias("display_login"))
        ).alias("actor"),
        struct(commit_count().alias("size")).alias("payload"),
    )
    return encode_rows(events, record, schema_json)


def encode_rows(df: DataFrame, record: Column, schema_json: str) -> DataFrame:
    """Encode a struct as an Avro `body` column, matching fields by name; null if it does not match the schema."""
    with_record = df.withColumn("_record", record)
    body = encode(
        parse_schema(schema_json), "_record", with_record.schema["_record"].dataType
    )
    return with_record.withColumn("body", body).drop("_record")


def decode_values(records: DataFrame, schema_json: str) -> DataFrame:
    """Decode unframed Avro values of one schema into a typed `content` column; null for any other value."""
    schema = parse_schema(schema_json)
    return records.withColumn(
        "content", decode(lit(0), col("msg_value"), {0: schema}, to_spark_type(schema))
    )


def encode_elements(elements: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Serialize each JSON `element` as Avro if its `type` has a schema, else leave it as JSON.

    Adds `encoding` (avro, json or encode_failed) and the bytes as `value`, null on failure.
    """
    schemas = {
        event_type: entry.schema for event_type, entry in registry.newest().items()
    }
    element = col("element")
    has_schema = coalesce(col("type").isin(list(schemas)), lit(False))
    usable_schemas = {
        event_type: schema for event_type, schema in schemas.items() if schema
    }
    bodies = [
        when(col("type") == event_type, encode_json(schema, "_marked"))
        for event_type, schema in usable_schemas.items()
    ]
    value = with_pushdown_barrier(
        coalesce(when(~has_schema, element.cast("binary")), *bodies)
    )
    encoding = (
        when(isnull("value"), ENCODE_FAILED).when(has_schema, AVRO).otherwise(JSON)
    )
    tagged = elements.withColumn(
        "_marked", json_text.add_type_tags(when(has_schema, element))
    )
    return (
        tagged.withColumn("value", value)
        .withColumn("encoding", encoding)
        .drop("_marked")
    )


def decode_frames(
    records: DataFrame, registry: SchemaRegistry, schema_ddl: str
) -> DataFrame:
    """Add each frame's `schema_id` and its `content` as a `schema_ddl` struct, or an error `reason`."""
    value = col("msg_value")
    return (
        records.withColumn("schema_id", avro.frame_schema_id(value))
        .withColumn(
            "content",
            decode(
                col("schema_id"),
                avro.frame_body(value),
                registry.schemas_by_id(),
                schema_ddl,
            ),
        )
        .withColumn(
            "reason", _frame_error_reason(registry, "schema_id", isnull("content"))
        )
    )


def upgrade_frames(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Re-encode each frame with its event type's latest schema as `upgraded`, or add an error `reason`."""
    latest_entries = registry.newest()
    schemas = registry.schemas_by_id()
    target_ids = {
        entry.schema_id: latest_entries[entry.event_type].schema_id
        for entry in registry.entries
    }
    source_id = col("from_schema_id")
    body = avro.frame_body(col("msg_value"))
    framed = records.withColumn(
        "from_schema_id", avro.frame_schema_id(col("msg_value"))
    )

    # Each schema version has its own Spark type, so only versions present in the data are added to the query plan.
    present_ids = (
        framed.select(source_id)
        .filter(source_id.isin(list(schemas)))
        .distinct()
        .collect()
    )
    version_columns = {
        version: f"_version_{version}" for (version,) in sorted(present_ids)
    }
    contents = {
        name: decode(source_id, body, {n: schemas[n]}, to_spark_type(schemas[n]))
        for n, name in version_columns.items()
    }
    decoded = framed.withColumns(
        {"to_schema_id": map_lookup(source_id, target_ids), **contents}
    )
    target_schemas = {
        name: schemas[target_ids[n]]
        for n, name in version_columns.items()
        if target_ids[n] in schemas
    }
    bodies = [
        encode(schema, name, decoded.schema[name].dataType)
        for name, schema in target_schemas.items()
    ]
    upgraded = avro.add_frame_header(
        col("to_schema_id"), coalesce(*bodies, lit(None).cast("binary"))
    )
    frame_error = _frame_error_reason(
        registry, "from_schema_id", ~any_of([isnotnull(name) for name in contents])
    )
    reason = frame_error.when(isnull("upgraded"), UNRESOLVABLE)
    return (
        decoded.withColumn("upgraded", with_pushdown_barrier(upgraded))
        .withColumn("reason", reason)
        .drop(*contents)
    )


def parse_mixed_records(
    records: DataFrame, registry: SchemaRegistry, topics: Topics = DEFAULT_TOPICS
) -> DataFrame:
    """Parse topics that mix JSON, framed Avro and unframed Avro like `parse_records`, and add `encoding`.

    All three are decoded into the same struct, so they share flattening and validation. An unframed
    body has no schema id, and is decoded with the first schema version of its topic's event type.
    """
    value = col("msg_value")
    text = json_text.decode_utf8("msg_value")
    is_framed, is_plain = (
        col("encoding") == encoding for encoding in (AVRO_FRAMED, AVRO_PLAIN)
    )
    detected_encoding = when(avro.has_magic_byte(value), AVRO_FRAMED).when(
        json_text.is_object(text), JSON
    )
    topic_schema_ids = {
        f"{topics.prefix}.{event_type}": entry.schema_id
        for event_type, entry in registry.oldest().items()
    }
    schema_id = when(is_plain, map_lookup(col("topic"), topic_schema_ids)).otherwise(
        avro.frame_schema_id(value)
    )
    body = when(is_plain, value).when(is_framed, avro.frame_body(value))
    decoded = (
        ensure_parallelism(records.filter(topics.is_event_topic()))
        .withColumn(
            "encoding", with_pushdown_barrier(detected_encoding.otherwise(AVRO_PLAIN))
        )
        .withColumn("schema_id", schema_id)
        .withColumn(
            "content",
            decode(col("schema_id"), body, registry.schemas_by_id(), EVENT_JSON_SCHEMA),
        )
    )
    is_avro = is_framed | is_plain
    decode_error = when(is_plain & isnull("schema_id"), UNKNOWN_SCHEMA).when(
        is_avro, _frame_error_reason(registry, "schema_id", isnull("content"))
    )
    validated = flatten_events(
        decoded, when(is_avro, col("content")).otherwise(parse_event_struct(text))
    )
    return validated.withColumn("reason", coalesce(decode_error, "reason")).drop(
        "schema_id", "content"
    )


def _frame_error_reason(
    registry: SchemaRegistry, schema_id_col: str, has_bad_body: Column
) -> Column:
    return (
        when(isnull("msg_value") | (length("msg_value") == 0), EMPTY)
        .when(isnull(schema_id_col), BAD_FRAME)
        .when(
            ~col(schema_id_col).isin([entry.schema_id for entry in registry.entries]),
            UNKNOWN_SCHEMA,
        )
        .when(~col(schema_id_col).isin(list(registry.schemas_by_id())), UNUSABLE_SCHEMA)
        .when(has_bad_body, BAD_BODY)
    )

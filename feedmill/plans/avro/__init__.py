"""Queries that write and read Avro records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json

from feedmill.analytics.broker import summarize_schema_usage
from feedmill.jobs.publishing import (
    publish_audit,
    publish_pushes,
    upgrade_to_latest_schema,
)
from feedmill.operators.avro_values import UNRESOLVABLE, decode_values
from feedmill.plans.workspace import Workspace, delivered
from feedmill.schemas import PUSH, RECORD_KEY
from feedmill.sources.registry import (
    SchemaRegistry,
    load_bundled_push_schema,
    load_bundled_schema,
    register,
)
from feedmill.sources.streams import stream_table
from feedmill.sources.tables import read_table
from feedmill.streaming.ingest import FramedAvroLog


def avro_publish_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored push events as unframed Avro using the bundled schema.

    Events missing an id, repository or timestamp are dead-lettered. Returns the published records with
    hex-encoded values.
    """
    topics = Workspace(spark, "avro_publish_plain").topics()
    publish_pushes(
        read_table(spark, data_dir, "repo_events"), load_bundled_push_schema(), topics
    )
    return delivered(topics).selectExpr(
        "id", "topic", "string(msg_key) AS msg_key", "hex(msg_value) AS value_hex"
    )


def avro_publish_framed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored push events as framed Avro using the latest registered push schema.

    Like `avro_publish_plain`, but each value is prefixed with the schema id so that consumers can handle
    schema evolution. Publishes nothing if no push schema is registered.
    """
    workspace = Workspace(spark, "avro_publish_framed")
    topics = workspace.topics()
    events = read_table(spark, data_dir, "repo_events")
    registry = SchemaRegistry.from_table(read_table(spark, data_dir, "avro_schemas"))
    latest_schema = registry.newest().get(PUSH)
    schema_json = (
        latest_schema.schema_json if latest_schema else load_bundled_push_schema()
    )
    schema = register(
        workspace.table("new_schemas", partition_by=None), PUSH, schema_json, registry
    )
    publish_pushes(
        events if latest_schema else events.limit(0),
        schema_json,
        topics,
        schema.schema_id,
    )
    return delivered(topics).selectExpr(
        "id",
        "topic",
        "string(msg_key) AS msg_key",
        f"bigint({schema.schema_id}) AS schema_id",
        "hex(msg_value) AS value_hex",
    )


def avro_consume_framed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each framed record with its writer schema, reporting the reason for any failure.

    Returns one row per record. `status` is ok, empty, bad_frame, unknown_schema, unusable_schema or bad_body.
    Decoded fields are null unless `status` is ok and the schema defines them.
    """
    workspace = Workspace(spark, "avro_consume_framed")
    log = FramedAvroLog(
        spark,
        workspace.output,
        lambda: SchemaRegistry.from_table(read_table(spark, data_dir, "avro_schemas")),
    )
    return workspace.maintain(log, stream_table(spark, data_dir, "avro_records")).drop(
        "recovered"
    )


def avro_typed_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an Avro audit record for each event-topic record, then decode it into typed columns.

    The schema uses an enum for the verdict, bytes for the original value, a double for the arrival time
    and a float for the event delay. Returns each hex-encoded payload with its decoded fields.
    """
    topics = Workspace(spark, "avro_typed_round_trip").topics()
    schema_json = load_bundled_schema("RecordAudit")
    publish_audit(read_table(spark, data_dir, "topic_records"), schema_json, topics)
    source_key = from_json(
        col("msg_key").cast("string"),
        "topic string, partition_no int, msg_offset bigint",
    )
    return decode_values(
        topics.read().withColumn("source", source_key), schema_json
    ).selectExpr(
        "source.*",
        "hex(msg_value) AS value_hex",
        "content.verdict",
        "hex(content.original) AS original_hex",
        "content.received_seconds",
        "content.delay_seconds",
    )


def avro_upgrade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode decodable framed records with their type's latest schema so that old versions can be retired.

    Follows Avro schema resolution rules. `value_hex` is the new framed value, or null if the writer and
    reader schemas are incompatible.
    """
    workspace = Workspace(spark, "avro_upgrade_records")
    topics = workspace.topics()
    dead_letter_table = workspace.table("dead_letters")
    registry = SchemaRegistry.from_table(read_table(spark, data_dir, "avro_schemas"))
    upgrade_to_latest_schema(
        read_table(spark, data_dir, "avro_records"), registry, topics, dead_letter_table
    )
    unresolved_records = dead_letter_table.read().filter(col("reason") == UNRESOLVABLE)
    return (
        topics.read()
        .unionByName(unresolved_records, allowMissingColumns=True)
        .select(
            *RECORD_KEY,
            "from_schema_id",
            "to_schema_id",
            F.hex("msg_value").alias("value_hex"),
        )
    )


def avro_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily producer usage of each schema version to identify versions that can be retired.

    `standing` is newest, outdated or unregistered. Only frame headers are read.
    """
    return summarize_schema_usage(
        read_table(spark, data_dir, "avro_records"),
        read_table(spark, data_dir, "avro_schemas"),
    )

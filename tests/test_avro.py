"""Test Avro encoding, decoding and schema evolution against a pure-Python reference codec."""

from __future__ import annotations

import json
import re
import struct
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedmill.functions.avro_schema import (
    UnsupportedSchemaError,
    parse_schema,
    to_spark_type,
)
from feedmill.jobs.publishing import publish_pushes, upgrade_to_latest_schema
from feedmill.operators.avro_values import decode_values, encode_elements, encode_rows
from feedmill.operators.events import parse_records
from feedmill.plans import avro, feed, ingest
from feedmill.sinks.table import Table
from feedmill.sinks.topics import ParquetTopicSink
from feedmill.sources.registry import (
    SchemaEntry,
    SchemaRegistry,
    load_bundled_push_schema,
    load_bundled_schema,
    register,
)
from feedmill.sources.tables import read_table
from feedmill.streaming.ingest import FramedAvroLog, MixedFormatLog
from tests import plain_avro
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import (
    SCHEMAS,
    document,
    event,
    create_df,
    poll,
    read_rows,
    record,
    record_schema,
    schema_rows,
    write_tables,
)


def read_registered_schemas(data_dir: str) -> dict[int, tuple[str, dict]]:
    """Return a mapping of schema ID to (event type, schema), in ascending version order."""
    rows = sorted(
        read_rows(data_dir, "avro_schemas"), key=lambda row: row["schema_version"]
    )
    return {
        row["schema_id"]: (row["event_type"], json.loads(row["schema_json"]))
        for row in rows
    }


def get_latest_schema_ids(schemas: dict) -> dict[str, int]:
    return {event_type: schema_id for schema_id, (event_type, _) in schemas.items()}


def read_values_by_record(data_dir: str, table: str) -> dict[tuple, bytes | None]:
    return {
        (r["topic"], r["partition_no"], r["msg_offset"]): r["msg_value"]
        for r in read_rows(data_dir, table)
    }


def decode_framed(value: bytes | None, schemas: dict) -> tuple[str, int | None, dict]:
    if not value:
        return "empty", None, {}
    if len(value) < 5 or value[0]:
        return "bad_frame", None, {}
    schema_id = int.from_bytes(value[1:5], "big")
    if schema_id not in schemas:
        return "unknown_schema", schema_id, {}
    try:
        return "ok", schema_id, plain_avro.decode(schemas[schema_id][1], value[5:])
    except ValueError:
        return "bad_body", schema_id, {}


def field(content: dict | None, path: str):
    for name in path.split("."):
        content = (content or {}).get(name)
    return content


def read_push_events(data_dir: str) -> list[dict]:
    return [
        {
            "id": row["id"],
            "type": row["type"],
            "created_at": row["event_ts"].strftime("%Y-%m-%dT%H:%M:%SZ"),
            "repo": {"name": row["repo_name"]},
            "actor": (
                None
                if row["actor_login"] is None
                else {"display_login": row["actor_login"]}
            ),
            "payload": {"size": len(row["commits"] or [])},
        }
        for row in read_rows(data_dir, "repo_events")
        if row["type"] == "PushEvent"
        and row["id"]
        and row["repo_name"] is not None
        and row["event_ts"]
    ]


def test_publish_plain_matches_reference(spark, data_dir):
    schema = json.loads(load_bundled_push_schema())
    expected = [
        (
            push["id"],
            "code_events.PushEvent",
            "PushEvent",
            plain_avro.encode(schema, push).hex().upper(),
        )
        for push in read_push_events(data_dir)
    ]
    assert_same_rows(collect_rows(avro.avro_publish_plain(spark, data_dir)), expected)


def test_publish_framed_matches_reference(spark, data_dir):
    schemas = read_registered_schemas(data_dir)
    schema_id = get_latest_schema_ids(schemas)["PushEvent"]
    bodies = [
        (push["id"], plain_avro.encode(schemas[schema_id][1], push))
        for push in read_push_events(data_dir)
    ]
    frames = [(id, plain_avro.frame(schema_id, body)) for id, body in bodies]
    expected = [
        (id, "code_events.PushEvent", "PushEvent", schema_id, frame.hex().upper())
        for id, frame in frames
    ]
    assert_same_rows(collect_rows(avro.avro_publish_framed(spark, data_dir)), expected)


def test_publish_framed_is_empty_without_push_schema(spark, tmp_path):
    assert avro.avro_publish_framed(
        spark, write_tables(tmp_path, repo_events=[event()])
    ).isEmpty()


def test_consume_framed_matches_reference(spark, data_dir):
    schemas = read_registered_schemas(data_dir)
    expected = []
    field_paths = (
        "id",
        "type",
        "created_at",
        "repo.name",
        "actor.display_login",
        "payload.size",
    )
    for key, value in read_values_by_record(data_dir, "avro_records").items():
        status, schema_id, content = decode_framed(value, schemas)
        expected.append(
            (*key, status, schema_id, *[field(content, path) for path in field_paths])
        )
    assert {row[3] for row in expected} >= {"ok", "empty", "bad_frame", "bad_body"}
    assert_same_rows(collect_rows(avro.avro_consume_framed(spark, data_dir)), expected)


def test_schema_upgrade_matches_reference(spark, data_dir):
    schemas = read_registered_schemas(data_dir)
    expected = []
    for key, value in read_values_by_record(data_dir, "avro_records").items():
        status, old_id, content = decode_framed(value, schemas)
        if status == "ok":
            new_id = get_latest_schema_ids(schemas)[schemas[old_id][0]]
            is_narrowing = "long" in str(schemas[old_id]) and "long" not in str(
                schemas[new_id]
            )
            frame = (
                None
                if is_narrowing
                else plain_avro.frame(
                    new_id, plain_avro.encode(schemas[new_id][1], content)
                )
            )
            expected.append((*key, old_id, new_id, frame and frame.hex().upper()))
    assert_same_rows(collect_rows(avro.avro_upgrade_records(spark, data_dir)), expected)


def test_schema_upgrade_is_idempotent(spark, awkward_dir, tmp_path):
    registry = SchemaRegistry.from_table(read_table(spark, awkward_dir, "avro_schemas"))
    records_df = read_table(spark, awkward_dir, "avro_records")
    first_sink = ParquetTopicSink(spark, f"{tmp_path}/once")
    second_sink = ParquetTopicSink(spark, f"{tmp_path}/twice")
    rejects = Table(spark, f"{tmp_path}/rejects")
    for _ in range(2):
        upgrade_to_latest_schema(records_df, registry, first_sink, rejects)
    upgrade_to_latest_schema(
        first_sink.read().select(*records_df.columns), registry, second_sink, rejects
    )
    assert collect_rows(second_sink.read(), *records_df.columns) == collect_rows(
        first_sink.read(), *records_df.columns
    )
    assert (
        first_sink.read().count() + rejects.read().count()
        == records_df.distinct().count()
    )


def test_encode_feed_values_matches_reference(spark, data_dir):
    schemas = read_registered_schemas(data_dir)
    expected = []
    for row in read_rows(data_dir, "feed_polls"):
        try:
            page = json.loads(row["body"] or "")
        except ValueError:
            continue
        for pos, element in enumerate(
            page if row["http_status"] == 200 and isinstance(page, list) else []
        ):
            if not isinstance(element, dict) or element.get("id") in (None, ""):
                continue
            event_type = element.get("type")
            result = ("json", None)
            if event_type in get_latest_schema_ids(schemas):
                try:
                    result = (
                        "avro",
                        plain_avro.encode(
                            schemas[get_latest_schema_ids(schemas)[event_type]][1],
                            element,
                        )
                        .hex()
                        .upper(),
                    )
                except ValueError:
                    result = "encode_failed", None
            expected.append(
                (
                    row["poll_id"],
                    pos,
                    f"code_events.{'unknown' if event_type is None else event_type}",
                    *result,
                )
            )
    assert {row[3] for row in expected} == {"json", "avro", "encode_failed"}
    assert_same_rows(collect_rows(feed.encode_feed_values(spark, data_dir)), expected)


def fits(value, schema) -> bool:
    if value is None or type(value) is not type(schema):
        return value is None
    if isinstance(schema, list):
        return all(fits(item, schema[0]) for item in value)
    return all(
        fits(value.get(name), field_schema) for name, field_schema in schema.items()
    )


def decode_any(topic: str, value: bytes, schemas: dict) -> tuple[str, dict]:
    if value[:1] == b"\x00":
        return "avro_framed", decode_framed(value, schemas)[2]
    try:
        content, _ = json.JSONDecoder().raw_decode(value.decode().lstrip(" \t\r\n"))
    except ValueError:
        content = None
    if isinstance(content, dict):
        expected_schema = {
            "actor": {},
            "repo": {},
            "payload": {"commits": [{"author": {}}]},
        }
        return "json", content if fits(content, expected_schema) else {}
    oldest_id = next(
        (
            id
            for id, (event_type, _) in schemas.items()
            if topic == f"code_events.{event_type}"
        ),
        0,
    )
    return "avro_plain", decode_framed(plain_avro.frame(oldest_id, value), schemas)[2]


def test_mixed_format_ingest_matches_reference(spark, data_dir):
    schemas = read_registered_schemas(data_dir)
    expected = []
    for key, value in read_values_by_record(data_dir, "topic_records").items():
        encoding, content = decode_any(key[0], value or b"", schemas)
        created_at = str(content.get("created_at"))
        iso_match = re.fullmatch(
            r"[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-]\d\d:\d\d)", created_at
        )
        has_valid_ts = iso_match and "02-30" not in created_at
        if (
            re.fullmatch(r"code_events\.[^.]+", key[0])
            and content.get("id") not in (None, "")
            and has_valid_ts
        ):
            event_ts = (
                datetime.fromisoformat(created_at).astimezone(UTC).replace(tzinfo=None)
            )
            fields = (
                str(content["id"]),
                content.get("type"),
                field(content, "repo.name"),
            )
            expected.append((*key, encoding, *fields, event_ts))
    assert {row[3] for row in expected} == {"json", "avro_plain", "avro_framed"}
    assert_same_rows(
        collect_rows(ingest.mixed_format_ingest(spark, data_dir)), expected
    )


def test_longs_and_string_lengths_round_trip_across_varint_widths(spark, tmp_path):
    schema_id = 2**31 + 5
    sizes = [
        sign * 2**bits + delta
        for bits in range(63)
        for sign in (1, -1)
        for delta in (-1, 0)
    ]
    sizes += [2**63 - 1, -(2**63)]
    names = ["é" * length for length in (0, 31, 32, 4095, 4096, 600_000)]
    documents = [document(payload={"size": size}) for size in sizes]
    documents += [
        document(payload={"size": 0, "ref": None}, repo={"name": name})
        for name in names
    ]
    bodies = [plain_avro.encode(SCHEMAS[schema_id][2], doc) for doc in documents]
    data_dir = write_tables(
        tmp_path,
        avro_schemas=schema_rows(),
        feed_polls=[poll(1, documents)],
        avro_records=[
            record(offset, plain_avro.frame(schema_id, body))
            for offset, body in enumerate(bodies)
        ],
    )
    encoded = collect_rows(feed.encode_feed_values(spark, data_dir), "pos", "avro_hex")
    assert [bytes.fromhex(avro_hex) for _, avro_hex in encoded] == bodies
    decoded = collect_rows(
        avro.avro_consume_framed(spark, data_dir),
        "msg_offset",
        "payload_size",
        "repo_name",
    )
    assert [row[1:] for row in decoded] == [
        (doc["payload"]["size"], doc["repo"]["name"]) for doc in documents
    ]


def test_malformed_bodies_are_reported_without_raising(spark, tmp_path):
    # Synthetic bytes, deliberately corrupted for this test.
    string_fields = b"\x02a" * 4
    bodies = [
        b"\xff" * 30,
        b"\x01",
        plain_avro.encode("long", 2**63 - 1),
        plain_avro.encode("long", 2**31 - 1) + b"x",
        b"\x02\xff" + string_fields,
        string_fields + plain_avro.encode("long", 2**31),
        string_fields + b"\x80",
    ]
    frames = [plain_avro.frame(1, body) for body in bodies]
    bad_branch = b"\x04" + string_fields * 3
    bad_boolean = b"\x00" + string_fields + b"\x02\x02\x00"
    frames += [plain_avro.frame(2**31 + 5, body) for body in (bad_branch, bad_boolean)]
    data_dir = write_tables(
        tmp_path,
        avro_schemas=schema_rows(),
        avro_records=[record(*f) for f in enumerate(frames)],
    )
    assert collect_rows(avro.avro_consume_framed(spark, data_dir), "status", "id") == [
        ("bad_body", None)
    ] * len(frames)


def test_unencodable_push_events_are_sent_to_dlq(spark, tmp_path):
    events = [
        event("ok"),
        event(""),
        event("a", repo_name=None),
        event("b", event_ts=None),
    ]
    events.append(event("c", actor_login=None))
    schema = record_schema("Push", actor=record_schema("Actor", display_login="string"))
    sink = ParquetTopicSink(spark, str(tmp_path))
    publish_pushes(create_df(spark, "repo_events", events), json.dumps(schema), sink)
    dlq_df = sink.read().filter(col("topic") == "code_events_dlq")
    dlq_messages = [json.loads(value) for (value,) in collect_rows(dlq_df, "msg_value")]
    reasons = {message["original"]["id"]: message["reason"] for message in dlq_messages}
    assert reasons == {
        "": "missing_id",
        "a": "missing_repo",
        "b": "bad_time",
        "c": "encode_failed",
    }


def test_register_reuses_id_for_known_schema_and_increments_for_new_schema(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), partition_by=None)
    v1_json, v2_json = (
        json.dumps(SCHEMAS[schema_id][2]) for schema_id in (1, 2**31 + 5)
    )
    v1_reformatted = json.dumps(json.loads(v1_json), indent=4, sort_keys=True)
    entries = [
        register(table, "PushEvent", schema_json)
        for schema_json in (v1_json, v2_json, v1_reformatted)
    ]
    assert [(entry.schema_id, entry.schema_version) for entry in entries] == [
        (1, 1),
        (2, 2),
        (1, 1),
    ]
    assert table.read().count() == 2


def test_registry_loads_schema_files_by_event_type(spark, tmp_path):
    (tmp_path / "PushEvent.avsc").write_text(load_bundled_push_schema())
    assert [
        entry.event_type
        for entry in SchemaRegistry.from_folder(spark, str(tmp_path)).entries
    ] == ["PushEvent"]
    assert not SchemaRegistry.from_folder(spark, str(tmp_path / "missing")).entries


@pytest.mark.parametrize(
    "kind",
    ["null", ["int", "string"], {"type": "map", "values": "int"}, ["null", "Loop"]],
)
def test_unsupported_schemas_are_rejected(kind):
    with pytest.raises(UnsupportedSchemaError):
        parse_schema(json.dumps(record_schema("Loop", value=kind)))


def decode_with_spark(spark, schema: dict, bodies: list[bytes]) -> list[dict | None]:
    records_df = create_df(
        spark, "avro_records", [record(*item) for item in enumerate(bodies)]
    ).coalesce(1)
    return (
        decode_values(records_df, json.dumps(schema))
        .toArrow()
        .sort_by("msg_offset")["content"]
        .to_pylist()
    )


def test_arrays_match_avro_spec_examples(spark):
    schema = record_schema("Holder", sizes={"type": "array", "items": {"type": "long"}})
    df = spark.sql("SELECT explode(array(array(3L, 27L), array())) AS sizes")
    assert collect_rows(
        encode_rows(df, F.struct("sizes"), json.dumps(schema)), "body"
    ) == [(b"\0",), (b"\4\6\x36\0",)]
    bodies = list(
        map(bytes.fromhex, ["04063600", "010206023600", "00", "feffffff0f06", "040636"])
    )
    assert decode_with_spark(spark, schema, bodies) == [{"sizes": [3, 27]}] * 2 + [
        {"sizes": []},
        None,
        None,
    ]


def test_all_supported_types_round_trip_from_columns_and_json(spark):
    part_schema = record_schema(
        "Part", label=["string", "null"], marks={"type": "array", "items": "boolean"}
    )
    schema = record_schema(
        "All",
        mood={"type": "enum", "name": "Mood", "symbols": ["calm", "cross"]},
        raw=("bytes", "\xff"),
        ratio="float",
        exact=(["double", "null"], 1.5),
        parts=({"type": "array", "items": ["null", part_schema]}, []),
    )
    parts = [{"label": "é", "marks": [True, False]}, None, {"label": None, "marks": []}]
    values = [
        {
            "mood": "cross",
            "raw": b"\0\xfe",
            "ratio": -0.25,
            "exact": 1e-300,
            "parts": parts,
        },
        {
            "mood": "calm",
            "raw": b"",
            "ratio": 3.0,
            "exact": None,
            "parts": parts[::-1] * 50,
        },
        {"mood": "calm", "raw": b"\xff", "ratio": 0.0, "exact": 1.5, "parts": []},
    ]
    bodies = [plain_avro.encode(schema, value) for value in values]
    schema_json = json.dumps(schema)
    assert decode_with_spark(spark, schema, [*bodies, b"\4" + bodies[0][1:]]) == [
        *values,
        None,
    ]
    assert not any(
        decode_with_spark(
            spark, schema, [bodies[0][:length] for length in range(len(bodies[0]))]
        )
    )

    invalid_value = values[0] | {"mood": "glad"}
    typed_df = spark.createDataFrame(
        list(enumerate([*values, invalid_value])),
        f"n int, value {to_spark_type(parse_schema(schema_json))}",
    )
    assert collect_rows(
        encode_rows(typed_df, col("value"), schema_json), "n", "body"
    ) == list(enumerate([*bodies, None]))
    documents = [
        *values[:2],
        {"mood": "calm", "ratio": 0},
        invalid_value,
        values[0] | {"parts": [1]},
        {"ratio": "1"},
    ]
    json_docs = [
        json.dumps(doc, default=lambda raw: raw.decode("latin-1")) for doc in documents
    ]
    json_df = spark.createDataFrame(
        list(enumerate(json_docs)), "n int, element string"
    ).withColumn("type", lit("All"))
    encoded_df = encode_elements(
        json_df, SchemaRegistry([SchemaEntry(1, "All", 1, schema_json)])
    )
    assert collect_rows(encoded_df, "n", "value") == list(
        enumerate([*bodies, None, None, None])
    )


def test_audit_records_round_trip(spark, data_dir):
    schema = json.loads(load_bundled_schema("RecordAudit"))
    expected = []
    parsed_df = parse_records(read_table(spark, data_dir, "topic_records").distinct())
    columns = (
        "topic",
        "partition_no",
        "msg_offset",
        "reason",
        "msg_value",
        "ingest_ts",
        "event_ts",
    )
    for *key, reason, value, ingest_ts, event_ts in collect_rows(parsed_df, *columns):
        received = (ingest_ts - datetime(1970, 1, 1)).total_seconds()
        delay = (
            None
            if reason
            else struct.unpack(
                "f", struct.pack("f", (ingest_ts - event_ts).total_seconds())
            )[0]
        )
        audit = {
            "verdict": reason or "valid",
            "original": value,
            "received_seconds": received,
            "delay_seconds": delay,
        }
        original_hex = None if value is None else value.hex().upper()
        body_hex = plain_avro.encode(schema, audit).hex().upper()
        expected.append(
            (*key, body_hex, audit["verdict"], original_hex, received, delay)
        )
    assert collect_rows(avro.avro_typed_round_trip(spark, data_dir)) == expected


@pytest.mark.parametrize("log_type", [FramedAvroLog, MixedFormatLog])
def test_records_recover_after_schema_registration_and_unusable_schema_is_isolated(
    spark, tmp_path, log_type
):
    schema = SCHEMAS[1][2]
    unusable = record_schema("Push", tags={"type": "map", "values": "int"})
    entries = [
        SchemaEntry(1, "PushEvent", 1, json.dumps(schema)),
        SchemaEntry(3, "PushEvent", 3, json.dumps(unusable)),
    ]
    body = plain_avro.encode(schema, document(payload={"size": 1}))
    frames = [
        plain_avro.frame(*args)
        for args in [(1, body), (2, body), (2, body[:-1]), (3, body), (4, body)]
    ]
    log = log_type(spark, str(tmp_path), lambda: SchemaRegistry(entries))
    log.process(
        log.prepare(
            create_df(
                spark, "avro_records", [record(*item) for item in enumerate(frames)]
            )
        ),
        "first",
    )
    entries.append(SchemaEntry(2, "PushEvent", 2, json.dumps(schema)))
    log.process(
        log.prepare(
            create_df(
                spark, "avro_records", [record(1, frames[1]), record(5, frames[1])]
            )
        ),
        "second",
    )
    stored_events = collect_rows(log.events.read(), "msg_offset", "id", "recovered")
    assert stored_events == [(0, "1", False), (1, "1", True), (5, "1", False)]
    expected_failures = [(2, "bad_body"), (3, "unusable_schema"), (4, "unknown_schema")]
    assert (
        collect_rows(log.dead_letters.read(), "msg_offset", "reason")
        == expected_failures
    )

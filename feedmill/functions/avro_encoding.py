"""Encode columns or JSON text as Avro binary using built-in expressions generated per schema.

Values that do not match the schema produce null instead of an error. Expressions are built as SQL
strings so they reach Spark in a single call, regardless of the number of fields in the schema.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from feedmill.functions import json_text
from feedmill.functions.avro_schema import (
    Schema,
    get_union_branch_indexes,
    get_schema_kind,
    to_spark_type,
)
from feedmill.functions.json_text import NULL_TAG, STRING_TAG

# Spark types that can be encoded as each schema kind, following Avro's type promotion rules.
_COMPATIBLE_SPARK_TYPES = {
    "fields": {"struct"},
    "items": {"array"},
    "symbols": {"string"},
    "boolean": {"boolean"},
    "int": {"byte", "short", "integer"},
    "long": {"byte", "short", "integer", "long"},
    "float": {"integer", "long", "float"},
    "double": {"integer", "long", "float", "double"},
    "bytes": {"binary", "string"},
    "string": {"string"},
}
# Patterns that JSON numeric and boolean literals must match.
_WHOLE, _REAL = "-?[0-9]+", "-?[0-9].*"
_JSON_LITERAL_PATTERNS = {
    "boolean": "true|false",
    "int": _WHOLE,
    "long": _WHOLE,
    "float": _REAL,
    "double": _REAL,
}
_TYPE_MISMATCH_SQL = "binary(NULL)"


def encode(schema: Schema, column: str, column_type: DataType) -> Column:
    """Encode the named column as Avro. Struct fields match by name; missing fields use their defaults."""
    return expr(_encode_value(schema, column, column_type))


def encode_json(schema: Schema, column: str) -> Column:
    """Encode the named column of JSON objects, tagged by `json_text.add_type_tags`, as Avro.

    Each value's JSON type must match its field's type. Missing fields use their defaults.
    """
    return expr(_encode_document(schema, column))


def _encode_value(schema: Schema, value: str, value_type: DataType) -> str:
    kind = get_schema_kind(schema)
    if kind == "union":
        return _encode_union(
            schema,
            f"{value} IS NULL",
            lambda branch: _encode_value(branch, value, value_type),
        )
    if value_type.typeName() not in _COMPATIBLE_SPARK_TYPES[kind]:
        return _TYPE_MISMATCH_SQL
    if kind == "items":
        return _encode_array(
            value, _encode_value(schema["items"], "item", value_type.elementType)
        )
    if kind != "fields":
        return _encode_scalar(schema, value)

    def encode_field(field: dict) -> str:
        if field["name"] not in value_type.names:
            return _encode_default(field)
        return _encode_value(
            field["type"],
            f"{value}.`{field['name']}`",
            value_type[field["name"]].dataType,
        )

    return _record(f"{value} IS NOT NULL", map(encode_field, schema["fields"]))


def _encode_document(schema: Schema, text: str) -> str:
    parsed = f"from_json({text}, 'misfit string, {_tagged_fields_ddl(schema)}', map('columnNameOfCorruptRecord', 'misfit'))"
    return f"transform(array({parsed}), doc -> if(doc.misfit IS NULL, {_encode_tagged_value(schema, 'doc')}, NULL))[0]"


def _encode_tagged_value(schema: Schema, value: str) -> str:
    """Like `_encode_value`, but for a value parsed with `_tagged_type_ddl`. The value must be present."""
    kind = get_schema_kind(schema)
    if kind == "union":
        is_record = (
            get_schema_kind(schema[get_union_branch_indexes(schema)[1]]) == "fields"
        )
        is_null = (
            f"{value}.{NULL_TAG} IS NOT NULL"
            if is_record
            else f"""startswith({value}, '{{"{NULL_TAG}')"""
        )
        return _encode_union(
            schema, is_null, lambda branch: _encode_tagged_value(branch, value)
        )
    if kind == "items":
        items = f"from_json(if(startswith({value}, '['), {value}, NULL), 'array<{_tagged_type_ddl(schema['items'])}>')"
        return _encode_array(items, _encode_tagged_value(schema["items"], "item"))
    if kind in _JSON_LITERAL_PATTERNS:
        return _encode_scalar(
            schema,
            f"try_cast(regexp_substr({value}, '^({_JSON_LITERAL_PATTERNS[kind]})$') AS {to_spark_type(schema)})",
        )
    if kind != "fields":
        text = f"if(startswith({value}, '{STRING_TAG}'), substr({value}, 2), NULL)"
        # In JSON, each byte is represented by the character with that code point.
        as_bytes = (
            rf"encode(if({text} RLIKE '[^\\x00-\\xff]', NULL, {text}), 'ISO-8859-1')"
        )
        return _encode_scalar(schema, as_bytes if kind == "bytes" else text)

    def encode_field(field: dict) -> str:
        field_value = f"{value}.`{STRING_TAG}{field['name']}`"
        return f"if({field_value} IS NULL, {_encode_default(field)}, {_encode_tagged_value(field['type'], field_value)})"

    return _record(
        f"{value} IS NOT NULL AND {value}.{NULL_TAG} IS NULL",
        map(encode_field, schema["fields"]),
    )


def _tagged_type_ddl(schema: Schema) -> str:
    """Return the DDL type for parsing tagged JSON: a struct for records, otherwise a string."""
    schema = (
        schema[get_union_branch_indexes(schema)[1]]
        if get_schema_kind(schema) == "union"
        else schema
    )
    return (
        f"struct<{_tagged_fields_ddl(schema)}>"
        if get_schema_kind(schema) == "fields"
        else "string"
    )


def _tagged_fields_ddl(record_schema: dict) -> str:
    fields = (
        f"`{STRING_TAG}{field['name']}` {_tagged_type_ddl(field['type'])}"
        for field in record_schema["fields"]
    )
    return ", ".join([f"{NULL_TAG} string", *fields])


def _encode_default(field: dict) -> str:
    def tag_value(value: Any) -> Any:
        if isinstance(value, dict):
            return {tag_value(key): tag_value(member) for key, member in value.items()}
        if isinstance(value, list):
            return list(map(tag_value, value))
        return (
            {NULL_TAG: 0}
            if value is None
            else STRING_TAG + value if isinstance(value, str) else value
        )

    if "default" not in field:
        return _TYPE_MISMATCH_SQL
    if field["default"] is None and get_schema_kind(field["type"]) == "union":
        return _encode_union(field["type"], "true", lambda _: _TYPE_MISMATCH_SQL)
    document_hex = json.dumps(tag_value({"value": field["default"]})).encode().hex()
    return _encode_document(
        {"fields": [{"name": "value", "type": field["type"]}]},
        f"string(X'{document_hex}')",
    )


def _record(is_present: str, encoded_fields: Iterable[str]) -> str:
    return f"""if({is_present}, concat({", ".join(["X''", *encoded_fields])}), NULL)"""


def _encode_union(
    schema: list, is_null: str, encode_branch: Callable[[Schema], str]
) -> str:
    null_index, value_index = get_union_branch_indexes(schema)
    return f"if({is_null}, X'0{2 * null_index}', concat(X'0{2 * value_index}', {encode_branch(schema[value_index])}))"


def _encode_array(items: str, encoded_item: str) -> str:
    block = f"aggregate({items}, {_encode_varint(f'array_size({items})')}, (so_far, item) -> concat(so_far, {encoded_item}))"
    return f"if(array_size({items}) = 0, X'00', concat({block}, X'00'))"


def _encode_scalar(schema: Schema, value: str) -> str:
    match get_schema_kind(schema):
        case "boolean":
            return f"unhex(hex(int({value})))"
        case "int" | "long":
            return _encode_varint(value)
        case "float":
            return _encode_little_endian(
                value,
                f"reflect('java.lang.Float', 'floatToIntBits', float({value}))",
                4,
            )
        case "double":
            return _encode_little_endian(
                value,
                f"reflect('java.lang.Double', 'doubleToLongBits', double({value}))",
                8,
            )
        case "symbols":
            symbols = ", ".join(
                f"string(X'{symbol.encode().hex()}')" for symbol in schema["symbols"]
            )
            return _encode_varint(
                f"nullif(array_position(array({symbols}), {value}), 0) - 1"
            )
    return f"concat({_encode_varint(f'octet_length({value})')}, binary({value}))"


def _encode_little_endian(value: str, bits: str, num_bytes: int) -> str:
    reversed_bytes = (
        f"bigint(reflect('java.lang.Long', 'reverseBytes', bigint({bits})))"
    )
    return f"if({value} IS NULL, NULL, substr(unhex(lpad(hex({reversed_bytes}), 16, '0')), 1, {num_bytes}))"


def _encode_varint(number: str) -> str:
    """Build SQL for a zigzag varint: 7 bits per byte, low bits first, with the high bit as the continuation bit."""
    zigzag = f"(shiftleft(bigint({number}), 1) ^ shiftright(bigint({number}), 63))"
    shifted_values = f"array_remove(transform(sequence(0, 63, 7), bits -> shiftrightunsigned({zigzag}, bits)), 0)"
    hex_bytes = f"transform({shifted_values}, rest -> lpad(hex(if(rest & -128 = 0, rest, rest & 127 | 128)), 2, '0'))"
    return f"unhex(CASE {zigzag} & -128 = 0 WHEN true THEN hex({zigzag}) WHEN false THEN array_join({hex_bytes}, '') END)"

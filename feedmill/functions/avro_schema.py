"""Parse Avro schemas and map them to Spark types.

Supports records, arrays, enums, primitive types, unions of null with one of these, and defaults.
"""

from __future__ import annotations

import json
from typing import Any

# A primitive type name, a two-branch union, or a dict keyed by `fields`, `items` or `symbols`.
Schema = str | list | dict

_PRIMITIVES = {
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "bytes": "binary",
    "string": "string",
}


class UnsupportedSchemaError(ValueError):
    """Raised when a schema is invalid or uses maps, fixed types, recursion or a union of multiple non-null types."""


def parse_schema(schema_json: str) -> dict:
    """Parse a record schema, resolving named record and enum references to their definitions."""
    try:
        schema = _resolve_named_types(json.loads(schema_json), {})
    except (LookupError, TypeError, json.JSONDecodeError) as error:
        raise UnsupportedSchemaError(f"not an Avro schema: {error}") from error
    if get_schema_kind(schema) != "fields":
        raise UnsupportedSchemaError("an event schema must be a record")
    return schema


def get_schema_kind(schema: Schema) -> str:
    """Return the primitive type name, or one of `union`, `fields`, `items` or `symbols`."""
    return (
        schema
        if isinstance(schema, str)
        else "union" if isinstance(schema, list) else next(iter(schema))
    )


def get_union_branch_indexes(union: list) -> tuple[int, int]:
    """Return the indexes of a union's null and non-null branches, in that order."""
    return union.index("null"), 1 - union.index("null")


def to_spark_type(schema: Schema) -> str:
    """Convert an Avro schema to a Spark DDL type; enums are represented by their symbol strings."""
    match get_schema_kind(schema):
        case "union":
            return to_spark_type(schema[get_union_branch_indexes(schema)[1]])
        case "fields":
            fields = (
                f"`{field['name']}`: {to_spark_type(field['type'])}"
                for field in schema["fields"]
            )
            return f"struct<{', '.join(fields)}>"
        case "items":
            return f"array<{to_spark_type(schema['items'])}>"
        case "symbols":
            return "string"
    return _PRIMITIVES[schema]


def _resolve_named_types(raw_schema: Any, named_types: dict[str, dict]) -> Schema:
    if isinstance(raw_schema, list):
        if len(raw_schema) != 2 or raw_schema.count("null") != 1:
            raise UnsupportedSchemaError(
                "only unions of null with one type are supported"
            )
        return [
            branch if branch == "null" else _resolve_named_types(branch, named_types)
            for branch in raw_schema
        ]
    if isinstance(raw_schema, str):
        resolved = (
            raw_schema
            if raw_schema in _PRIMITIVES
            else named_types.get(raw_schema.rpartition(".")[2])
        )
        if not resolved:
            raise UnsupportedSchemaError(f"type {raw_schema!r} is not supported")
        return resolved
    match raw_schema["type"]:
        case "array":
            return {"items": _resolve_named_types(raw_schema["items"], named_types)}
        case "enum":
            definition = {"symbols": raw_schema["symbols"]}
        case "record":
            definition = {
                "fields": [
                    field | {"type": _resolve_named_types(field["type"], named_types)}
                    for field in raw_schema["fields"]
                ]
            }
        case inner_type:
            return _resolve_named_types(inner_type, named_types)
    named_types[raw_schema["name"].rpartition(".")[2]] = definition
    return definition

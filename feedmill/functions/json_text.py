"""Strict JSON parsing, including documents whose schema is not known in advance.

Spark parses any JSON value into a string column, but strips the quotes from JSON strings, so "12"
and 12 are indistinguishable. Where that matters, every string is first prefixed with a type tag.
Spark also reformats floating-point numbers, so those are quoted and parsed as strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    length,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)

from feedmill.functions.columns import as_column, keep_last_per_key, let

_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Captures everything up to the next number that Spark would reformat, then the number itself.
_NEXT_FLOAT_PATTERN = (
    rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|(?:-?[1-9]\d*+|0)(?![.eE\d]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
# A much cheaper precheck that matches every document containing such a number.
_FLOAT_PRECHECK_PATTERN = r"\d(?:[.eE][\d.eE+-]*+|(?<=-0))\s*+[,\]}]"
# Prefix for placeholder strings, assumed never to occur in real data.
_FLOAT_SENTINEL = "~q7Zk3-Vw9xT-p4Rb8~"
# Maximum nesting depth of values supported when resolving duplicate keys.
_MAX_DEPTH = 32

# No other JSON type starts with this letter.
STRING_TAG = "s"
# The only key of the placeholder object for null; all other keys start with the string tag.
NULL_TAG = "n"


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(as_column(value).cast("string"))


def parse_object(text: Column | str, schema_ddl: str) -> Column:
    """Parse a JSON object into a struct defined by `schema_ddl`; validate the result with `fits`.

    All leaf fields must be strings. Numbers keep their original formatting.
    """
    return from_json(
        _quote_floats(as_column(text)),
        f"{schema_ddl}, {_CORRUPT_RECORD_COLUMN} string",
        _STRICT_JSON_OPTIONS,
    )


def parse_object_keep_last(
    text: Column, schema_ddl: str, nested_fields: Sequence[str]
) -> Column:
    """Like `parse_object`, but only the last occurrence of each of `nested_fields` must match the schema.

    Only documents that fail the first parse are reparsed, with the earlier duplicate keys renamed.
    """
    content_pattern = rf'(?:[^"{{}}\[\]]++|{_STRING_PATTERN})*+'
    for _ in range(_MAX_DEPTH):
        content_pattern = (
            rf'(?:[^"{{}}\[\]]++|{_STRING_PATTERN}|[{{\[]{content_pattern}[}}\]])*+'
        )
    siblings_pattern = rf'(?:[^"{{}}\[\]]++|(?!"\1"\s*+:){_STRING_PATTERN}|[{{\[]{content_pattern}[}}\]])*+'
    duplicate_key_pattern = rf'(?<=[{{,\s])"({"|".join(nested_fields)})"(?=\s*+:{siblings_pattern}"\1"\s*+:)'
    reparsed = parse_object(
        regexp_replace(text, duplicate_key_pattern, '""'), schema_ddl
    )
    return let(
        parse_object(text, schema_ddl),
        lambda parsed: when(fits(parsed), parsed).otherwise(reparsed),
    )


def fits(parsed: Column) -> Column:
    """True where `parse_object` parsed an object whose structure matches the requested schema."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def null_if_corrupt(parsed: Column) -> Column:
    """Return a `parse_object` result without its corrupt-record field, or null if it fails `fits`."""
    return let(
        parsed,
        lambda record: when(fits(record), record.dropFields(_CORRUPT_RECORD_COLUMN)),
    )


def extract_field(text: Column, name: str, ddl_type: str) -> Column:
    """Extract a JSON object's field as `ddl_type`; null on malformed JSON or a schema mismatch."""
    return let(
        parse_object(text, f"`{name}` {ddl_type}"),
        lambda parsed: when(fits(parsed), parsed[name]),
    )


def is_object(text: Column) -> Column:
    """True where the text starts with a complete JSON object, regardless of schema."""
    return let(parse_object(text, "id string"), fits)


def is_array(text: Column | str) -> Column:
    """True where the text is one complete JSON array with no trailing content."""
    return _items(as_column(text)).isNotNull()


def to_json_string(text: Column) -> Column:
    """Serialize text as a JSON string; null becomes JSON null."""
    return let(
        to_json(array(text)),
        lambda array_json: substr(array_json, lit(2), length(array_json) - 2),
    )


def parse_array_elements(text: Column) -> Column:
    """Split a JSON array into the equivalent JSON text of each element; null unless `is_array`."""

    def restore_quotes(item: Column, tagged: Column) -> Column:
        return when(~tagged.startswith(STRING_TAG), item).otherwise(
            to_json_string(item)
        )

    def serialize_items(items: Column) -> Column:
        # Fast path for the common case: only objects, no floats, and no strings that look like objects.
        needs_reparse = (
            text.contains('"{')
            | text.contains(r'"\u007')
            | text.rlike(_FLOAT_PRECHECK_PATTERN)
        )
        use_fast_path = (
            forall(items, lambda item: item.startswith("{")) & ~needs_reparse
        )
        quoted_text = _quote_floats(text, _FLOAT_SENTINEL)
        restored_items = zip_with(
            _items(quoted_text), _items(_marked(quoted_text)), restore_quotes
        )
        return when(use_fast_path, items).when(
            items.isNotNull(), transform(restored_items, _unquote_floats)
        )

    return let(_items(text), serialize_items)


def extract_nested_object(text: Column, name: str) -> Column:
    """Extract the named field as JSON text, or null if it is not an object."""
    content = _unquote_floats(
        extract_field(_quote_floats(text, _FLOAT_SENTINEL), name, "string")
    )
    return when(extract_field(text, name, "struct<id: string>").isNotNull(), content)


def add_type_tags(text: Column) -> Column:
    """Prefix every JSON string and key with `STRING_TAG`, and replace nulls with objects keyed by `NULL_TAG`."""
    return regexp_replace(
        _marked(text),
        rf'\G((?:[^"n]++|{_STRING_PATTERN})*+)null',
        f'$1{{"{NULL_TAG}":0}}',
    )


def infer_field_types(text: Column, name: str) -> Column:
    """Infer the JSON type of each field in the nested object `name`, as `key, kind` entries.

    `kind` is string, number, boolean, null, array or object. Duplicate keys keep the last occurrence.
    """

    def to_type_entry(field: Column) -> Column:
        key = substr(field["key"], lit(len(STRING_TAG) + 1))
        return struct(key.alias("key"), _infer_json_type(field["value"]).alias("kind"))

    fields = extract_field(_marked(text), STRING_TAG + name, "map<string, string>")
    return keep_last_per_key(transform(map_entries(fields), to_type_entry))


def _items(text: Column) -> Column:
    """Parse a JSON array, wrapped with an end sentinel to detect trailing content that Spark would ignore."""
    wrapped = from_json(
        concat(lit("["), text, lit(f',["{_FLOAT_SENTINEL}"]]')),
        "array<array<string>>",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        wrapped,
        lambda arrays: when(get(get(arrays, 1), 0) == _FLOAT_SENTINEL, arrays[0]),
    )


def _quote_floats(text: Column, prefix: str = "") -> Column:
    quoted_text = regexp_replace(text, _NEXT_FLOAT_PATTERN, f'$1"{prefix}$2"')
    return when(text.rlike(_FLOAT_PRECHECK_PATTERN), quoted_text).otherwise(text)


def _unquote_floats(text: Column) -> Column:
    return regexp_replace(text, f'"{_FLOAT_SENTINEL}([^"]*+)"', "$1")


def _marked(text: Column) -> Column:
    return regexp_replace(text, f'"({_STRING_PATTERN[1:]})', f'"{STRING_TAG}$1')


def _infer_json_type(tagged: Column) -> Column:
    return (
        when(tagged.isNull(), "null")
        .when(tagged.startswith(STRING_TAG), "string")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "array")
        .when(tagged.isin("true", "false"), "boolean")
        .otherwise("number")
    )

"""Column expressions for record headers and W3C trace context propagation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    create_map,
    lit,
    lpad,
    map_entries,
    map_from_entries,
    sha2,
    struct,
    substring,
    transform_values,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from feedmill.functions.columns import keep_last_per_key, let
from feedmill.functions.json_text import decode_utf8
from feedmill.schemas import HEADERS_TYPE

TRACEPARENT = "traceparent"
SAMPLED_FLAG = "01"

# Format: version-trace-parent-flags in lowercase hex. All-zero IDs are invalid.
_TRACEPARENT_PATTERN = r"^00-(?!0{32})[0-9a-f]{32}-(?!0{16})[0-9a-f]{16}-[0-9a-f]{2}\z"


def deduplicate_headers(headers: Column | str) -> Column:
    """Deduplicate headers by key, keeping the last value. Null input returns an empty array."""
    return keep_last_per_key(coalesce(headers, array().cast(HEADERS_TYPE)))


def to_carrier(headers: Column | str) -> Column:
    """Convert headers to a string map carrier for tracing libraries; undecodable values become null."""
    header_map = map_from_entries(deduplicate_headers(headers))
    return transform_values(header_map, lambda _, value: decode_utf8(value))


def from_carrier(carrier: Column | str) -> Column:
    """Convert a string map carrier to an array of headers with binary values."""
    return map_entries(carrier).cast(HEADERS_TYPE)


def extract_trace_context(headers: Column | str) -> Column:
    """Extract `trace_id, span_id, flags` from the last traceparent header; null if missing or malformed."""

    def parse_traceparent(text: Column) -> Column:
        context = struct(
            substring(text, 4, 32).alias("trace_id"),
            substring(text, 37, 16).alias("span_id"),
            substring(text, 54, 2).alias("flags"),
        )
        return when(text.rlike(_TRACEPARENT_PATTERN), context)

    traceparent_headers = F.filter(headers, lambda header: header["key"] == TRACEPARENT)
    return let(
        try_element_at(traceparent_headers, lit(-1))["value"].cast("string"),
        parse_traceparent,
    )


def is_sampled(flags: Column) -> Column:
    """Check whether the sampled bit (the lowest bit of the trace flags) is set."""
    return conv(flags, 16, 10).cast("int") % 2 == 1


def new_trace_id(*seed_columns: Column | str) -> Column:
    """Derive a deterministic trace ID from `seed_columns`, so task retries produce the same ID."""
    return substring(sha2(concat_ws("\x1f", *seed_columns), 256), 1, 32)


def new_span_id(
    scope: Column, sequence_number: Column, parent_span_id: Column | None = None
) -> Column:
    """Generate a deterministic span ID that is neither all zeros nor equal to `parent_span_id`.

    The hash of `scope` is XORed with `sequence_number`, so IDs within a scope never collide.
    """

    def to_hex(number: Column) -> Column:
        return translate(lpad(F.hex(number), 16, "0"), "ABCDEF", "abcdef")

    candidate = xxhash64(scope).bitwiseXOR(sequence_number.cast("bigint"))
    is_reserved = (
        candidate == 0
        if parent_span_id is None
        else (candidate == 0) | (to_hex(candidate) == parent_span_id)
    )
    return to_hex(when(is_reserved, xxhash64(candidate)).otherwise(candidate))


def traceparent(trace_id: Column, span_id: Column, flags: Column) -> Column:
    """Format a traceparent header value."""
    return concat_ws("-", lit("00"), trace_id, span_id, flags)


def with_traceparent(headers: Column | str, value: Column) -> Column:
    """Deduplicate headers by key and set traceparent to `value`, replacing any existing one."""
    other_headers = F.filter(
        deduplicate_headers(headers), lambda header: header["key"] != TRACEPARENT
    )
    return concat(other_headers, from_carrier(create_map(lit(TRACEPARENT), value)))

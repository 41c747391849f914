"""Helpers for the schema registry wire format, which prefixes an Avro payload with its schema ID."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    length,
    lit,
    lpad,
    substr,
    substring,
    unhex,
    when,
)

# Frame layout: a zero magic byte, a 4-byte big-endian schema ID, then the payload.
MAGIC_BYTE = b"\x00"
FRAME_HEADER_BYTES = 5


def add_frame_header(schema_id: Column, payload: Column) -> Column:
    """Prepend the schema registry header to an Avro payload."""
    id_bytes = unhex(lpad(F.hex(schema_id.bitwiseAND(0xFFFFFFFF)), 8, "0"))
    return concat(lit(MAGIC_BYTE), id_bytes, payload)


def has_magic_byte(value: Column) -> Column:
    """Check whether the value starts with the magic byte."""
    return substring(value, 1, 1) == lit(MAGIC_BYTE)


def frame_schema_id(value: Column) -> Column:
    """Extract the unsigned schema ID, or return null if the value is not framed."""
    is_framed = has_magic_byte(value) & (length(value) >= FRAME_HEADER_BYTES)
    return when(is_framed, conv(F.hex(substring(value, 2, 4)), 16, 10).cast("bigint"))


def frame_body(value: Column) -> Column:
    """Return the payload that follows the frame header."""
    return substr(value, lit(FRAME_HEADER_BYTES + 1))

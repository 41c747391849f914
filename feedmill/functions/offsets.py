"""Sets of broker offsets as bitmaps.

A partition's offsets are nearly consecutive, so one 64-bit word represents up to 64 records.
Duplicate reads of a record set the same bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def offset_bitmap_bucket() -> Column:
    """Return the index of the bitmap word containing `msg_offset`, for use as a grouping key."""
    return shiftright("msg_offset", 6).alias("word")


def offset_bitmap_agg() -> Column:
    """Aggregate one bucket's offsets into a bitmap whose `bit_count` is the distinct record count."""
    return expr("bit_or(shiftleft(1L, CAST(msg_offset & 63 AS int)))").alias("bits")

"""Mergeable, bounded-size sketches for approximate aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnotnull, when, xxhash64

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing first so empty strings are counted."""
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _REGISTER_BITS)

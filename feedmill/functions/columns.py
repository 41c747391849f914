"""General-purpose column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    when,
)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_not_null(*names: str) -> Column:
    """Check whether all the named columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced expression tree to support thousands of them."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])


def is_non_empty(text: Column | str) -> Column:
    """Check whether a string is neither null nor empty. Never returns null."""
    return coalesce(octet_length(text) > 0, lit(False))


def length_or_zero(items: Column | str) -> Column:
    """Return the array length, or 0 for null, regardless of ANSI mode."""
    return coalesce(array_size(items), lit(0))


def or_zero(number: Column | str) -> Column:
    """Replace null with 0 in a numeric column."""
    return coalesce(number, lit(0))


def floor_div(number: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the full bigint range."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def map_lookup(key: Column, mapping: Mapping[str | int, int]) -> Column:
    """Look up an integer in a small config mapping, returning null for a missing key."""
    return from_json(lit(json.dumps(mapping)), "map<string, bigint>")[
        key.cast("string")
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown past an expensive expression so downstream filters reuse its result.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse a document once per reference. It cannot push the filter below a generator.
    """
    return explode(array(value))


def keep_last_per_key(entries: Column) -> Column:
    """Deduplicate array entries by `key`, keeping the last occurrence and dropping null keys."""

    def keep_last(items: Column) -> Column:
        def is_last(item: Column, index: Column) -> Column:
            later_keys = F.slice(items["key"], index + 2, array_size(items))
            return ~array_contains(later_keys, item["key"])

        has_unique_keys = array_size(array_distinct(items["key"])) == array_size(items)
        return when(has_unique_keys, items).otherwise(F.filter(items, is_last))

    return let(F.filter(entries, lambda item: item["key"].isNotNull()), keep_last)


def unpivot_cases(
    label_column: str, cases: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Return a generator expression that unpivots a wide row into one row per case, named in `label_column`."""
    rows = [
        struct(
            lit(case).alias(label_column),
            *[value.alias(name) for name, value in values.items()],
        )
        for case, values in cases.items()
    ]
    return inline(array(*rows))

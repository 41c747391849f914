"""Deduplicating appends and upserts whose cost does not grow with the table's history."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, length, lit, pmod, substring, when

from feedmill.scratch import cached
from feedmill.sinks.rewrites import ScanBounds, add_rows, replace_rows
from feedmill.sinks.table import FILE_COLUMN, Table

# The change type column and its values. An update is recorded as a retraction of the
# existing row together with its replacement.
CHANGE_COLUMN = "change"
INSERT = "insert"
RETRACT = "retract"
REPLACE = "replace"

# Receives a batch's changes and its name. Runs before the table commits them, so that a replay
# produces the same changes, and must skip batches it has already processed.
ChangeCallback = Callable[[DataFrame, str | None], None]

_ID_INDEX_NAME = "_ids"
# Numeric ids increase over time, so partitioning by length and first two digits keeps each batch
# within a few id ranges. Within a range, files are sorted by id.
_NUMERIC_ID = r"^[0-9]{6,38}\z"
_NON_NUMERIC_ID_BUCKETS = 8


def append_new_records(
    table: Table,
    rows: DataFrame,
    identity: Sequence[str],
    batch: str | None = None,
    on_changes: ChangeCallback | None = None,
    logged: bool = False,
) -> None:
    """Append distinct rows whose `identity` key is not in the table. If `logged`, also write the change log.

    Duplicates are identical, so only existing rows with the same dates and `ingest_ts` range are compared.
    """
    if table.has(batch):
        return
    with ExitStack() as stack:
        new_df = rows.distinct()
        if not table.is_new():
            candidates = ScanBounds.of(
                stack.enter_context(cached(new_df)), table, "ingest_ts"
            ).locate(table)
            new_df = new_df.join(candidates, list(identity), "left_anti").select(
                *rows.columns
            )
        if on_changes or logged and not table.is_new():
            stack.enter_context(cached(new_df))
        changes = new_df.withColumn(CHANGE_COLUMN, lit(INSERT))
        if on_changes:
            on_changes(changes, batch)
        add_rows(table, new_df, batch, changes=changes if logged else None)


def upsert_by_id(
    table: Table,
    events: DataFrame,
    rank: Column,
    batch: str | None = None,
    on_changes: ChangeCallback | None = None,
    wins: Callable[[Column, Column], Column] = operator.lt,
) -> None:
    """Upsert events with unique ids, replacing a row if `wins(new rank, existing rank)` (default: lower `rank`).

    A narrow index maps each id to every date it was stored under, so events are read only for previously
    seen ids, and only files with replaced rows are rewritten. Changes are logged for downstream streams.
    """
    if table.has(batch):
        return
    if table.is_new() and not on_changes:
        table.write(events, batch)
        return
    with cached(events):
        if table.is_new():
            on_changes(events.withColumn(CHANGE_COLUMN, lit(INSERT)), batch)
            table.write(events, batch)
            return
        index = _get_or_build_id_index(table)
        with cached(_find_existing_rows(table, index, events)) as existing_df:
            joined_df = events.join(
                existing_df.select("id", rank.alias("_rival")), "id", "left"
            )
            change = when(isnull("_rival"), INSERT).when(
                wins(rank, col("_rival")), REPLACE
            )
            with cached(
                joined_df.select(*events.columns, change.alias(CHANGE_COLUMN)).dropna(
                    subset=CHANGE_COLUMN
                )
            ) as upserts:
                replaced = existing_df.join(upserts, "id", "left_semi")
                changes = upserts.unionByName(
                    replaced.drop(FILE_COLUMN).withColumn(CHANGE_COLUMN, lit(RETRACT)),
                    True,
                )
                if on_changes:
                    on_changes(changes, batch)
                # Write the index first: it may have extra entries, but must cover every row in the table.
                add_rows(index, _entries(upserts), order=["id"])
                replace_rows(
                    table,
                    replaced,
                    upserts.drop(CHANGE_COLUMN),
                    ["id"],
                    batch,
                    changes=changes,
                )


def _get_or_build_id_index(table: Table) -> Table:
    """Return the table's id index, building it lazily when a second write first needs it."""
    index = table.hidden(_ID_INDEX_NAME, "id_range")
    if not index.has("initial") and index.is_new():
        add_rows(index, _entries(table.read()), "initial", ["id"])
    return index


def _entries(events: DataFrame) -> DataFrame:
    range_bucket = when(
        col("id").rlike(_NUMERIC_ID),
        100 * length("id") + substring("id", 1, 2).cast("int"),
    )
    hash_bucket = pmod(F.hash("id"), lit(_NON_NUMERIC_ID_BUCKETS))
    return events.select(
        "id", "date", range_bucket.otherwise(hash_bucket).alias("id_range")
    )


def _find_existing_rows(table: Table, index: Table, events: DataFrame) -> DataFrame:
    index_matches = (
        ScanBounds.of(_entries(events), index, "id")
        .locate(index)
        .join(events, "id", "left_semi")
    )
    return (
        ScanBounds.of(index_matches, table, "id")
        .locate(table)
        .join(events, "id", "left_semi")
    )

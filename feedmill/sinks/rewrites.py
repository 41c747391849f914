"""Changing some rows of a table at the cost of the files that hold them.

Files are kept in the order of their keys, so Parquet's statistics lead a batch to the few that
concern it. All others stay as they are.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, timestamp_micros, unix_micros
from pyspark.sql.types import TimestampType

from feedmill.functions.columns import any_of
from feedmill.operators.joins import filter_by_key_presence
from feedmill.sinks.table import FILE_COLUMN, Partition, Table

# A partition that has gathered this many small files gets them merged, which changes no row.
MERGE_AT = 16
SMALL_FILE_BYTES = 16 << 20


class ScanBounds(NamedTuple):
    """The partitions that some rows fall into, and a condition on one column that they all pass."""

    partitions: set[Partition]
    condition: Column

    @classmethod
    def of(cls, rows: DataFrame, table: Table, column: str) -> ScanBounds:
        """The column's range in each partition of the table that the rows would fall into."""
        is_time = isinstance(rows.schema[column].dataType, TimestampType)
        value = unix_micros(column) if is_time else col(column)
        partition = col(table.partition_by) if table.partition_by else lit(None)
        ranges = (
            rows.groupBy(partition.cast("string"))
            .agg(F.min(value), F.max(value))
            .collect()
        )

        def literal(bound: object) -> Column:
            return timestamp_micros(lit(bound)) if is_time else lit(bound)

        within = [
            col(column).between(literal(low), literal(high))
            for _, low, high in ranges
            if low is not None
        ]
        return cls(
            {partition for partition, _, _ in ranges}, any_of([isnull(column), *within])
        )

    def locate(self, table: Table) -> DataFrame:
        """The table's rows within the extent, with their files."""
        return table.locate(self.partitions).filter(self.condition)


def replace_rows(
    table: Table,
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    batch: str | None = None,
    order: Sequence[str] = (),
    changes: DataFrame | None = None,
) -> None:
    """Replace the `old` rows, which come from `Table.locate`, with `new` ones.

    Within a partition, `old` must hold all stored rows of its `keys`.
    """
    files = [name for (name,) in old.select(FILE_COLUMN).distinct().collect()]
    if files:
        scope = list(dict.fromkeys([*keys, *_partition_columns(table)]))
        new = new.unionByName(
            filter_by_key_presence(table.scan(files), old, scope, wanted=False),
            allowMissingColumns=True,
        )
    add_rows(table, new, batch, order, changes, files)


def add_rows(
    table: Table,
    rows: DataFrame,
    batch: str | None = None,
    order: Sequence[str] = (),
    changes: DataFrame | None = None,
    outgoing: Collection[str] = (),
) -> None:
    """Write rows, sorted into files if an `order` is given, and keep their partitions' files few."""
    arranged = rows.orderBy(*_partition_columns(table), *order) if order else rows
    partitions = table.write(arranged, batch, outgoing, changes=changes)
    listed = (table.files([partition]).items() for partition in partitions)
    small = [
        {name: size for name, size in files if size < SMALL_FILE_BYTES}
        for files in listed
    ]
    if crowded := [files for files in small if len(files) >= MERGE_AT]:
        merged = reduce(
            DataFrame.union,
            [_coalesce_small_files(table, files, order) for files in crowded],
        )
        table.write(merged, outgoing=[name for files in crowded for name in files])


def _coalesce_small_files(
    table: Table, files: Mapping[str, int], order: Sequence[str]
) -> DataFrame:
    """The rows of one partition's small files, in so few tasks that their new files are not small."""
    rows = table.scan(files)
    tasks = max(1, sum(files.values()) // (2 * SMALL_FILE_BYTES))
    if not order:
        return rows.coalesce(tasks)
    return rows.repartitionByRange(tasks, *order).sortWithinPartitions(
        *_partition_columns(table), *order
    )


def _partition_columns(table: Table) -> list[str]:
    return [table.partition_by] if table.partition_by else []

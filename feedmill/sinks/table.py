"""A plain Parquet table with exactly-once batch writes, implemented by staging and swapping files.

    events/date=2025-03-01/part-00000.parquet    current rows only, readable by any Parquet reader
    events/_staging/...                          in-progress writes
    events/_swapping/<batch>                     a committed write whose files are being moved into place
    events/_batches/<batch>                      an empty commit marker, used to detect replayed batches
    events/_replaced/...                         replaced files from earlier runs
    events/_changes/...                          change log of event tables: rows added and removed per batch

Parquet readers skip names that begin with an underscore. The rename to `_swapping` is the commit point:
a job that stops before it leaves the table unchanged. After it, the next writer completes any pending
swap, and `read` treats the swap as already applied. Requires atomic renames and a single writer.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterable
from itertools import groupby
from posixpath import basename, dirname

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, nullif, regexp_extract, substring_index
from pyspark.sql.types import StructType

from feedmill.sinks.files import Folder
from feedmill.sinks.parquet import write_parquet

CHANGES, REPLACED = "_changes", "_replaced"
# Column added by `locate` that holds each row's source file.
FILE_COLUMN = "_file"

_STAGING = "_staging"
_SWAPPING = "_swapping"
_BATCHES = "_batches"
_LAYOUT = "_layout.json"
_OUTGOING = "_outgoing.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A stream only replays its last batch, so a long-running job can delete its older commit markers.
_MARKS_KEPT = 1000

# A partition column value, as a string.
Partition = str | None


class ConcurrentWriteError(RuntimeError):
    """Another writer replaced a file that was being rewritten; committing would have duplicated its rows."""


class Table:
    """A Parquet table at `path`, optionally partitioned by a single column.

    Writes are idempotent per `batch` name: a second write with the same name is a no-op.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = "date"
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.folder = Folder(spark, path)
        self._schema: StructType | None = None
        self._hidden: dict[str, Table] = {}
        self._own_files: set[str] = set()
        self._own_marks: deque[str] = deque()

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> Table | None:
        """Return the table at `path`, or None if missing or plain Parquet. Raise if its first write is incomplete."""
        table = cls(spark, path)
        if table.is_new() and not table.folder.exists(_STAGING):
            return None
        table.partition_by = table._layout()["partition_by"]
        return table

    def hidden(self, name: str, partition_by: str | None) -> Table:
        """Return a nested table for internal state, stored under a name that Parquet readers skip."""
        if name not in self._hidden:
            self._hidden[name] = Table(self.spark, f"{self.path}/{name}", partition_by)
        return self._hidden[name]

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return not self.folder.exists(_LAYOUT)

    def has(self, batch: str | None) -> bool:
        """Complete pending swaps and return whether `batch` is committed. Writers call this first."""
        self._complete_swaps()
        return batch is not None and self.folder.exists(f"{_BATCHES}/{batch}")

    @property
    def partitions(self) -> set[Partition]:
        """The partitions that have been written."""
        return set(
            map(_parse_partition_value, self.folder.glob(f"{self.partition_by}=*"))
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions (default: all). Consume the result before a later write replaces its files."""
        if self.folder.glob(f"{_SWAPPING}/*"):
            files, _ = self.snapshot()
            return self.scan(
                name
                for name in files
                if partitions is None or _parse_partition_value(name) in partitions
            )
        return (
            self._reader().parquet(*self._paths(partitions)).select(*self.schema.names)
        )

    def locate(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Like `read`, but add each row's source file as `FILE_COLUMN`. For writers only."""
        self._complete_swaps()
        name = substring_index(
            "_metadata.file_path", "/", -2 if self.partition_by else -1
        )
        return (
            self._reader()
            .parquet(*self._paths(partitions))
            .select(*self.schema.names, name.alias(FILE_COLUMN))
        )

    def files(self, partitions: Collection[Partition] | None = None) -> dict[str, int]:
        """Map each data file in the given partitions (default: all) to its size. For writers only."""
        self._complete_swaps()
        return {
            name: size
            for glob in self._patterns(partitions)
            for name, size in self.folder.glob(glob).items()
        }

    def scan(self, files: Iterable[str]) -> DataFrame:
        """Read the given data files of this table."""
        df = self._reader().parquet(
            *[f"{self.path}/{name}" for name in files], recursiveFileLookup=True
        )
        if not self.partition_by:
            return df
        value = nullif(
            regexp_extract("_metadata.file_path", "=([^/=]*)/[^/]*$", 1),
            lit(_NULL_PARTITION),
        )
        return df.withColumn(
            self.partition_by, value.cast(self.schema[self.partition_by].dataType)
        )

    def snapshot(self) -> tuple[list[str], str]:
        """Return a consistent listing of the data files and the name of the last `CHANGES` file they reflect."""
        previous, current = None, self._as_if_swapped()
        while current != previous:
            previous, current = current, self._as_if_swapped()
        return current

    @property
    def schema(self) -> StructType:
        """The table schema, as set by the first write."""
        self._schema = self._schema or StructType.fromJson(self._layout()["schema"])
        return self._schema

    def append(
        self, df: DataFrame, batch: str | None = None, rebalance: bool = True
    ) -> None:
        """Append rows. See `write_parquet` for when to disable `rebalance`."""
        self.write(df, batch, rebalance=rebalance)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        batch: str | None = None,
    ) -> None:
        """Overwrite the given partitions (default: all) with `df`."""
        self.write(df, batch, self.files(partitions), rebalance=True)

    def write(
        self,
        df: DataFrame,
        batch: str | None = None,
        outgoing: Collection[str] = (),
        rebalance: bool = False,
        changes: DataFrame | None = None,
        inspect: Callable[[Folder], None] | None = None,
    ) -> set[Partition]:
        """Replace the `outgoing` files with `df` and return the partitions that received new files.

        `changes` are written to the change log for downstream streams. `inspect` is called with the
        staging directory and can raise to abort the write, leaving the table unchanged.
        """
        batch = batch or uuid.uuid4().hex
        if self.has(batch):
            return set()
        staging_dir = f"{_STAGING}/{uuid.uuid4().hex}"
        write_parquet(df, f"{self.path}/{staging_dir}", self.partition_by, rebalance)
        if inspect:
            inspect(Folder(self.spark, f"{self.path}/{staging_dir}"))
        if self.is_new():
            layout = {
                "partition_by": self.partition_by,
                "schema": df.schema.jsonValue(),
            }
            self.folder.create_text(f"{staging_dir}/{_LAYOUT}", [json.dumps(layout)])
        elif changes is not None:
            changes.write.parquet(
                f"{self.path}/{staging_dir}/{CHANGES}/{time.time_ns():020d}"
            )
        if outgoing:
            if not all(map(self.folder.exists, outgoing)):
                raise ConcurrentWriteError(
                    f"{self.path} changed while it was being rewritten"
                )
            self.folder.create_text(
                f"{staging_dir}/{_OUTGOING}", [json.dumps(sorted(outgoing))]
            )

        new_files = [
            name.removeprefix(f"{staging_dir}/") for name in self._staged(staging_dir)
        ]
        self._own_files.update(new_files)
        self.folder.publish(staging_dir, f"{_SWAPPING}/{batch}")
        self._complete_swaps()
        self._own_marks.append(batch)
        if len(self._own_marks) > _MARKS_KEPT:
            self.folder.remove(f"{_BATCHES}/{self._own_marks.popleft()}")
        return set(map(_parse_partition_value, new_files))

    def _complete_swaps(self) -> None:
        """Finish applying committed writes. Replaced files are deleted only if this instance wrote them."""
        for swap_dir in self.folder.glob(f"{_SWAPPING}/*"):
            for name in filter(self.folder.exists, self._outgoing(swap_dir)):
                if name in self._own_files:
                    self.folder.remove(name)
                    self._own_files.remove(name)
                else:
                    self.folder.publish(name, f"{REPLACED}/{name}")
            for source_dir, files in groupby(self._staged(swap_dir), dirname):
                is_new_partition = self.partition_by and not self.folder.exists(
                    basename(source_dir)
                )
                for name in [source_dir] if is_new_partition else files:
                    self.folder.publish(name, name.removeprefix(f"{swap_dir}/"))
            for name in self.folder.glob(f"{swap_dir}/{CHANGES}/*/*.parquet"):
                self.folder.publish(name, f"{CHANGES}/{_change_log_file_name(name)}")
            if self.folder.exists(f"{swap_dir}/{_LAYOUT}"):
                self.folder.publish(f"{swap_dir}/{_LAYOUT}", _LAYOUT)
            self.folder.publish(swap_dir, swap_dir.replace(_SWAPPING, _BATCHES, 1))

    def _as_if_swapped(self) -> tuple[list[str], str]:
        files = set(self.folder.glob(*self._patterns(None)))
        change_files = [
            name.removeprefix(f"{CHANGES}/")
            for name in self.folder.glob(f"{CHANGES}/*.parquet")
        ]
        for swap_dir in self.folder.glob(f"{_SWAPPING}/*"):
            files = files.union(self._staged(swap_dir)).difference(
                self._outgoing(swap_dir)
            )
            change_files += map(
                _change_log_file_name,
                self.folder.glob(f"{swap_dir}/{CHANGES}/*/*.parquet"),
            )
        return sorted(files), max(change_files, default="")

    def _staged(self, staging_dir: str) -> list[str]:
        return list(self.folder.glob(f"{staging_dir}/{self._patterns(None)[0]}"))

    def _outgoing(self, swap_dir: str) -> list[str]:
        manifest = f"{swap_dir}/{_OUTGOING}"
        return (
            json.loads(self.folder.read_text(manifest))
            if self.folder.exists(manifest)
            else []
        )

    def _patterns(self, partitions: Collection[Partition] | None) -> list[str]:
        if not self.partition_by:
            return ["*.parquet"]
        return [
            f"{self._folder_of(value)}/*.parquet"
            for value in (["*"] if partitions is None else partitions)
        ]

    def _paths(self, partitions: Collection[Partition] | None) -> list[str]:
        if partitions is None or not self.partition_by:
            return [self.path]
        return [
            f"{self.path}/{name}"
            for name in map(self._folder_of, partitions)
            if self.folder.exists(name)
        ]

    def _folder_of(self, value: Partition) -> str:
        return f"{self.partition_by}={value or _NULL_PARTITION}"

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self.schema).option("basePath", self.path)

    def _layout(self) -> dict:
        if self.is_new():
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return json.loads(self.folder.read_text(_LAYOUT))


def _parse_partition_value(name: str) -> Partition:
    value = (
        name.rpartition("=")[2].partition("/")[0] if "=" in name else _NULL_PARTITION
    )
    return None if value == _NULL_PARTITION else value


def _change_log_file_name(staged: str) -> str:
    """Prefix a change log file's name with its write timestamp, so that names sort chronologically."""
    return "-".join(staged.split("/")[-2:])

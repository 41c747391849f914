"""Streaming reads with explicit schemas and a read limit per micro-batch."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, timestamp_millis, xxhash64

from feedmill import schemas
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.sinks.files import Folder
from feedmill.sinks.table import CHANGES, Table
from feedmill.sinks.upserts import CHANGE_COLUMN, INSERT
from feedmill.sources import kafka
from feedmill.sources.tables import table_path, with_partition_offsets

EARLIEST, LATEST = START_POSITIONS = ("earliest", "latest")

# Session config key that limits the files per micro-batch in the built-in queries.
MAX_FILES_SETTING = "spark.feedmill.maxFilesPerBatch"

_FIRST_START = "first_start_millis"
_FIRST_ROWS = "first_rows"
_LAST_CHANGE = "_last_change"


@dataclass(frozen=True)
class Intake:
    """The maximum input per micro-batch, used to apply backpressure.

    File sources are limited by `max_files` if set, otherwise by `max_bytes`; Kafka by `max_records`.
    """

    max_bytes: int | None = 64 * 2**30
    max_files: int | None = None
    max_records: int = 50_000_000

    @classmethod
    def of(cls, spark: SparkSession) -> Intake:
        """Return the default limits, with `max_files` taken from the session config if set."""
        return cls(max_files=int(spark.conf.get(MAX_FILES_SETTING, "0")) or None)

    @property
    def file_options(self) -> dict[str, int]:
        """The limit expressed as Spark file source options."""
        if self.max_files:
            return {"maxFilesPerTrigger": self.max_files}
        return {"maxBytesPerTrigger": self.max_bytes} if self.max_bytes else {}


DEFAULT_READ_LIMIT = Intake()
# For stages that sort their input and therefore need all available files in one batch.
NO_BYTE_LIMIT = Intake(max_bytes=None)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, limit: Intake = DEFAULT_READ_LIMIT
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or stream a single file."""
    if Folder(spark, path).is_file():
        # The file source requires a directory or glob, so wrap the file name in a glob that matches only it.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return spark.readStream.schema(schema).options(**limit.file_options).parquet(path)


def stream_appended_rows(
    table: Table,
    schema: str,
    limit: Intake = DEFAULT_READ_LIMIT,
    compactable: bool = False,
) -> DataFrame:
    """Stream an append-only table, without its partition column.

    If `compactable`, missing files are skipped and their rows are read from the compacted files,
    which may produce duplicates. Otherwise a missing file is an error.
    """
    table.folder.make()
    reader = table.spark.readStream.schema(schema).options(
        **limit.file_options, ignoreMissingFiles=compactable
    )
    return reader.parquet(table.path, recursiveFileLookup=True)


def stream_changes(
    table: Table, schema: str, checkpoint: str, limit: Intake = DEFAULT_READ_LIMIT
) -> DataFrame:
    """Stream an event table's current rows as inserts, then its change log. Compaction emits no changes.

    The initial snapshot is copied into the `checkpoint` directory, so the stream does not depend
    on files that the table's writer may replace, or on changes logged before it started.
    """
    spark = table.spark
    state = Folder(table.spark, checkpoint)
    if not state.exists(_FIRST_ROWS):
        staging_dir, (files, last_change) = (
            f"_draft-{uuid.uuid4().hex}",
            table.snapshot(),
        )
        table.scan(files).withColumn(CHANGE_COLUMN, lit(INSERT)).write.parquet(
            f"{state.path}/{staging_dir}"
        )
        state.create_text(f"{staging_dir}/{_LAST_CHANGE}", [last_change])
        state.publish(staging_dir, _FIRST_ROWS)
    table.folder.make(CHANGES)
    snapshot, changes = (
        stream_parquet(spark, path, f"{schema}, {CHANGE_COLUMN} string", limit)
        for path in (f"{state.path}/{_FIRST_ROWS}", f"{table.path}/{CHANGES}")
    )
    is_after_snapshot = col("_metadata.file_name") > state.read_text(
        f"{_FIRST_ROWS}/{_LAST_CHANGE}"
    )
    return snapshot.union(changes.filter(is_after_snapshot).select(*snapshot.columns))


def stream_events(
    spark: SparkSession, path: str, checkpoint: str, limit: Intake = DEFAULT_READ_LIMIT
) -> DataFrame:
    """Stream events from a feedmill table via `stream_changes`, or from a plain Parquet directory."""
    if table := Table.find(spark, path):
        return stream_changes(table, schemas.EVENT_SCHEMA, checkpoint, limit)
    return stream_parquet(spark, path, schemas.EVENT_SCHEMA, limit)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, limit: Intake | None = None
) -> DataFrame:
    """Stream an input table, using the session's read limit by default."""
    return stream_parquet(
        spark,
        table_path(data_dir, name),
        schemas.TABLE_SCHEMAS[name],
        limit or Intake.of(spark),
    )


def stream_records(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    topics: Topics = DEFAULT_TOPICS,
    start: str = EARLIEST,
    limit: Intake = DEFAULT_READ_LIMIT,
) -> DataFrame:
    """Stream broker records from `kafka://host:port`, a log landing directory, or a Parquet topic sink.

    Starting at "latest" skips data that existed when the job first ran with this checkpoint. For Kafka,
    `start` also accepts JSON offsets.
    """
    servers = kafka.parse_bootstrap_servers(source)
    if servers:
        return kafka.stream_topics(
            spark, servers, topics.pattern, start, limit.max_records
        )
    if table := Table.find(spark, source):
        records = with_partition_offsets(
            stream_appended_rows(table, schemas.RECORD_SCHEMA, limit, compactable=True)
        )
    else:
        records = stream_parquet(spark, source, schemas.RECORD_SCHEMA, limit)
    if start != LATEST:
        return records
    state = Folder(spark, checkpoint)
    if not state.exists(_FIRST_START):
        state.create_text(_FIRST_START, [str(time.time_ns() // 1_000_000)])
    first_start_ts = timestamp_millis(lit(int(state.read_text(_FIRST_START))))
    return records.filter(col("_metadata.file_modification_time") >= first_start_ts)


def stream_response_files(
    spark: SparkSession, path: str, limit: Intake = DEFAULT_READ_LIMIT
) -> DataFrame:
    """Stream raw feed responses as poll records. Expects one file per response and one subdirectory per poller."""
    reader = spark.readStream.options(**limit.file_options)
    file_path = col("_metadata.file_path")
    return reader.text(path, wholetext=True, recursiveFileLookup=True).select(
        xxhash64(file_path).alias("poll_id"),
        xxhash64(regexp_replace(file_path, "[^/]*$", "")).alias("poller_id"),
        col("_metadata.file_modification_time").alias("polled_at"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )

"""Start and supervise groups of streaming queries, each with its own checkpoint."""

from __future__ import annotations

import json
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from feedmill.session import partitions_fitted
from feedmill.sinks.upserts import CHANGE_COLUMN, INSERT

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_POLL_INTERVAL_SECONDS = 1

ProgressHandler = Callable[[list[dict]], None]


@dataclass(frozen=True)
class Job:
    """A streaming query definition, without its checkpoint location and trigger.

    If the query terminates without ever receiving input, `create_outputs` creates empty outputs.
    """

    name: str
    spark: SparkSession
    writer: DataStreamWriter
    create_outputs: Callable[[], None] | None = None


def create_foreach_batch_job(
    name: str, stream: DataFrame, process: Callable[[DataFrame, str], None]
) -> Job:
    """Create a job that passes each micro-batch to `process`, with an ID that is stable across replays."""

    def handle_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # The query ID and the batch numbering both last for the lifetime of the checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        process(batch_df, f"{query_id[:8]}-{epoch_id}")

    def create_outputs() -> None:
        process(
            stream.sparkSession.createDataFrame([], stream.schema).limit(0), "empty"
        )

    return Job(
        name,
        stream.sparkSession,
        stream.writeStream.foreachBatch(handle_batch),
        create_outputs,
    )


def create_parquet_job(name: str, stream: DataFrame, path: str) -> Job:
    """Create a job that appends a stream to date-partitioned Parquet using Spark's exactly-once file sink."""
    writer = stream.writeStream.format("parquet").outputMode("append")
    return Job(
        name, stream.sparkSession, writer.partitionBy("date").option("path", path)
    )


def run_concurrently(spark: SparkSession, steps: Sequence[Callable[[], None]]) -> None:
    """Run independent steps of a micro-batch concurrently, waiting for all before returning or raising."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()


class View(ABC):
    """A stored result that is updated incrementally from a stream, one micro-batch at a time.

    When reading an event table's change feed, a view with `takes_corrections` receives every change
    type in `CHANGE_COLUMN`. Other views receive only inserts: the first version they see of each ID.
    """

    takes_corrections = False

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns that `process` needs.

        Spark cannot prune a scan from inside `foreachBatch`, so this step is applied to the stream.
        """
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        """Process one micro-batch of prepared rows. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the view."""

    def job(self, name: str, stream: DataFrame) -> Job:
        """Create the streaming job that updates this view."""
        if CHANGE_COLUMN in stream.columns and not self.takes_corrections:
            stream = stream.filter(col(CHANGE_COLUMN) == INSERT).drop(CHANGE_COLUMN)
        return create_foreach_batch_job(name, self.prepare(stream), self.process)


@dataclass(frozen=True)
class Runner:
    """Runs jobs, checkpointing each to `<checkpoint>/<job name>`.

    With `interval_seconds`, jobs run until one fails. Without it, they process the available data in
    bounded batches and stop. `on_progress` receives Spark's progress reports for completed batches.
    """

    checkpoint: str
    interval_seconds: float | None = None
    on_progress: ProgressHandler | None = None

    def run(self, *stages: Sequence[Job]) -> None:
        """Run stages of jobs, where later stages read the output of earlier ones. Any failure stops all jobs.

        In both trigger modes, a stage drains its backlog before the next one starts.
        """
        if self.interval_seconds is None:
            for stage in stages:
                self._supervise(stage)
        else:
            Runner(self.checkpoint, None, self.on_progress).run(*stages[:-1])
            self._supervise([job for stage in stages for job in stage])

    def _start(self, job: Job) -> StreamingQuery:
        if self.interval_seconds is None:
            writer = job.writer.trigger(availableNow=True)
        else:
            writer = job.writer.trigger(
                processingTime=f"{self.interval_seconds} seconds"
            )
        # Query names must be unique within the session, which may run the same job for several outputs.
        writer = writer.queryName(
            f"{job.name}-{zlib.crc32(self.checkpoint.encode()):08x}"
        )
        with partitions_fitted(job.spark):
            return writer.option(
                "checkpointLocation", f"{self.checkpoint}/{job.name}"
            ).start()

    def _supervise(self, jobs: Sequence[Job]) -> None:
        queries: dict[str, StreamingQuery] = {}
        try:
            for job in jobs:
                queries[job.name] = self._start(job)
            self._await(queries)
        finally:
            for query in queries.values():
                query.stop()
        for job in jobs:
            if job.create_outputs and not _has_had_input(queries[job.name]):
                job.create_outputs()

    def _await(self, active_queries: dict[str, StreamingQuery]) -> None:
        """Poll the queries round-robin until all terminate, so any failure is raised within a second."""
        last_reported_batch: dict[str, int] = {}
        while active_queries:
            timeout = _POLL_INTERVAL_SECONDS / len(active_queries)
            terminated = [
                name
                for name, query in active_queries.items()
                if query.awaitTermination(timeout)
            ]
            self._report(active_queries, last_reported_batch)
            active_queries = {
                name: query
                for name, query in active_queries.items()
                if name not in terminated
            }

    def _report(
        self, queries: dict[str, StreamingQuery], last_reported_batch: dict[str, int]
    ) -> None:
        if not self.on_progress:
            return
        new_reports = []
        for name, query in queries.items():
            for progress in query.recentProgress:
                if _ran_batch(progress) and progress.batchId > last_reported_batch.get(
                    name, -1
                ):
                    last_reported_batch[name] = progress.batchId
                    new_reports.append({**json.loads(progress.json), "name": name})
        if new_reports:
            self.on_progress(new_reports)


def _ran_batch(progress: StreamingQueryProgress) -> bool:
    """Return whether the progress report is for an executed batch.

    Idle queries also report progress, using the ID of the next batch.
    """
    return "addBatch" in progress.durationMs


def _has_had_input(query: StreamingQuery) -> bool:
    """Return whether the query has executed a batch, in this run or before a restart."""
    progress = query.lastProgress
    return progress is not None and (progress.batchId > 0 or _ran_batch(progress))

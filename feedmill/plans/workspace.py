"""An isolated scratch directory for a single run of a query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions.times import DAY
from feedmill.functions.topics import DEFAULT_TOPICS
from feedmill.scratch import scratch_folder
from feedmill.sinks.parquet import write_parquet
from feedmill.sinks.table import Table
from feedmill.sinks.topics import ParquetTopicSink
from feedmill.sources.streams import Intake
from feedmill.streaming.ordering import in_arrival_order
from feedmill.streaming.runner import Job, Runner, View, create_parquet_job


class Workspace:
    """The `output` and `checkpoint` directories for one run, under the session's shared scratch directory."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._name = name
        self.root = scratch_folder(spark, name)
        self.output = f"{self.root}/output"
        self.checkpoint = f"{self.root}/checkpoint"

    def table(self, name: str, partition_by: str | None = "date") -> Table:
        """Return a new table in the output directory."""
        return Table(self._spark, f"{self.output}/{name}", partition_by)

    def topics(self) -> ParquetTopicSink:
        """Return a new Parquet topic sink in the output directory."""
        return ParquetTopicSink(self._spark, f"{self.output}/topics")

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = "date",
        rebalance: bool = True,
    ) -> DataFrame:
        """Write the DataFrame with `write_parquet` and read it back."""
        write_parquet(df, f"{self.output}/{name}", partition_by, rebalance)
        return self._read_back(df, f"{self.output}/{name}")

    def run(self, *stages: Sequence[Job]) -> None:
        """Run streaming jobs until all available input is processed."""
        Runner(self.checkpoint).run(*stages)

    def maintain(self, view: View, stream: DataFrame) -> DataFrame:
        """Update the materialized view from the entire stream and return its contents."""
        self.run([view.job(self._name, stream)])
        return view.read()

    def in_arrival_order(
        self, backlog: DataFrame, period: int = DAY, clock: str = "event_ts"
    ) -> DataFrame:
        """Sort the backlog with `ordering.in_arrival_order` and replay it using the session's read limit."""
        sort_job, ordered_stream = in_arrival_order(
            backlog, f"{self.root}/arrivals", Intake.of(self._spark), period, clock
        )
        self.run([sort_job])
        return ordered_stream

    def append_all(self, stream: DataFrame) -> DataFrame:
        """Append the entire stream to the output directory and return the stored rows."""
        self.run([create_parquet_job(self._name, stream, self.output)])
        return self._read_back(stream, self.output)

    def _read_back(self, source_df: DataFrame, path: str) -> DataFrame:
        return (
            self._spark.read.schema(source_df.schema.toDDL())
            .parquet(path)
            .select(*source_df.columns)
        )


def delivered(sink: ParquetTopicSink) -> DataFrame:
    """Return the published records, excluding dead-letter records."""
    return sink.read().filter(~DEFAULT_TOPICS.is_dead_letter())

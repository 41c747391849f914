"""Drain a stopped consumer's backlog, starting from its committed offsets."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    desc,
    greatest,
    length,
    lit,
)

from feedmill.functions.columns import any_of, or_zero
from feedmill.functions.times import utc_date
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.operators.ranking import first_per_group
from feedmill.schemas import PARTITION_KEY, RECORD_KEY
from feedmill.scratch import materialize
from feedmill.sinks.table import Table
from feedmill.sinks.totals import RunningTotals
from feedmill.sinks.upserts import append_new_records
from feedmill.streaming.runner import Job, create_foreach_batch_job


class BacklogExporter:
    """Copies each record that `consumer` has not read to `<output>/records` exactly once.

    `committed_offsets` has the schema of the `consumer_offsets` table. The latest commit is used, even
    if it rewinds the offset. A partition with no commit is read from its earliest offset.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        committed_offsets: DataFrame,
        consumer: str,
        topics: Topics = DEFAULT_TOPICS,
    ) -> None:
        self.records = Table(spark, f"{output}/records")
        self.positions = Table(spark, f"{output}/positions", partition_by=None)
        aggregations = {"lowest": "min", "highest": "max"}
        self._extents = RunningTotals(
            spark, f"{output}/extents", aggregations, partition_by=None
        )
        consumer_commits = committed_offsets.filter(col("consumer") == consumer)
        latest_commits = first_per_group(
            consumer_commits, PARTITION_KEY, [desc("committed_at"), desc("next_offset")]
        )
        self._saved = materialize(
            latest_commits.select(*PARTITION_KEY, col("next_offset").alias("saved"))
        )
        # Safe to collect: a broker has at most thousands of partitions, regardless of log size.
        self.starts = {
            (topic, partition): offset
            for topic, partition, offset in self._saved.collect()
        }
        self._consumer = consumer
        self._topics = topics

    def jobs(self, records: DataFrame) -> list[Job]:
        """Return a job that copies unread records, and one that reads only offsets to report every partition."""
        records = records.filter(self._topics.is_event_topic())
        return [
            create_foreach_batch_job("unread", self.unread(records), self._copy),
            create_foreach_batch_job(
                "extents", records.select(*RECORD_KEY), self._note_extents
            ),
        ]

    def unread(self, records: DataFrame) -> DataFrame:
        """Return the records at or after the committed offsets, using a predicate that can be pushed down."""
        offsets_by_topic = defaultdict(list)
        for (topic, partition), start_offset in sorted(self.starts.items()):
            offsets_by_topic[topic].append((partition, start_offset))
        already_consumed = [
            (col("topic") == topic) & _is_before_start_offset(start_offsets)
            for topic, start_offsets in offsets_by_topic.items()
        ]
        return records.filter(~any_of(already_consumed))

    def save_positions(self) -> None:
        """Append the new offsets to `<output>/positions` so a later run can resume from them.

        Call this only after the backlog is drained: until then, lower offsets may still be unread.
        """
        offsets = self._offsets().select(
            lit(self._consumer).alias("consumer"),
            *PARTITION_KEY,
            "next_offset",
            current_timestamp().alias("committed_at"),
        )
        self.positions.append(offsets)

    def read(self) -> DataFrame:
        """Return the start offset, records and bytes read, and next offset for each partition."""
        partition_stats = (
            self.records.read()
            .groupBy(*PARTITION_KEY)
            .agg(count("*").alias("records"), F.sum(length("msg_value")).alias("bytes"))
        )
        return (
            self._offsets()
            .join(partition_stats, list(PARTITION_KEY), "left")
            .select(
                *PARTITION_KEY,
                "start_offset",
                or_zero("records").alias("records_read"),
                or_zero("bytes").alias("bytes_read"),
                "next_offset",
            )
        )

    def _copy(self, batch_df: DataFrame, batch_id: str) -> None:
        append_new_records(
            self.records,
            batch_df.withColumn("date", utc_date("ingest_ts")),
            RECORD_KEY,
            batch_id,
        )

    def _note_extents(self, batch_df: DataFrame, batch_id: str) -> None:
        offset_bounds = F.min("msg_offset").alias("lowest"), F.max("msg_offset").alias(
            "highest"
        )
        self._extents.add(
            batch_df.groupBy(*PARTITION_KEY).agg(*offset_bounds), batch_id
        )

    def _offsets(self) -> DataFrame:
        partitions = self._extents.read().join(self._saved, list(PARTITION_KEY), "left")
        return partitions.select(
            *PARTITION_KEY,
            coalesce("saved", "lowest").alias("start_offset"),
            greatest("saved", col("highest") + 1).alias("next_offset"),
        )


def _is_before_start_offset(start_offsets: list[tuple[int, int]]) -> Column:
    """Build a predicate that matches records before their partition's start offset.

    The predicate is a binary search, so the `(partition, start_offset)` pairs must be sorted.
    """
    partition, start_offset = start_offsets[mid := len(start_offsets) // 2]
    partition_col = col("partition_no")
    if len(start_offsets) == 1:
        return (partition_col == partition) & (col("msg_offset") < start_offset)
    return (
        (partition_col < partition) & _is_before_start_offset(start_offsets[:mid])
    ) | ((partition_col >= partition) & _is_before_start_offset(start_offsets[mid:]))

"""Queries that ingest the broker log into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sha2

from feedmill.functions.times import HOUR
from feedmill.jobs.publishing import quarantine
from feedmill.operators.events import filter_valid, commit_count, parse_records
from feedmill.operators.metrics import TYPES_1H
from feedmill.operators.records import record_bytes
from feedmill.operators.scoring import Lexicon
from feedmill.plans.workspace import Workspace, delivered
from feedmill.schemas import RECORD_KEY
from feedmill.sinks.topics import ValidatingTopicSink
from feedmill.sources.registry import SchemaRegistry
from feedmill.sources.streams import NO_BYTE_LIMIT, Intake, stream_table
from feedmill.sources.tables import read_table
from feedmill.streaming.consumer import ClosedMetricsConsumer, MetricsConsumer
from feedmill.streaming.ingest import DistinctEvents, EventIngest, MixedFormatLog
from feedmill.streaming.ordering import in_arrival_order
from feedmill.streaming.progress import ProgressLog, observe_rejects
from feedmill.streaming.relay import Relay
from feedmill.streaming.resume import BacklogExporter
from feedmill.streaming.runner import Runner
from feedmill.streaming.watermarked import ClosedWindowTable, deduplicate_within_horizon


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, validate and deduplicate event-topic records into the event table.

    For each id, keeps the record that reached the broker first. Records with malformed JSON, a missing id
    or an invalid timestamp go to a dead-letter table. Returns the stored events with `commit_count` in
    place of the commits array.
    """
    workspace = Workspace(spark, "ingest_events")
    events = workspace.maintain(
        EventIngest(spark, workspace.output),
        stream_table(spark, data_dir, "topic_records"),
    )
    num_commits = commit_count().alias("commit_count")
    return events.select(
        "id",
        "type",
        "actor_login",
        "repo_name",
        num_commits,
        "event_ts",
        "date",
        "ingest_ts",
    )


def consume_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full consumer pipeline on raw records and return the union of its six metrics.

    The metrics are hourly events by repository, hourly and daily events by type, daily events by time zone,
    and hourly commits by repository and by sentiment. Each record is counted once, even if it is read twice
    or arrives days late. Also writes a span log.
    """
    workspace = Workspace(spark, "consume_metrics")
    consumer = MetricsConsumer(
        spark,
        workspace.output,
        Lexicon(read_table(spark, data_dir, "sentiment_lexicon")),
    )
    workspace.run(*consumer.stages(stream_table(spark, data_dir, "topic_records")))
    return consumer.read()


def consume_closed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer with a ten-minute watermark and return its six metrics for closed windows.

    Unlike in `consume_metrics`, each row is appended once to plain Parquet and never updated. Events are
    processed in arrival order, and those too late for their hourly window go to a separate directory.
    """
    workspace = Workspace(spark, "consume_closed_metrics")
    lexicon = Lexicon(read_table(spark, data_dir, "sentiment_lexicon"))
    consumer = ClosedMetricsConsumer(
        spark, workspace.output, workspace.checkpoint, lexicon
    )
    workspace.run(
        *consumer.stages(
            stream_table(spark, data_dir, "topic_records"), Intake.of(spark)
        )
    )
    return consumer.read()


def mixed_format_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON, plain Avro and framed Avro from the same topics into one event table.

    A JSON-only consumer would lose the Avro events. Returns one row per record containing a valid
    event, with its source `encoding`. Invalid records are dead-lettered.
    """
    workspace = Workspace(spark, "mixed_format_ingest")
    log = MixedFormatLog(
        spark,
        workspace.output,
        lambda: SchemaRegistry.from_table(read_table(spark, data_dir, "avro_schemas")),
    )
    events = workspace.maintain(log, stream_table(spark, data_dir, "topic_records"))
    return events.select(*RECORD_KEY, "encoding", "id", "type", "repo_name", "event_ts")


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid event-topic records with their raw bytes and rejection reason.

    `reason` is bad_json, missing_id or bad_time, whichever applies first. `ts` is the rejection time in
    epoch seconds. Each rejection is also published to the dead-letter topic.
    """
    workspace = Workspace(spark, "quarantine_bad_records")
    dead_letter_table = workspace.table("dead_letters")
    quarantine(
        read_table(spark, data_dir, "topic_records"),
        dead_letter_table,
        workspace.topics(),
    )
    return dead_letter_table.read().select(
        *RECORD_KEY, "reason", F.hex("original").alias("original_hex"), "ts"
    )


def divert_unsendable_records(
    spark: SparkSession, data_dir: str, max_bytes: int = 16_384
) -> DataFrame:
    """Forward the event topics to a broker with a message size limit, quarantining records it would reject.

    Returns one row per record. `outcome` is bad_topic, too_large or sent. A rejected record is stored in full
    in a table that its dead letter references. `value_sha256` is the hash of the sent or stored value.
    """
    workspace = Workspace(spark, "divert_unsendable_records")
    topics = workspace.topics()
    rejects = workspace.table("refused")
    relay = Relay(
        spark,
        ValidatingTopicSink(topics, rejects, max_bytes),
        f"{workspace.checkpoint}/passed",
    )
    workspace.maintain(relay, stream_table(spark, data_dir, "topic_records"))
    outcomes = (
        delivered(topics)
        .withColumn("outcome", lit("sent"))
        .unionByName(rejects.read(), allowMissingColumns=True)
    )
    record_size = record_bytes().alias("record_bytes")
    value_hash = sha2("msg_value", 256).alias("value_sha256")
    return outcomes.select(*RECORD_KEY, record_size, "outcome", "reason", value_hash)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by id, regardless of how late a duplicate arrives.

    Keeps the earliest record by `ingest_ts`, not by read order. Rows without an id are dropped.
    """
    workspace = Workspace(spark, "stream_dedup_events")
    events = workspace.maintain(
        DistinctEvents(spark, workspace.output),
        stream_table(spark, data_dir, "repo_events"),
    )
    return events.drop("commits", "date")


def stream_dedup_recent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by id within a one-hour window of arrival time.

    Every id is emitted at least once. Duplicates arriving within an hour of an emitted record are dropped;
    later ones may be emitted again. Unlike in `stream_dedup_events`, state does not grow with history.
    """
    workspace = Workspace(spark, "stream_dedup_recent_ids")
    events = workspace.in_arrival_order(
        stream_table(spark, data_dir, "repo_events", NO_BYTE_LIMIT), clock="ingest_ts"
    )
    return workspace.append_all(deduplicate_within_horizon(events)).drop(
        "commits", "date"
    )


def stream_resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the "ingest" consumer's backlog from its committed offsets, then commit the new offsets.

    Returns one row per event-topic partition with the starting offset, the number of records and bytes
    read, and the next offset to read.
    """
    workspace = Workspace(spark, "stream_resume_from_offsets")
    exporter = BacklogExporter(
        spark,
        workspace.output,
        read_table(spark, data_dir, "consumer_offsets"),
        "ingest",
    )
    workspace.run(exporter.jobs(stream_table(spark, data_dir, "topic_records")))
    exporter.save_positions()
    return exporter.read()


def stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, rates, batch durations, backlog and state size while a stream catches up on the log.

    The stream counts events by hour and type. It reads the log in arrival order from files spanning at
    most one hour, by default two files per core per trigger. Returns one row per micro-batch. A backlog
    that does not shrink indicates that more capacity is needed.
    """
    workspace = Workspace(spark, "stream_progress_log")
    read_limit = Intake(
        max_files=Intake.of(spark).max_files
        or 2 * spark.sparkContext.defaultParallelism
    )
    records = stream_table(spark, data_dir, "topic_records", NO_BYTE_LIMIT).drop(
        "msg_key", "headers"
    )
    sort_job, sorted_records = in_arrival_order(
        records, f"{workspace.root}/arrivals", read_limit, HOUR, clock="ingest_ts"
    )
    workspace.run([sort_job])

    total_records = read_table(spark, data_dir, "topic_records").count()
    progress_log = ProgressLog(
        spark, f"{workspace.output}/progress", lambda: total_records
    )
    metric_table = ClosedWindowTable(
        spark, f"{workspace.output}/{TYPES_1H.name}", TYPES_1H
    )
    events = filter_valid(observe_rejects(parse_records(sorted_records)))
    Runner(workspace.checkpoint, on_progress=progress_log.record).run(
        [metric_table.job(TYPES_1H.name, events)]
    )
    return progress_log.read().drop("run_id")

"""Batch commands for reporting, validation, publishing and table maintenance."""

from __future__ import annotations

import sys
from argparse import Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from feedmill.analytics import reporting
from feedmill.cli.options import (
    EVENTS_OPTION,
    OUTPUT_OPTION,
    SOURCE_OPTION,
    REGISTRY_OPTION,
    REJECTS_OPTION,
    RESULT_OPTION,
    SENTIMENT_OPTIONS,
    TOPIC_NAME_OPTIONS,
    TOPIC_OUTPUT_OPTIONS,
    CommandRegistry,
    write_result,
    optional,
    registry_at,
    required,
    build_scorer,
    build_sink,
    build_topics,
)
from feedmill.jobs import archive, publishing
from feedmill.jobs.delivery import run_bounded_delivery_check
from feedmill.plans.catalog import all_queries
from feedmill.schemas import PUSH
from feedmill.sinks.table import REPLACED, Table
from feedmill.sources.registry import (
    load_bundled_push_schema,
    load_bundled_schema,
    register,
)
from feedmill.sources.synthetic import generate_push_events
from feedmill.sources.tables import read_parquet, read_records

COMMANDS = CommandRegistry()

EXIT_CHECK_FAILED = 2

TABLE_OPTION = required("--table", "a table that one of these jobs wrote")
SCHEMA_FILE_OPTION = optional(
    "--schema-file", "local Avro schema file, instead of the bundled one", type=Path
)
PRODUCER_OPTIONS = (*TOPIC_OUTPUT_OPTIONS, *TOPIC_NAME_OPTIONS)


@COMMANDS.add(EVENTS_OPTION, RESULT_OPTION)
def profile(spark: SparkSession, args: Namespace) -> None:
    """Compute descriptive statistics for stored events."""
    write_result(reporting.profile(read_parquet(spark, args.parquet)), args)


@COMMANDS.add(
    EVENTS_OPTION,
    OUTPUT_OPTION,
    optional("--name", "name of the new file", default=reporting.REPORT_NAME),
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Write a Markdown report on stored events."""
    lines = reporting.build_report_lines(read_parquet(spark, args.parquet))
    print(reporting.write_report(lines, args.output, args.name))


@COMMANDS.add(EVENTS_OPTION, RESULT_OPTION, *SENTIMENT_OPTIONS)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Build the datasets for the dashboard's four charts."""
    write_result(
        reporting.build_dashboard_datasets(
            read_parquet(spark, args.parquet), build_scorer(spark, args)
        ),
        args,
    )


@COMMANDS.add(
    SOURCE_OPTION,
    RESULT_OPTION,
    optional(
        "--max-rows", "check only this many of each partition's first offsets", type=int
    ),
    optional("--timeout", "fail if the check takes more seconds than this", type=float),
)
def check_delivery(spark: SparkSession, args: Namespace) -> int:
    """Reconcile each topic's records with its offsets; exit with 0 on success or 2 on failure."""
    try:
        results = run_bounded_delivery_check(
            read_records(spark, args.source), args.max_rows, args.timeout
        )
    except TimeoutError as error:
        print(error, file=sys.stderr)
        return EXIT_CHECK_FAILED
    write_result(results, args)
    return 0 if results.filter("NOT passed").isEmpty() else EXIT_CHECK_FAILED


@COMMANDS.add(
    required("--registry", "folder of the registry table; created if need be"),
    required("--event-type", "the event type that the schema is for"),
    required("--schema-file", "local Avro schema file", type=Path),
)
def register_schema(spark: SparkSession, args: Namespace) -> None:
    """Register an Avro schema and print its ID; an already registered schema keeps its ID."""
    table = Table(spark, args.registry, partition_by=None)
    print(
        register(table, args.event_type, args.schema_file.read_text("utf-8")).schema_id
    )


@COMMANDS.add(
    EVENTS_OPTION,
    *PRODUCER_OPTIONS,
    SCHEMA_FILE_OPTION,
    optional(
        "--registry",
        "register the schema in this table and frame the records with its id",
    ),
)
def publish_avro(spark: SparkSession, args: Namespace) -> None:
    """Publish stored push events as plain or framed Avro."""
    schema_json = (
        args.schema_file.read_text("utf-8")
        if args.schema_file
        else load_bundled_push_schema()
    )
    schema_id = None
    if args.registry:
        schema_id = register(
            Table(spark, args.registry, partition_by=None), PUSH, schema_json
        ).schema_id
    events = read_parquet(spark, args.parquet)
    sink = build_sink(spark, args)
    publishing.publish_pushes(events, schema_json, sink, schema_id, build_topics(args))


@COMMANDS.add(SOURCE_OPTION, *PRODUCER_OPTIONS, SCHEMA_FILE_OPTION)
def publish_audit(spark: SparkSession, args: Namespace) -> None:
    """Publish an Avro audit record with the validation result for each record in the event topics."""
    schema_json = (
        args.schema_file.read_text("utf-8")
        if args.schema_file
        else load_bundled_schema("RecordAudit")
    )
    publishing.publish_audit(
        read_records(spark, args.source),
        schema_json,
        build_sink(spark, args),
        build_topics(args),
    )


@COMMANDS.add(SOURCE_OPTION, REGISTRY_OPTION, *PRODUCER_OPTIONS, REJECTS_OPTION)
def upgrade_avro(spark: SparkSession, args: Namespace) -> None:
    """Re-encode framed Avro records with the latest schema for their event type."""
    records = read_records(spark, args.source)
    sink = build_sink(spark, args)
    publishing.upgrade_to_latest_schema(
        records, registry_at(spark, args.registry), sink, Table(spark, args.rejects)
    )


@COMMANDS.add(EVENTS_OPTION, *PRODUCER_OPTIONS)
def republish(spark: SparkSession, args: Namespace) -> None:
    """Replay stored events to their topics as JSON."""
    events = read_parquet(spark, args.parquet)
    sink = build_sink(spark, args)
    publishing.republish(events, sink, build_topics(args))


@COMMANDS.add(SOURCE_OPTION, *PRODUCER_OPTIONS)
def forward(spark: SparkSession, args: Namespace) -> None:
    """Forward event records, propagating trace context in their headers."""
    records = read_records(spark, args.source)
    sink = build_sink(spark, args)
    publishing.forward(records, sink, build_topics(args))


@COMMANDS.add(SOURCE_OPTION, *PRODUCER_OPTIONS, REJECTS_OPTION)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Store records that fail event validation and send them to the dead-letter topic."""
    records = read_records(spark, args.source)
    sink = build_sink(spark, args)
    publishing.quarantine(records, Table(spark, args.rejects), sink, build_topics(args))


@COMMANDS.add(SOURCE_OPTION, *PRODUCER_OPTIONS, REJECTS_OPTION)
def replay_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Republish dead-lettered events that were never delivered."""
    records = read_records(spark, args.source)
    sink = build_sink(spark, args)
    publishing.replay_dead_letters(
        records, sink, Table(spark, args.rejects), build_topics(args)
    )


@COMMANDS.add(
    TABLE_OPTION,
    SOURCE_OPTION,
    REJECTS_OPTION,
    *TOPIC_NAME_OPTIONS,
    optional("--parquet", "stored events to load into the table first"),
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert broker events into an archive table by ID, keeping the latest delivery."""
    table = Table(spark, args.table)
    if args.parquet:
        archive.upsert_latest(table, read_parquet(spark, args.parquet))
    records = read_records(spark, args.source)
    archive.merge_records(
        table, records, Table(spark, args.rejects), build_topics(args)
    )


@COMMANDS.add(TABLE_OPTION, EVENTS_OPTION)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill late events into a table of hourly repository counts, creating it on the first run."""
    counts_table = Table(spark, args.table)
    events = read_parquet(spark, args.parquet)
    counts_table.append(archive.count_hourly_events(events, late=False), "punctual")
    archive.backfill(counts_table, events)


@COMMANDS.add(
    TABLE_OPTION, optional("--parquet", "fill a new table with these events instead")
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table into a few large files per partition and switch readers to the new files."""
    if not args.parquet:
        archive.compact(_require_table(spark, args.table))
    elif (table := Table(spark, args.table)).files() or not table.is_new():
        raise SystemExit(f"{args.table} already holds a table")
    else:
        archive.write_and_verify(
            table, archive.with_event_date(read_parquet(spark, args.parquet))
        )


@COMMANDS.add(TABLE_OPTION)
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List files that table rewrites have superseded and that are no longer read, without deleting them."""
    table = _require_table(spark, args.table)
    for relative_path in table.folder.glob(
        f"{REPLACED}/{'*/' if table.partition_by else ''}*.parquet"
    ):
        print(f"{table.path}/{relative_path}")


@COMMANDS.add(
    optional("--count", "number of events", type=int, default=5), RESULT_OPTION
)
def synthesize(spark: SparkSession, args: Namespace) -> None:
    """Generate synthetic push events for testing a broker with publish-avro or republish."""
    write_result(generate_push_events(spark, args.count), args)


@COMMANDS.add(
    (
        "name",
        {
            "choices": sorted(all_queries()),
            "metavar": "NAME",
            "help": "see --list-queries",
        },
    ),
    required("--data-dir", "folder with the input tables as <name>.parquet"),
    RESULT_OPTION,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query from the catalog."""
    write_result(all_queries()[args.name](spark, args.data_dir), args)


def _require_table(spark: SparkSession, path: str) -> Table:
    table = Table.find(spark, path)
    if not table:
        raise SystemExit(f"no job has written a table to {path}")
    return table

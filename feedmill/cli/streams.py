"""Commands that run streaming jobs."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedmill import schemas
from feedmill.cli.options import (
    OUTPUT_OPTION,
    SOURCE_OPTION,
    REGISTRY_OPTION,
    SENTIMENT_OPTIONS,
    TOPIC_NAME_OPTIONS,
    TOPIC_OUTPUT_OPTIONS,
    CommandRegistry,
    optional,
    registry_at,
    required,
    build_scorer,
    build_sink,
    build_topics,
)
from feedmill.operators import metrics
from feedmill.operators.scoring import Lexicon
from feedmill.sources import kafka, streams
from feedmill.sources.streams import DEFAULT_READ_LIMIT, NO_BYTE_LIMIT, Intake
from feedmill.sources.tables import read_parquet
from feedmill.streaming.activity import ActorSessions, ForkFollowUps, RepoTotals
from feedmill.streaming.alerts import CredentialAlerts, MassForkAlerts
from feedmill.streaming.consumer import (
    ClosedMetricsConsumer,
    FeedToTopRepos,
    MetricsConsumer,
)
from feedmill.streaming.histories import IssueLifecycles, RepoNameHistory
from feedmill.streaming.ingest import (
    DistinctEvents,
    EventIngest,
    FramedAvroLog,
    MixedFormatLog,
    SpanLog,
)
from feedmill.streaming.metrics import HeavyRepos, MetricFolder, Throughput, TopRepos
from feedmill.streaming.ordering import in_arrival_order
from feedmill.streaming.producer import FeedPublisher
from feedmill.streaming.progress import ProgressLog
from feedmill.streaming.relay import Relay
from feedmill.streaming.resume import BacklogExporter
from feedmill.streaming.runner import Job, Runner, View
from feedmill.streaming.watchlists import WatchlistDigest
from feedmill.streaming.watermarked import ClosedTopRepos

COMMANDS = CommandRegistry()

CHECKPOINT_OPTIONS = (
    required("--checkpoint", "folder for the job's progress; reuse it to resume"),
    optional(
        "--max-bytes",
        "bytes of files per batch",
        type=int,
        default=DEFAULT_READ_LIMIT.max_bytes,
    ),
    optional("--max-files", "files per batch, instead of --max-bytes", type=int),
    optional(
        "--max-records",
        "Kafka records per batch",
        type=int,
        default=DEFAULT_READ_LIMIT.max_records,
    ),
    optional("--progress", "folder for a table of rows, rates and backlog per batch"),
)
STREAMING_OPTIONS = (
    *CHECKPOINT_OPTIONS,
    optional("--interval", "seconds between batches", type=float, default=10),
    optional("--once", "work off what is there and stop", action="store_true"),
)
READER_OPTIONS = (
    SOURCE_OPTION,
    *STREAMING_OPTIONS,
    *TOPIC_NAME_OPTIONS,
    optional(
        "--start",
        "where a first run begins",
        choices=streams.START_POSITIONS,
        default=streams.LATEST,
    ),
)
CONSUMER_OPTIONS = (*READER_OPTIONS, OUTPUT_OPTION)
POLLING_OPTIONS = (
    required("--input", "folder that polls land in"),
    optional(
        "--raw-answers",
        "polls are JSON files, one per answer, not Parquet",
        action="store_true",
    ),
    *STREAMING_OPTIONS,
    *TOPIC_NAME_OPTIONS,
)

_SIMPLE_METRICS = {
    metric.name: metric
    for metric in (
        metrics.EVENTS_BY_REPO_1H,
        metrics.TYPES_1H,
        metrics.TYPES_24H,
        metrics.COMMITS_1H,
    )
}
_LOOKUP_METRICS: dict[str, Callable[[DataFrame], metrics.Metric]] = {
    "sentiment_1h": lambda lexicon: metrics.sentiment_1h(Lexicon(lexicon)),
    "timezones_24h": metrics.timezones_24h,
    "languages_1h": metrics.languages_1h,
}
_SIMPLE_VIEWS: dict[str, Callable[[SparkSession, str], View]] = {
    "top_repos_1h": TopRepos,
    "closed_top_repos_1h": ClosedTopRepos,
    "heavy_repos": HeavyRepos,
    "distinct_events": DistinctEvents,
    "repo_totals": RepoTotals,
    "actor_sessions": ActorSessions,
    "fork_follow_ups": ForkFollowUps,
    "mass_fork_alerts": MassForkAlerts,
    "credential_alerts": CredentialAlerts,
}
_WATCHLIST_VIEW = "watchlist_digest"


@COMMANDS.add(
    *POLLING_OPTIONS,
    *TOPIC_OUTPUT_OPTIONS,
    optional("--avro", "send Avro by these schemas: a table or folder"),
)
def publish_feed(spark: SparkSession, args: Namespace) -> None:
    """Publish new events from poll responses to one topic per event type."""
    registry = registry_at(spark, args.avro) if args.avro else None
    sink = build_sink(spark, args)
    publisher = FeedPublisher(
        spark, sink, f"{args.checkpoint}/marks", build_topics(args), registry
    )
    _run_stages(
        spark,
        args,
        *publisher.stages(
            _read_poll_stream(spark, args, NO_BYTE_LIMIT), _build_read_limits(args)
        ),
    )


@COMMANDS.add(*POLLING_OPTIONS, OUTPUT_OPTION)
def feed_to_top_repos(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline from poll responses to the hourly top ten repositories."""
    pipeline = FeedToTopRepos(spark, args.output, build_topics(args))
    _run_stages(
        spark,
        args,
        *pipeline.stages(
            _read_poll_stream(spark, args, _build_read_limits(args)),
            _build_read_limits(args),
        ),
    )


@COMMANDS.add(*CONSUMER_OPTIONS)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse, validate and deduplicate records from the event topics into an event table."""
    _run_consumer(spark, args, EventIngest(spark, args.output, build_topics(args)))


@COMMANDS.add(
    *CONSUMER_OPTIONS,
    *SENTIMENT_OPTIONS,
    optional(
        "--watermark",
        "close windows this many seconds after their end, and drop later events",
        type=int,
    ),
)
def consume(spark: SparkSession, args: Namespace) -> None:
    """Maintain six windowed metrics and a span log from the event topics."""
    scorer = build_scorer(spark, args)
    if not scorer:
        raise SystemExit("consume needs --lexicon or --scorer")
    if args.watermark is None:
        stages = MetricsConsumer(spark, args.output, scorer, build_topics(args)).stages(
            _read_record_stream(spark, args)
        )
    else:
        consumer = ClosedMetricsConsumer(
            spark,
            args.output,
            args.checkpoint,
            scorer,
            build_topics(args),
            args.watermark,
        )
        stages = consumer.stages(
            _read_record_stream(spark, args), _build_read_limits(args)
        )
    _run_stages(spark, args, *stages)


@COMMANDS.add(*CONSUMER_OPTIONS, REGISTRY_OPTION)
def ingest_mixed(spark: SparkSession, args: Namespace) -> None:
    """Ingest topics with mixed JSON and Avro records into one event table."""
    load_registry = partial(registry_at, spark, args.registry)
    _run_consumer(
        spark,
        args,
        MixedFormatLog(spark, args.output, load_registry, build_topics(args)),
    )


@COMMANDS.add(*CONSUMER_OPTIONS, REGISTRY_OPTION)
def consume_avro(spark: SparkSession, args: Namespace) -> None:
    """Decode framed Avro records; failures are quarantined or deferred until their schema is registered."""
    _run_consumer(
        spark,
        args,
        FramedAvroLog(spark, args.output, partial(registry_at, spark, args.registry)),
    )


@COMMANDS.add(*CONSUMER_OPTIONS)
def trace(spark: SparkSession, args: Namespace) -> None:
    """Log one processing span per event."""
    _run_consumer(spark, args, SpanLog(spark, args.output, build_topics(args)))


@COMMANDS.add(*CONSUMER_OPTIONS)
def throughput(spark: SparkSession, args: Namespace) -> None:
    """Record the rate and running total of published events every 30 seconds."""
    _run_consumer(spark, args, Throughput(spark, args.output, build_topics(args)))


@COMMANDS.add(*CONSUMER_OPTIONS)
def track_issues(spark: SparkSession, args: Namespace) -> None:
    """Track when issues and pull requests are opened, first responded to and closed."""
    _run_consumer(spark, args, IssueLifecycles(spark, args.output, build_topics(args)))


@COMMANDS.add(*CONSUMER_OPTIONS)
def track_renames(spark: SparkSession, args: Namespace) -> None:
    """Maintain the name history of each repository."""
    _run_consumer(spark, args, RepoNameHistory(spark, args.output, build_topics(args)))


@COMMANDS.add(*READER_OPTIONS, *TOPIC_OUTPUT_OPTIONS)
def relay(spark: SparkSession, args: Namespace) -> None:
    """Relay the event topics to another broker, dead-lettering records it would reject."""
    _run_consumer(
        spark,
        args,
        Relay(
            spark,
            build_sink(spark, args),
            f"{args.checkpoint}/passed",
            build_topics(args),
        ),
    )


@COMMANDS.add(
    (
        "view",
        {
            "choices": [
                *_SIMPLE_METRICS,
                *_LOOKUP_METRICS,
                *_SIMPLE_VIEWS,
                _WATCHLIST_VIEW,
            ]
        },
    ),
    required(
        "--events",
        "the event table that ingest writes, or a folder that flat events land in",
    ),
    OUTPUT_OPTION,
    *STREAMING_OPTIONS,
    optional(
        "--lookup", "the lexicon, profiles, snapshots or watchlists that the view needs"
    ),
)
def maintain(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a metric, serving table or alert table from flattened events."""
    view = _build_view(spark, args)
    state_path = f"{args.checkpoint}/{args.view}_input"
    if isinstance(view, ClosedTopRepos):
        backlog = streams.stream_events(spark, args.events, state_path, NO_BYTE_LIMIT)
        sort_job, events = in_arrival_order(
            backlog.drop("commits"), f"{state_path}/arrivals", _build_read_limits(args)
        )
        _run_stages(spark, args, [sort_job], [view.job(args.view, events)])
    else:
        _run_stages(
            spark,
            args,
            [
                view.job(
                    args.view,
                    streams.stream_events(
                        spark, args.events, state_path, _build_read_limits(args)
                    ),
                )
            ],
        )


@COMMANDS.add(
    SOURCE_OPTION,
    required("--positions", "Parquet table of saved consumer positions"),
    required("--consumer", "whose positions to resume from"),
    OUTPUT_OPTION,
    *CHECKPOINT_OPTIONS,
    *TOPIC_NAME_OPTIONS,
)
def resume(spark: SparkSession, args: Namespace) -> None:
    """Process a stopped consumer's backlog and save its new offsets."""
    args.once, args.start = True, streams.EARLIEST
    saved_offsets = read_parquet(spark, args.positions)
    exporter = BacklogExporter(
        spark, args.output, saved_offsets, args.consumer, build_topics(args)
    )
    if servers := kafka.parse_bootstrap_servers(args.source):
        partitions = kafka.list_partitions(spark, servers, build_topics(args).pattern)
        args.start = kafka.starting_offsets(partitions, exporter.starts)
    _run_stages(spark, args, exporter.jobs(_read_record_stream(spark, args)))
    exporter.save_positions()


def _build_view(spark: SparkSession, args: Namespace) -> View:
    if args.view in _SIMPLE_VIEWS:
        return _SIMPLE_VIEWS[args.view](spark, args.output)
    if args.view in _SIMPLE_METRICS:
        return MetricFolder(spark, args.output, _SIMPLE_METRICS[args.view])
    if not args.lookup:
        raise SystemExit(f"{args.view} needs --lookup")
    lookup_df = read_parquet(spark, args.lookup)
    if args.view == _WATCHLIST_VIEW:
        return WatchlistDigest(spark, args.output, lookup_df)
    return MetricFolder(spark, args.output, _LOOKUP_METRICS[args.view](lookup_df))


def _build_read_limits(args: Namespace) -> Intake:
    return Intake(args.max_bytes, args.max_files, args.max_records)


def _read_poll_stream(
    spark: SparkSession, args: Namespace, read_limit: Intake
) -> DataFrame:
    if args.raw_answers:
        return streams.stream_response_files(spark, args.input, read_limit)
    return streams.stream_parquet(spark, args.input, schemas.POLL_SCHEMA, read_limit)


def _read_record_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return streams.stream_records(
        spark,
        args.source,
        args.checkpoint,
        build_topics(args),
        args.start,
        _build_read_limits(args),
    )


def _run_consumer(spark: SparkSession, args: Namespace, view: View) -> None:
    _run_stages(
        spark, args, [view.job(args.run.__name__, _read_record_stream(spark, args))]
    )


def _run_stages(spark: SparkSession, args: Namespace, *stages: Sequence[Job]) -> None:
    on_progress = ProgressLog(spark, args.progress).record if args.progress else None
    Runner(args.checkpoint, None if args.once else args.interval, on_progress).run(
        *stages
    )

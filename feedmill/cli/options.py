"""Shared CLI options and factories for the objects they configure."""

from __future__ import annotations

import pkgutil
from argparse import Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from feedmill.functions.sentiment import plain_score, rule_score
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.operators.scoring import CustomScorer, Lexicon, Scorer
from feedmill.sinks.table import Table
from feedmill.sinks.topics import (
    MAX_RECORD_BYTES,
    ValidatingTopicSink,
    TopicSink,
    open_topic_sink,
)
from feedmill.sources import kafka
from feedmill.sources.registry import SchemaRegistry
from feedmill.sources.tables import read_parquet

MAX_PRINTED_ROWS = 100_000

Option = tuple[str, dict[str, Any]]
CommandHandler = Callable[[SparkSession, Namespace], int | None]


class CommandRegistry(list[tuple[CommandHandler, tuple[Option, ...]]]):
    """Registry of a module's command handlers and their options."""

    def add(self, *options: Option) -> Callable[[CommandHandler], CommandHandler]:
        """Return a decorator that registers a function as a command."""

        def register(handler: CommandHandler) -> CommandHandler:
            self.append((handler, options))
            return handler

        return register


def required(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define a required CLI argument."""
    return flag, {"required": True, "help": help_text, **kwargs}


def optional(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define an optional CLI argument, showing any default in its help text."""
    suffix = " (default: %(default)s)" if "default" in kwargs else ""
    return flag, {"help": help_text + suffix, **kwargs}


EVENTS_OPTION = required("--parquet", "Parquet file or folder of events")
SOURCE_OPTION = required(
    "--source",
    "kafka://host:port, a Parquet folder of broker records, or a topic folder",
)
OUTPUT_OPTION = required("--output", "folder to write to")
TOPIC_OUTPUT_OPTIONS = (
    required("--output", "kafka://host:port, or a folder to write the topics to"),
    optional(
        "--refused",
        "folder for the records that a broker would refuse; needed for Kafka",
    ),
    optional(
        "--max-record-bytes",
        "the broker's size limit",
        type=int,
        default=MAX_RECORD_BYTES,
    ),
)
REJECTS_OPTION = required("--rejects", "folder for the records that cannot be used")
REGISTRY_OPTION = required(
    "--registry", "table of Avro schemas, or a folder of <event type>.avsc files"
)
RESULT_OPTION = optional(
    "--output", "new Parquet folder for the result, instead of JSON lines on stdout"
)
TOPIC_NAME_OPTIONS = (
    optional(
        "--topic-prefix",
        "event topics are <prefix>.<type>",
        default=DEFAULT_TOPICS.prefix,
    ),
    optional(
        "--dead-letter-topic",
        "topic of dead letters",
        default=DEFAULT_TOPICS.dead_letter,
    ),
)
SENTIMENT_OPTIONS = (
    optional(
        "--lexicon", "score commit messages by this Parquet table of token and valence"
    ),
    optional(
        "--rules",
        "with the lexicon, heed negations, intensifiers and exclamation marks",
        action="store_true",
    ),
    optional(
        "--scorer",
        "instead of a lexicon, module:function from a pandas Series of messages to their scores",
    ),
)


def build_scorer(spark: SparkSession, args: Namespace) -> Scorer | None:
    """Build the scorer configured by `SENTIMENT_OPTIONS`, if any."""
    if args.scorer:
        return CustomScorer(pkgutil.resolve_name(args.scorer))
    if args.lexicon:
        return Lexicon(
            read_parquet(spark, args.lexicon), rule_score if args.rules else plain_score
        )
    return None


def build_topics(args: Namespace) -> Topics:
    """Build the topic names configured by `TOPIC_NAME_OPTIONS`."""
    return Topics(args.topic_prefix, args.dead_letter_topic)


def build_sink(spark: SparkSession, args: Namespace) -> TopicSink:
    """Build the sink configured by `TOPIC_OUTPUT_OPTIONS`."""
    sink = open_topic_sink(spark, args.output, build_topics(args))
    if args.refused:
        return ValidatingTopicSink(
            sink, Table(spark, args.refused), args.max_record_bytes, build_topics(args)
        )
    if kafka.parse_bootstrap_servers(args.output):
        raise SystemExit(
            "sending to Kafka needs --refused, since one oversized record would block all others"
        )
    return sink


def registry_at(spark: SparkSession, path: str) -> SchemaRegistry:
    """Load a schema registry from a folder of schema files, falling back to a Parquet table."""
    file_registry = SchemaRegistry.from_folder(spark, path)
    return (
        file_registry
        if file_registry.entries
        else SchemaRegistry.from_table(read_parquet(spark, path))
    )


def write_result(df: DataFrame, args: Namespace) -> None:
    """Write the result to Parquet if `RESULT_OPTION` is set; otherwise print it as JSON lines."""
    if args.output:
        df.write.parquet(args.output)
        return
    lines = df.select(to_json(struct("*"))).take(MAX_PRINTED_ROWS + 1)
    if len(lines) > MAX_PRINTED_ROWS:
        raise SystemExit(
            f"the result has more than {MAX_PRINTED_ROWS} rows; name a folder with --output"
        )
    for (line,) in lines:
        print(line)

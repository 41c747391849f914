"""Command-line interface. Run `python -m feedmill --help` to list the jobs."""

from __future__ import annotations

import argparse
import inspect
import textwrap
from collections.abc import Sequence

from pyspark.sql import SparkSession

import feedmill
from feedmill.cli import batch, streams
from feedmill.plans.catalog import all_queries
from feedmill.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using each handler's name and docstring."""
    parser = argparse.ArgumentParser(prog="feedmill", description=feedmill.__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--list-queries",
        action="store_true",
        help="describe the ready-made queries and exit",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND")
    for handler, options in (*streams.COMMANDS, *batch.COMMANDS):
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.list_queries:
        for name, query in all_queries().items():
            print(f"{name}\n{textwrap.indent(inspect.getdoc(query), '    ')}\n")
        return 0
    if not args.command:
        parser.error("name a command")
    return (
        args.run(spark or build_session(f"feedmill {args.command}", args.master), args)
        or 0
    )

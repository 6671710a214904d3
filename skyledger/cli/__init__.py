"""Command-line interface with one subcommand per job, plus ``query`` for named queries."""

import argparse
import logging
from collections.abc import Sequence

from skyledger.cli import collecting, serving, streams, upkeep
from skyledger.cli.launch import JobContext
from skyledger.scratch import release_scratch


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. Parsed arguments expose the command handler as ``job``."""
    parser = argparse.ArgumentParser(
        prog="skyledger",
        description="Weather telemetry on Apache Spark. @FILE reads arguments, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (collecting, streams, serving, upkeep):
        for name, job, options in module.command.registered:
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.set_defaults(job=job)
            for flag, kwargs in options:
                subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Missing or empty arguments fail before Spark starts."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        with JobContext(args) as context:
            args.job(context)
    finally:
        release_scratch()

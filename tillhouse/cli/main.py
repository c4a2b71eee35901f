"""CLI entry point: parse arguments, start Spark and map errors to an exit code."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from tillhouse.cli import loads, reports, streams
from tillhouse.errors import TillhouseError
from tillhouse.session import build_session
from tillhouse.sources.tables import Warehouse

log = logging.getLogger("tillhouse")

COMMANDS = (*loads.COMMANDS, *reports.COMMANDS, *streams.COMMANDS)


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = ArgumentParser(
        "tillhouse", description="A warehouse and analytics for shop events."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        subparser.add_argument("warehouse", help="the folder that holds the tables")
        for option in command.options:
            subparser.add_argument(option.name, **option.details)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code (0 on success)."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(Warehouse(build_session(args.master), args.warehouse), args)
    except TillhouseError as error:
        log.error("%s", error)
        return 1
    return 0

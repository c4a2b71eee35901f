"""Command declaration helpers and shared CLI options."""

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import settings
from tillhouse.sources.csv_files import export_csv
from tillhouse.sources.tables import Warehouse

Action = Callable[[Warehouse, Namespace], None]


class Option:
    """Arguments for a single ``add_argument`` call."""

    def __init__(self, name: str, **kwargs: object):
        self.name = name
        self.details = kwargs


@dataclass(frozen=True)
class Command:
    """A named CLI subcommand whose handler takes the warehouse and the parsed arguments."""

    name: str
    summary: str
    options: Sequence[Option]
    run: Action


def command(*options: Option) -> Callable[[Action], Command]:
    """Wrap a function as a command, using its name as the command name and its docstring as help."""
    return lambda handler: Command(
        handler.__name__.replace("_", "-"), handler.__doc__, options, handler
    )


def shop_time(text: str) -> datetime:
    """Parse an ISO timestamp, rejecting time zones because event times are timezone-naive."""
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise ArgumentTypeError(f"give {text!r} without a zone")
    return timestamp


def _time_option(name: str, default: datetime, description: str) -> Option:
    return Option(
        name,
        type=shop_time,
        default=default,
        help=f"{description} (default: {default})",
    )


TABLE = Option("--table", default="events", help="the event table (default: events)")
PERIOD_OPTIONS = (
    _time_option(
        "--start", settings.REPORTING_PERIOD.start, "first moment of the period"
    ),
    _time_option("--end", settings.REPORTING_PERIOD.end, "last moment of the period"),
)
AS_OF_OPTION = _time_option(
    "--as-of", settings.AS_OF, "the moment that recency is measured to"
)
OUTPUT_OPTIONS = (
    Option(
        "--sort", nargs="+", metavar="COLUMN", help="sort the result by these columns"
    ),
    Option(
        "--store",
        metavar="TABLE",
        help="store the result as this table of the warehouse",
    ),
    Option("--csv", metavar="FOLDER", help="write the result as CSV files"),
    Option(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print otherwise"
    ),
)


def period_from_args(args: Namespace) -> settings.Period:
    """Build a period from the parsed ``PERIOD_OPTIONS`` arguments."""
    return settings.Period(args.start, args.end)


def output_result(result: DataFrame, warehouse: Warehouse, args: Namespace) -> None:
    """Sort, store, export or print a result according to the ``OUTPUT_OPTIONS`` arguments."""
    if args.sort:
        result = result.orderBy(*map(F.asc_nulls_last, args.sort))
    if args.store:
        table = warehouse.table(args.store)
        table.replace(result)
        result = table.read()
    if args.csv:
        export_csv(result, args.csv)
    if not (args.store or args.csv):
        result.show(args.show, truncate=False)

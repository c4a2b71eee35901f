"""Commands for running streaming jobs and reading their output."""

from argparse import Namespace

from tillhouse.cli.options import (
    AS_OF_OPTION,
    OUTPUT_OPTIONS,
    PERIOD_OPTIONS,
    TABLE,
    Option,
    command,
    output_result,
    period_from_args,
)
from tillhouse.sources.tables import Warehouse, period_partition_filter
from tillhouse.streaming.alerts import PriceAlerts
from tillhouse.streaming.ingest import (
    DimensionIngest,
    FileIngest,
    LineIngest,
    WarehouseIngest,
)
from tillhouse.streaming.job import FILES_PER_BATCH, StreamJob
from tillhouse.streaming.segments import AdaptiveSegments, SegmentScoring
from tillhouse.streaming.totals import (
    HourlyEventCounts,
    StreamingDailySales,
    StreamingUserActivity,
)
from tillhouse.streaming.visits import StreamingVisits

JOBS: dict[str, type[StreamJob]] = {
    "csv-files": FileIngest,
    "csv-lines": LineIngest,
    "events": WarehouseIngest,
    "products": DimensionIngest,
    "hourly-mix": HourlyEventCounts,
    "daily-sales": StreamingDailySales,
    "user-activity": StreamingUserActivity,
    "visits": StreamingVisits,
    "price-alerts": PriceAlerts,
    "segment-scores": SegmentScoring,
    "adaptive-segments": AdaptiveSegments,
}

_JOB_OPTION = Option(
    "job", choices=list(JOBS), metavar="job", help="one of: %(choices)s"
)


def _prepare_job(warehouse: Warehouse, args: Namespace) -> StreamJob:
    """Create the selected job. Jobs that need history bootstrap from the event table on first run."""
    job_class = JOBS[args.job]
    event_table = warehouse.events(args.table)
    kwargs_by_class = {
        WarehouseIngest: {"target": args.table},
        SegmentScoring: {"as_of": args.as_of},
    }
    job = job_class(warehouse, **kwargs_by_class.get(job_class, {}))
    if isinstance(job, PriceAlerts):
        job.prepare(
            event_table.read(period_partition_filter(period_from_args(args))),
            period_from_args(args),
        )
    elif isinstance(job, SegmentScoring | AdaptiveSegments):
        job.prepare(event_table.read(), args.as_of)
    return job


@command(
    _JOB_OPTION,
    Option("inbox", help="the folder in which the input files arrive"),
    Option(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute' or so",
    ),
    Option(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="most files in one batch",
    ),
    *PERIOD_OPTIONS,
    AS_OF_OPTION,
    TABLE,
)
def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    job = _prepare_job(warehouse, args)
    job.start(
        job.watch(args.inbox, args.files_per_batch), args.every
    ).awaitTermination()


@command(_JOB_OPTION, *OUTPUT_OPTIONS)
def stream_result(warehouse: Warehouse, args: Namespace) -> None:
    """Read the current output of a streaming job."""
    output_result(JOBS[args.job](warehouse).read(), warehouse, args)


COMMANDS = (stream, stream_result)

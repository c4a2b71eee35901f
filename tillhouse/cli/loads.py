"""Commands for validating and loading landing files and maintaining warehouse tables."""

from argparse import Namespace
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.analytics.file_checks import column_violations, event_file_audit
from tillhouse.cli.options import OUTPUT_OPTIONS, TABLE, Option, command, output_result
from tillhouse.plans import increments, loading, maintenance
from tillhouse.plans.build import (
    CATALOG_VALIDATION_TABLE,
    FILES_PER_BATCH,
    RawFiles,
    ResumableBuild,
    build_warehouse,
)
from tillhouse.plans.dimension import upsert_dimension
from tillhouse.plans.erasure import RECEIPT, erase_customers
from tillhouse.plans.monthly import MonthlyTables
from tillhouse.plans.update import ShopTables
from tillhouse.plans.validation import validated
from tillhouse.settings import CATALOG_FILES, MONTHLY_FILES
from tillhouse.sources.drops import read_landing_lines
from tillhouse.sources.layouts import (
    DIMENSION_LAYOUT,
    FACT_LAYOUT,
    IMPORT_LAYOUT,
    MONTHLY_LAYOUT,
    RecordLayout,
)
from tillhouse.sources.tables import Warehouse, scan_table


def _file_names_option(
    default: Sequence[str] | None = None, flag: str = "--names"
) -> Option:
    default_label = ", ".join(default) if default else "all"
    return Option(
        flag,
        nargs="+",
        default=default,
        help=f"file names to take (default: {default_label})",
    )


_INPUT_PATHS_OPTION = Option("drops", nargs="+", help="drop folders or single files")
_TYPED_OPTION = Option(
    "--typed", action="store_true", help="the drops are typed Parquet tables, not CSV"
)


@contextmanager
def _read_input(
    warehouse: Warehouse, args: Namespace, layout: RecordLayout, report: str
) -> Iterator[DataFrame]:
    """Yield a command's input rows. For CSV, write validation results to the ``report`` table."""
    spark = warehouse.spark
    if args.typed:
        tables = (scan_table(spark, path, layout.schema) for path in args.drops)
        yield reduce(DataFrame.unionByName, tables)
    else:
        lines = read_landing_lines(spark, args.drops, args.names)
        with validated(
            lines, layout, warehouse.table(report), allow_empty=False
        ) as records:
            yield records.select(layout.columns)


@command(_INPUT_PATHS_OPTION, _file_names_option(), *OUTPUT_OPTIONS)
def audit_files(warehouse: Warehouse, args: Namespace) -> None:
    """Audit incoming event files without loading them."""
    output_result(
        event_file_audit(read_landing_lines(warehouse.spark, args.drops, args.names)),
        warehouse,
        args,
    )


@command(
    _INPUT_PATHS_OPTION,
    _file_names_option(),
    Option(
        "--catalog", action="store_true", help="the files are catalogues, not events"
    ),
    *OUTPUT_OPTIONS,
)
def audit_columns(warehouse: Warehouse, args: Namespace) -> None:
    """Count null and invalid values in each column of the input files."""
    lines = read_landing_lines(warehouse.spark, args.drops, args.names)
    layouts = (
        [IMPORT_LAYOUT, DIMENSION_LAYOUT]
        if args.catalog
        else [MONTHLY_LAYOUT, FACT_LAYOUT]
    )
    output_result(column_violations(lines, layouts), warehouse, args)


@command(_INPUT_PATHS_OPTION, _file_names_option())
def load_monthly(warehouse: Warehouse, args: Namespace) -> None:
    """Append each CSV file to a typed table named after the file."""
    tables = MonthlyTables(warehouse)
    loaded = tables.load(args.drops, args.names)
    tables.stats().orderBy("table_name").show(loaded.count(), truncate=False)


@command(
    Option("--only", nargs="+", metavar="NAME", help="tables to take (default: all)"),
    TABLE,
)
def combine_monthly(warehouse: Warehouse, args: Namespace) -> None:
    """Combine the per-file tables into one event table."""
    MonthlyTables(warehouse).combine(args.only, args.table)


@command(_INPUT_PATHS_OPTION, _file_names_option(CATALOG_FILES))
def import_catalog(warehouse: Warehouse, args: Namespace) -> None:
    """Append catalogue files to the raw catalogue."""
    loading.import_catalog(warehouse, args.drops, args.names)


@command(_INPUT_PATHS_OPTION, _file_names_option(MONTHLY_FILES), TABLE)
def load_events(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the event table with the files that pass validation."""
    loading.load_events(
        warehouse, args.drops, args.names, args.table, allow_empty=False
    )


@command(_INPUT_PATHS_OPTION)
def salvage_events(warehouse: Warehouse, args: Namespace) -> None:
    """Load valid records, even from malformed files, and quarantine invalid records."""
    loading.salvage_events(warehouse, args.drops)


@command(TABLE)
def remove_duplicates(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite the event table without exact duplicates."""
    maintenance.remove_duplicates(warehouse.events(args.table))


@command(_INPUT_PATHS_OPTION, _file_names_option(CATALOG_FILES), _TYPED_OPTION, TABLE)
def fuse_catalog(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the product dimension and enrich the event table with its attributes."""
    with _read_input(
        warehouse, args, DIMENSION_LAYOUT, CATALOG_VALIDATION_TABLE
    ) as catalog:
        maintenance.fuse_catalog(warehouse, catalog, args.table)


@command(
    Option(
        "--events",
        nargs="+",
        required=True,
        metavar="DROP",
        help="drops of event files",
    ),
    Option(
        "--catalog",
        nargs="+",
        required=True,
        metavar="DROP",
        help="drops of catalogue files",
    ),
    _file_names_option(MONTHLY_FILES),
    _file_names_option(CATALOG_FILES, "--catalog-names"),
    Option(
        "--resumable",
        action="store_true",
        help="load in batches; skip files loaded before",
    ),
    Option(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="size of those batches",
    ),
    Option(
        "--retry-rejected",
        action="store_true",
        help="resume, and try rejected files again",
    ),
    TABLE,
)
def build(warehouse: Warehouse, args: Namespace) -> None:
    """Load, validate, deduplicate, enrich and audit in one run."""
    raw_files = RawFiles(args.events, args.catalog, args.names, args.catalog_names)
    if args.resumable or args.retry_rejected:
        resumable_build = ResumableBuild(
            warehouse, raw_files, args.table, allow_empty=False
        )
        resumable_build.run(args.files_per_batch, retry_rejected=args.retry_rejected)
    else:
        build_warehouse(warehouse, raw_files, args.table, allow_empty=False)


@command(_INPUT_PATHS_OPTION, _file_names_option(CATALOG_FILES), _TYPED_OPTION, TABLE)
def refresh_catalog(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert a newer catalogue export into the product dimension and re-enrich the event table."""
    with _read_input(
        warehouse, args, DIMENSION_LAYOUT, "refresh_files"
    ) as catalog_updates:
        upsert_dimension(warehouse, catalog_updates).groupBy("outcome").count().show()
        maintenance.reenrich(warehouse.events(args.table), catalog_updates)


@command(
    _INPUT_PATHS_OPTION,
    _file_names_option(),
    _TYPED_OPTION,
    Option("--dry-run", action="store_true", help="only show what would be added"),
    TABLE,
)
def merge_delivery(warehouse: Warehouse, args: Namespace) -> None:
    """Merge new events from an incremental batch into the event table."""
    events = warehouse.events(args.table)
    with _read_input(warehouse, args, FACT_LAYOUT, "delivery_files") as batch:
        if args.dry_run:
            increments.preview_delivery(events, batch).orderBy("event_month").show()
        else:
            increments.merge_delivery(events, batch, warehouse.products().read())


@command(_INPUT_PATHS_OPTION, _file_names_option(), _TYPED_OPTION)
def refresh_totals(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally update daily sales and customer metrics; the first batch is the initial load."""
    with _read_input(warehouse, args, FACT_LAYOUT, "delivery_files") as batch:
        increments.DailySalesTable(warehouse).apply(batch)
        increments.CustomerMetricsTable(warehouse).apply(batch)


@command(TABLE)
def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact small files in the event table's fragmented month partitions."""
    maintenance.compact(warehouse.events(args.table)).orderBy("month").show()


@command(
    Option("events", help="a typed Parquet table of delivered events"),
    Option("catalog", help="a typed Parquet table with a catalogue export"),
    Option(
        "--first", action="store_true", help="they are the history of a new warehouse"
    ),
    TABLE,
)
def update(warehouse: Warehouse, args: Namespace) -> None:
    """Update the product dimension, events and running totals in one restartable job."""
    tables = ShopTables(warehouse, args.table)
    events = scan_table(warehouse.spark, args.events, FACT_LAYOUT.schema)
    catalog = scan_table(warehouse.spark, args.catalog, DIMENSION_LAYOUT.schema)
    if args.first:
        tables.create(events, catalog)
    else:
        tables.update(events, catalog).show()


@command(
    Option(
        "requests", help="a Parquet table with the user_id of each customer to erase"
    ),
    Option(
        "--metrics",
        default="customer_metrics",
        help="the table of per-customer metrics",
    ),
    TABLE,
)
def erase(warehouse: Warehouse, args: Namespace) -> None:
    """Erase customers from the event and metrics tables and record the results in an audit table."""
    requests = warehouse.spark.read.parquet(args.requests)
    audit_table = warehouse.table(RECEIPT)
    erase_customers(
        warehouse.events(args.table),
        warehouse.table(args.metrics),
        requests,
        audit_table,
    )
    audit_table.read().groupBy("outcome").count().show()


COMMANDS = (
    audit_files,
    audit_columns,
    load_monthly,
    combine_monthly,
    import_catalog,
    load_events,
    salvage_events,
    remove_duplicates,
    fuse_catalog,
    build,
    refresh_catalog,
    merge_delivery,
    refresh_totals,
    compact,
    update,
    erase,
)

"""Load landing files into the event fact table and the raw catalogue.

Loads that accept or reject whole files write per-file validation results to ``<target>_files``.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.validation import stage_parsed_records, validated
from tillhouse.schemas import FILE_COLUMNS
from tillhouse.settings import CATALOG_FILES, MONTHLY_FILES
from tillhouse.sources.drops import read_landing_lines
from tillhouse.sources.layouts import FACT_LAYOUT, IMPORT_LAYOUT, RecordLayout
from tillhouse.sources.records import (
    BAD_ENCODING,
    invalid_records,
    parse_lines,
    select_valid_records,
)
from tillhouse.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

RAW_CATALOG = "raw_catalog"
QUARANTINE = "quarantined_lines"


def import_catalog(
    warehouse: Warehouse,
    landing_dirs: Sequence[str],
    file_names: Sequence[str] = CATALOG_FILES,
    target: str = RAW_CATALOG,
) -> Table:
    """Append catalogue files to the raw catalogue, keeping duplicate and null ids."""
    table = warehouse.table(target)
    table.create(IMPORT_LAYOUT.schema)
    lines = read_landing_lines(warehouse.spark, landing_dirs, file_names)
    with validated(lines, IMPORT_LAYOUT, warehouse.table(f"{target}_files")) as records:
        table.append(records.select(IMPORT_LAYOUT.columns))
    log.info("Table %s has %d rows.", target, table.row_count())
    return table


def load_events(
    warehouse: Warehouse,
    landing_dirs: Sequence[str],
    file_names: Sequence[str] = MONTHLY_FILES,
    target: str = "events",
    allow_empty: bool = True,
) -> Table:
    """Overwrite an event table with the records of the accepted files, including duplicates.

    The schema is preserved, so an enriched table keeps its attribute columns, filled with nulls.
    Files are validated before the overwrite, and a failed load leaves the existing rows intact.
    """
    table = warehouse.events(target)
    table.create(FACT_LAYOUT.schema)
    lines = read_landing_lines(warehouse.spark, landing_dirs, file_names)
    with validated(
        lines, FACT_LAYOUT, warehouse.table(f"{target}_files"), allow_empty
    ) as records:
        table.reload(records.select(FACT_LAYOUT.columns))
    log.info("Loaded %s: total_rows=%d.", target, table.row_count())
    return table


def load_with_report(
    warehouse: Warehouse, lines: DataFrame, layout: RecordLayout, target: str
) -> DataFrame:
    """Load the records of valid files with their source metadata and return a per-file report.

    The ``verdict`` is loaded, invalid_record, or bad_encoding for a file with ``bad_lines`` that
    are not valid UTF-8. ``rows_loaded`` is counted from the target table.
    """
    table = warehouse.table(target)
    validation_table = warehouse.table(f"{target}_files")
    with validated(lines, layout, validation_table) as records:
        table.replace(records)
    row_counts = table.read().groupBy(*FILE_COLUMNS).count()
    load_status = F.when(F.col("accepted"), "loaded").when(
        F.col("misencoded_lines") > 0, BAD_ENCODING
    )
    file_stats = validation_table.read().join(row_counts, list(FILE_COLUMNS), "left")
    return file_stats.select(
        *FILE_COLUMNS,
        F.col("misencoded_lines").alias("bad_lines"),
        F.col("first_misencoded_line").alias("first_bad_line"),
        load_status.otherwise("invalid_record").alias("verdict"),
        F.coalesce("count", F.lit(0)).alias("rows_loaded"),
    )


def salvage_events(
    warehouse: Warehouse, landing_dirs: Sequence[str], target: str = "parsed_events"
) -> Table:
    """Load valid records with source metadata, even from corrupt files, and quarantine the rest."""
    table = warehouse.table(target)
    quarantine = warehouse.table(QUARANTINE)
    with stage_parsed_records(
        read_landing_lines(warehouse.spark, landing_dirs), FACT_LAYOUT
    ) as parsed_df:
        quarantine.replace(invalid_records(parsed_df))
        table.replace(select_valid_records(parsed_df, FACT_LAYOUT))
    log.info(
        "Kept %d records and quarantined %d.", table.row_count(), quarantine.row_count()
    )
    return table


def quarantine_events(warehouse: Warehouse, landing_dirs: Sequence[str]) -> Table:
    """Quarantine every invalid event record with its source location and first failure reason."""
    quarantine = warehouse.table(QUARANTINE)
    quarantine.replace(
        invalid_records(
            parse_lines(read_landing_lines(warehouse.spark, landing_dirs), FACT_LAYOUT)
        )
    )
    log.info("Quarantined %d records.", quarantine.row_count())
    return quarantine

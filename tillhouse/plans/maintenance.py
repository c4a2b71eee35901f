"""Jobs that rewrite a stored event table: deduplication, enrichment and compaction."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import IntegrityError
from tillhouse.functions.dates import month_start_epoch_day
from tillhouse.operators.catalog import dedup_products, enrich_events
from tillhouse.operators.cleaning import dedup_events
from tillhouse.plans.dimension import replace_dimension
from tillhouse.plans.stages import compute_fingerprint
from tillhouse.schemas import ATTRIBUTE_SCHEMA, EVENT_COLUMNS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import (
    MONTH_PARTITION_COLUMN,
    Table,
    Warehouse,
    month_partition_filter,
)

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
FILE_BYTES = 128 * 2**20


def remove_duplicates(events: Table) -> tuple[int, int]:
    """Rewrite the table without exact duplicates and return its row counts before and after."""
    count_before = events.row_count()
    log.info("De-duplicating %s: total_rows_before=%d.", events.name, count_before)
    events.rewrite(dedup_events)
    count_after = events.row_count()
    log.info("De-duplicated %s: total_rows_after=%d.", events.name, count_after)
    return count_before, count_after


def _apply_products(events: Table, products: DataFrame, expected_count: int) -> None:
    def validate_row_count(enriched_df: DataFrame) -> None:
        if (actual_count := enriched_df.count()) != expected_count:
            raise IntegrityError(
                f"enrichment turned {expected_count} events into {actual_count}"
            )

    events.add_columns(ATTRIBUTE_SCHEMA)
    events.rewrite(lambda df: enrich_events(df, products), check=validate_row_count)


def fuse_catalog(
    warehouse: Warehouse, catalog: DataFrame, target: str = "events"
) -> Table:
    """Rebuild the product dimension and enrich an existing event table with its attributes."""
    events = warehouse.events(target)
    event_count = events.row_count()
    products = replace_dimension(warehouse, catalog)
    _apply_products(events, products.read(), event_count)
    log.info("Fused %d products into %d events.", products.row_count(), event_count)
    for row in events.read().take(PREVIEW_ROWS):
        log.info("Sample: %s", row.asDict())
    return events


def reenrich(events: Table, catalog_updates: DataFrame) -> None:
    """Re-enrich events from a newer catalogue export. Unmatched events keep their attributes."""
    _apply_products(events, dedup_products(catalog_updates), events.row_count())


def monthly_file_stats(events: Table) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) of each ``month`` partition."""
    month = F.regexp_extract(
        "path", rf"/{MONTH_PARTITION_COLUMN}=([^/]+)/[^/]+\z", 1
    ).try_cast("date")
    return (
        events.data_files()
        .groupBy(month.alias("month"))
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def compact(
    events: Table, target_file_bytes: int = FILE_BYTES, slack: int = 1
) -> DataFrame:
    """Compact the small files written by deliveries and streams, without changing any rows.

    A month's target file count is its size divided by ``target_file_bytes``, rounded up. It is
    rewritten only if it has more than ``slack`` times that many files. Returns each ``month`` with
    its ``files_before``, ``bytes_before`` and ``files_after``.
    """
    stats_before = materialize(monthly_file_stats(events))
    target_file_count = F.ceil(F.col("bytes") / target_file_bytes)
    fragmented_months = stats_before.filter(F.col("files") > slack * target_file_count)
    target_files_by_month = dict(
        fragmented_months.select(
            month_start_epoch_day("month"), target_file_count
        ).collect()
    )
    if target_files_by_month:
        expected_fingerprint = compute_fingerprint(
            events.read(month_partition_filter(target_files_by_month))
        )

        def validate_fingerprint(compacted_df: DataFrame) -> None:
            if compute_fingerprint(compacted_df) != expected_fingerprint:
                raise IntegrityError(
                    f"compaction would change the rows of {events.name}"
                )

        events.replace_months(
            target_files_by_month,
            _in_few_files(events, target_files_by_month),
            validate_fingerprint,
        )
    log.info("Compacted %d months of %s.", len(target_files_by_month), events.name)
    stats_after = monthly_file_stats(events).select(
        "month", F.col("files").alias("files_after")
    )
    combined_stats = stats_before.toDF(
        "month", "files_before", "bytes_before"
    ).unionByName(stats_after, True)
    return combined_stats.groupBy("month").agg(
        *(F.sum(name).alias(name) for name in combined_stats.columns[1:])
    )


def _in_few_files(
    events: Table, target_files_by_month: Mapping[int | None, int]
) -> DataFrame:
    """Repartition each month's rows by time to match its target file count.

    The input partition id is the last range key, so heavily duplicated rows are also spread out.
    """
    single_file_months = [
        month for month, count in target_files_by_month.items() if count == 1
    ]
    dfs = [
        events.read(month_partition_filter(single_file_months)).repartition(
            len(single_file_months) + 1, month_start_epoch_day("event_time")
        )
    ]
    for month in target_files_by_month.keys() - single_file_months:
        month_df = events.read(month_partition_filter([month])).withColumn(
            "_origin", F.spark_partition_id()
        )
        repartitioned_df = month_df.repartitionByRange(
            target_files_by_month[month], *EVENT_COLUMNS, "_origin"
        )
        dfs.append(repartitioned_df.drop("_origin"))
    return reduce(DataFrame.unionByName, dfs)

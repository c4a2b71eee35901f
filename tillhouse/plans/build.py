"""Build the warehouse from raw files: load, validate, deduplicate, enrich and audit."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_of
from tillhouse.operators.catalog import dedup_products, enrich_events, require_key
from tillhouse.operators.ranking import add_row_number
from tillhouse.plans.dimension import replace_dimension
from tillhouse.plans.stages import is_up_to_date, run_stage
from tillhouse.plans.validation import (
    VALIDATION_SCHEMA,
    accepted_records,
    validate_files,
    stage_parsed_records,
    require_accepted_file,
    validated,
)
from tillhouse.schemas import FILE_COLUMNS
from tillhouse.settings import CATALOG_FILES, MONTHLY_FILES
from tillhouse.sources import files
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.drops import (
    list_landing_files,
    read_landing_lines,
    read_listed_files,
)
from tillhouse.sources.layouts import DIMENSION_LAYOUT, FACT_LAYOUT
from tillhouse.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

CATALOG_VALIDATION_TABLE = "products_files"
FILES_PER_BATCH = 1000
_TOTAL_METRICS = (
    "total_rows",
    "total_rows_after_dedup",
    "items_count",
    "rows_with_category",
)
_AUDIT_ROWS_LOGGED = 50


@dataclass(frozen=True)
class RawFiles:
    """Landing directories and file names to load for events and the product catalog."""

    event_drops: Sequence[str]
    catalog_drops: Sequence[str]
    event_names: Sequence[str] = MONTHLY_FILES
    catalog_names: Sequence[str] = CATALOG_FILES


def dedup_and_enrich_events(raw_events: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicate events and add product attributes, shuffling each event at most once."""
    return enrich_events(
        raw_events.select(FACT_LAYOUT.columns), products, distinct=True
    )


def build_warehouse(
    warehouse: Warehouse,
    raw: RawFiles,
    target: str = "events",
    allow_empty: bool = True,
) -> Table:
    """Build the product dimension and the deduplicated, enriched event table in one run.

    All files are validated before any table is replaced. The audit is saved as ``<target>_audit``.
    """
    events = warehouse.events(target)
    event_validation = warehouse.table(f"{target}_files")
    catalog_validation = warehouse.table(CATALOG_VALIDATION_TABLE)
    event_lines = read_landing_lines(warehouse.spark, raw.event_drops, raw.event_names)
    catalog_lines = read_landing_lines(
        warehouse.spark, raw.catalog_drops, raw.catalog_names
    )
    with (
        validated(
            event_lines, FACT_LAYOUT, event_validation, allow_empty
        ) as raw_events,
        validated(
            catalog_lines, DIMENSION_LAYOUT, catalog_validation, allow_empty
        ) as catalog,
    ):
        products = replace_dimension(warehouse, catalog)
        events.replace(dedup_and_enrich_events(raw_events, products.read()))
    audit = warehouse.table(f"{target}_audit")
    audit.replace(
        audit_warehouse(event_validation.read(), products.read(), events.read())
    )
    _log_audit(audit.read())
    return events


def audit_warehouse(
    validation: DataFrame, products: DataFrame, events: DataFrame
) -> DataFrame:
    """Count loaded, deduplicated and categorised rows, products, and events per month and per type.

    The event table is scanned once. The four totals are always included, even when they are 0.
    """

    def make_metric(metric: str, count: Column, label: Column | None = None) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            F.lit(label).cast("string").alias("label"),
            count.alias("row_count"),
        )

    def unpivot(df: DataFrame, *metrics: Column) -> DataFrame:
        return df.select(F.inline(F.array(*metrics)))

    count, zero = F.col("n"), F.lit(0).cast("long")
    event_counts = events.groupBy(
        month_of("event_time").alias("month"), "event_type"
    ).agg(F.count("*").alias("n"), F.count("category_id").alias("categorised"))
    event_metrics = unpivot(
        event_counts,
        make_metric("total_rows_after_dedup", count),
        make_metric("rows_with_category", F.col("categorised")),
        make_metric("month", count, month_label("month")),
        make_metric("event_type", count, F.col("event_type")),
    )
    file_metrics = unpivot(
        validation.filter("accepted"), make_metric("total_rows", F.col("records"))
    )
    product_metrics = unpivot(
        products.agg(F.count("*").alias("n")),
        make_metric("items_count", count),
        *(make_metric(name, zero) for name in _TOTAL_METRICS),
    )
    all_metrics = event_metrics.unionByName(file_metrics).unionByName(product_metrics)
    return all_metrics.groupBy("metric", "label").agg(
        F.sum("row_count").alias("row_count")
    )


def _log_audit(audit: DataFrame) -> None:
    is_event_type = F.col("metric") == "event_type"
    order = [
        is_event_type,
        F.when(is_event_type, -F.col("row_count")),
        F.desc("metric"),
        "label",
    ]
    for metric, label, count in audit.orderBy(*order).take(_AUDIT_ROWS_LOGGED):
        log.info(
            "Audit: %s=%d.",
            metric if metric in _TOTAL_METRICS else f"{metric} {label!r}",
            count,
        )


class ResumableBuild:
    """A resumable warehouse build for long-running loads and growing landing directories.

    Event files are loaded in batches. Each batch writes its validation results, then its records,
    and is committed only once the records are complete; the next run overwrites an interrupted
    batch. Files are identified by directory and name, and are never loaded twice.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        raw: RawFiles,
        target: str = "events",
        allow_empty: bool = True,
    ):
        self._warehouse = warehouse
        self._raw = raw
        self._target = target
        self._spark = warehouse.spark
        self._allow_empty = allow_empty
        self._loaded = BatchTable(
            self._spark, warehouse.path(f"{target}_loaded"), FACT_LAYOUT.schema
        )
        self._ledger = BatchTable(
            self._spark, warehouse.path(f"{target}_ledger"), VALIDATION_SCHEMA
        )

    def verdicts(self) -> DataFrame:
        """Return the validation results of committed batches, one row per file per attempt."""
        return self._ledger.read(before=self._loaded.next_batch())

    def run(
        self,
        files_per_batch: int = FILES_PER_BATCH,
        max_batches: int | None = None,
        retry_rejected: bool = False,
    ) -> DataFrame | None:
        """Load pending files, publish the tables and return the audit.

        With ``max_batches``, stop after that many batches and return ``None`` if files remain.
        Set ``retry_rejected`` to reprocess previously rejected files after fixing them.
        """
        pending = self._pending_files(retry_rejected)
        num_pending = pending.count()
        for batches_loaded, offset in enumerate(range(0, num_pending, files_per_batch)):
            if batches_loaded == max_batches:
                log.info("Stopping with %d files still to load.", num_pending - offset)
                return None
            batch = pending.filter(
                F.col("turn").between(offset + 1, offset + files_per_batch)
            )
            self._load_batch(batch.select(*FILE_COLUMNS).collect())
        if not self._allow_empty:
            require_accepted_file(self.verdicts(), self._ledger.path)
        return self._publish()

    def _pending_files(self, retry_rejected: bool) -> DataFrame:
        """Return the event files still to be loaded, with their 1-based load order in ``turn``."""
        processed = self.verdicts().filter(
            F.col("accepted") | F.lit(not retry_rejected)
        )
        pending = (
            list_landing_files(self._spark, self._raw.event_drops)
            .filter(F.col("file_name").isin(*self._raw.event_names))
            .join(processed, list(FILE_COLUMNS), "left_anti")
        )
        return add_row_number(pending, FILE_COLUMNS, "turn")

    def _load_batch(self, batch_files: Sequence[tuple[str, str]]) -> None:
        batch_id = self._loaded.next_batch()
        with stage_parsed_records(
            read_listed_files(self._spark, self._raw.event_drops, batch_files),
            FACT_LAYOUT,
        ) as parsed:
            self._ledger.write(validate_files(parsed, FACT_LAYOUT), batch_id)
            validation = self._ledger.read_batches([batch_id])
            self._loaded.write(
                accepted_records(parsed, validation, FACT_LAYOUT), batch_id
            )
        log.info("Loaded batch %d, of %d files.", batch_id, len(batch_files))

    def _publish(self) -> DataFrame:
        warehouse, raw = self._warehouse, self._raw
        products = warehouse.products()
        events = warehouse.events(self._target)
        audit = warehouse.table(f"{self._target}_audit")

        catalog_fingerprint = f"{list(raw.catalog_names)}, {files.fingerprint_files(self._spark, raw.catalog_drops)}"
        if not is_up_to_date(products, catalog_fingerprint):
            lines = read_landing_lines(
                self._spark, raw.catalog_drops, raw.catalog_names
            )
            validation = warehouse.table(CATALOG_VALIDATION_TABLE)
            with validated(
                lines, DIMENSION_LAYOUT, validation, self._allow_empty
            ) as records:
                run_stage(
                    products,
                    catalog_fingerprint,
                    lambda: dedup_products(records),
                    require_key,
                )

        fingerprint = f"{self._loaded.next_batch()} event batches and catalogue {catalog_fingerprint}"
        run_stage(
            events,
            fingerprint,
            lambda: dedup_and_enrich_events(self._loaded.read(), products.read()),
        )
        run_stage(
            audit,
            fingerprint,
            lambda: audit_warehouse(self.verdicts(), products.read(), events.read()),
        )
        _log_audit(audit.read())
        return audit.read()

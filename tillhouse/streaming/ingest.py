"""Streaming ingestion of raw files and lines, typed events and catalog rows into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.measures import sum_amount
from tillhouse.operators.catalog import dedup_products
from tillhouse.operators.joins import distinct_anti_join
from tillhouse.plans.increments import merge_delivery
from tillhouse.schemas import (
    ENRICHED_EVENT_SCHEMA,
    FILE_COLUMNS,
    LINE_SCHEMA,
    EVENT_WITH_LINEAGE_SCHEMA,
    PRODUCT_SCHEMA,
    QUARANTINE_SCHEMA,
)
from tillhouse.sources.batches import BatchTable, KeyedTable
from tillhouse.sources.drops import read_landing_lines
from tillhouse.sources.layouts import FACT_LAYOUT
from tillhouse.sources.records import (
    clear_valid_line_text,
    invalid_records,
    parse_lines,
    select_valid_records,
)
from tillhouse.sources.tables import Warehouse
from tillhouse.streaming.job import StreamJob


class LineIngest(StreamJob):
    """Parses event lines, routing valid records to ``events`` and the rest to ``quarantine``."""

    name = "ingested_events"
    input_schema = LINE_SCHEMA

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.events = BatchTable(self.spark, self.path(), EVENT_WITH_LINEAGE_SCHEMA)
        self.quarantine = BatchTable(
            self.spark, self.path("quarantine"), QUARANTINE_SCHEMA
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._store)

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        parsed_df = clear_valid_line_text(parse_lines(lines_df, FACT_LAYOUT)).persist()
        try:
            self.events.write(select_valid_records(parsed_df, FACT_LAYOUT), batch_id)
            self.quarantine.write(invalid_records(parsed_df), batch_id)
        finally:
            parsed_df.unpersist()

    def read(self) -> DataFrame:
        """Return loaded and quarantined counts, price sum and latest event time per file."""
        records_df = self.events.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return records_df.groupBy(*FILE_COLUMNS).agg(
            F.count_if(F.isnull("reason")).alias("loaded"),
            F.count("reason").alias("quarantined"),
            sum_amount("price").alias("price_sum"),
            F.max("event_time").alias("max_time"),
        )


class FileIngest(LineIngest):
    """Applies ``LineIngest`` to CSV files, which must be fully written when they appear.

    Streaming text sources have no line numbers, so the stream carries only file paths, at most
    ``files_per_batch`` at a time. Each micro-batch reads its files in splits, like a batch load.
    """

    name = "ingested_files"
    input_format = "binaryFile"
    input_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    input_pattern = "*.csv"

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.select("path").writeStream.foreachBatch(self._store_files)

    def _store_files(self, files_df: DataFrame, batch_id: int) -> None:
        if paths := [row.path for row in files_df.collect()]:
            self._store(read_landing_lines(self.spark, paths), batch_id)


class WarehouseIngest(StreamJob):
    """Appends deduplicated events to the warehouse, enriched from the product dimension.

    Deduplication runs against the event table itself. This avoids a second copy of the log in the
    state store and lets the stream append to a table built by a batch job.
    """

    name = "events"

    def __init__(self, warehouse: Warehouse, target: str = name):
        super().__init__(warehouse)
        self.name = target
        self._events = warehouse.events(target)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self._events.create(ENRICHED_EVENT_SCHEMA)
        return stream_df.writeStream.foreachBatch(self._store)

    def _store(self, events_df: DataFrame, batch_id: int) -> None:
        merge_delivery(self._events, events_df, self.warehouse.products().read())

    def read(self) -> DataFrame:
        """Read the target event table."""
        return self._events.read()


class DimensionIngest(StreamJob):
    """Upserts the lowest-sorting catalog row seen per product and quarantines null product IDs."""

    name = "live_products"
    input_schema = PRODUCT_SCHEMA

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._products = KeyedTable(
            self.spark, self.path(), PRODUCT_SCHEMA, ["product_id"]
        )
        self.quarantine = BatchTable(
            self.spark, self.path("quarantine"), PRODUCT_SCHEMA
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._store)

    def _store(self, catalog_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(catalog_df.filter(F.isnull("product_id")), batch_id)
        existing_df = self._products.read(
            batch_id, matching=catalog_df.select("product_id").distinct()
        )
        deduped_df = dedup_products(existing_df.unionByName(catalog_df))
        self._products.upsert(distinct_anti_join(deduped_df, existing_df), batch_id)

    def read(self) -> DataFrame:
        """Return one row per product."""
        return self._products.read()

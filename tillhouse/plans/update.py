"""Restartable job that updates the product dimension, events and reports in a single run."""

from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of
from tillhouse.functions.measures import sum_amount, purchase_revenue
from tillhouse.operators.catalog import classify_changes, dedup_products, enrich_events
from tillhouse.operators.cleaning import purchases
from tillhouse.plans.build import dedup_and_enrich_events
from tillhouse.plans.dimension import replace_dimension, upsert_dimension
from tillhouse.plans.increments import (
    CustomerMetricsTable,
    DailySalesTable,
    merge_delivery,
    find_new_events,
)
from tillhouse.plans.maintenance import reenrich
from tillhouse.plans.stages import compute_fingerprint, run_stage
from tillhouse.schemas import ATTRIBUTE_COLUMNS
from tillhouse.session import session_settings
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import spooled
from tillhouse.sources.tables import Warehouse

_CHANGES_SCHEMA = "table_name string, rows_before bigint, rows_updated bigint"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


class ShopTables:
    """Manages the four warehouse tables that must stay consistent with each other."""

    def __init__(self, warehouse: Warehouse, target: str = "events"):
        self._warehouse = warehouse
        self.products = warehouse.products()
        self.events = warehouse.events(target)
        self.sales = DailySalesTable(warehouse)
        self.metrics = CustomerMetricsTable(warehouse)
        self._report = warehouse.table(f"{target}_update")

    def create(self, raw_events: DataFrame, catalog: DataFrame) -> None:
        """Run the initial load of a new warehouse from raw events and a raw catalogue."""
        with self._compressing():
            products = replace_dimension(self._warehouse, catalog)
            self.events.replace(dedup_and_enrich_events(raw_events, products.read()))
            self.sales.apply(raw_events, distinct=self.events.read())
            self.metrics.apply(raw_events, distinct=self.events.read())

    def update(self, delivery: DataFrame, catalog_updates: DataFrame) -> DataFrame:
        """Apply an event delivery and a catalogue export, and return one row of counts per table.

        Change counts are computed and persisted first, and every later step is idempotent. A run
        that is interrupted at any point and restarted produces the same tables and report.
        """
        input_fingerprint = f"delivery of {compute_fingerprint(delivery)}, catalogue of {compute_fingerprint(catalog_updates)}"
        run_stage(
            self._report,
            input_fingerprint,
            lambda: self._changes(delivery, dedup_products(catalog_updates)),
        )
        update_counts = dict(
            self._report.read().select("table_name", "rows_updated").collect()
        )

        with self._compressing():
            upsert_dimension(self._warehouse, catalog_updates)
            if update_counts["warehouse"]:
                reenrich(self.events, catalog_updates)
            merge_delivery(self.events, delivery, self.products.read())
            self.sales.apply(delivery)
            self.metrics.apply(delivery)

        count_columns = [
            "rows_before",
            "rows_after",
            "rows_updated",
            "rows_with_category",
        ]
        report = self._report.read().join(self._totals(), "table_name")
        self._report.replace(report.select("table_name", *count_columns, "revenue"))
        return self._report.read()

    def _compressing(self) -> AbstractContextManager[None]:
        """Use Zstandard unless the session sets a codec; Snappy compresses session ids poorly."""
        spark = self._warehouse.spark
        codec = spark.conf.get(_CODEC_SETTING, None) or "zstd"
        return session_settings(spark, {_CODEC_SETTING: codec})

    def _changes(self, delivery: DataFrame, incoming_products: DataFrame) -> DataFrame:
        """Return each table's current row count and the number of rows the update will change."""
        products = self.products.read()
        daily_sales = self.sales.read()
        user_metrics = self.metrics.read()
        changed_products = classify_changes(products, incoming_products).filter(
            F.col("outcome") == "updated"
        )
        attributes = F.struct(*ATTRIBUTE_COLUMNS)
        event_counts = (
            self.events.read().groupBy("product_id", *ATTRIBUTE_COLUMNS).count()
        )
        enriched_df = enrich_events(
            event_counts.withColumn("earlier", attributes), incoming_products
        )
        stale_count = (
            enriched_df.filter(attributes != F.col("earlier"))
            .agg(F.sum("count"))
            .first()[0]
        )
        with spooled(find_new_events(delivery, self.events.read)) as new_events:
            affected_days = (
                purchases(new_events)
                .select(day_of("event_time").alias("sale_day"))
                .distinct()
            )
            affected_users = new_events.select("user_id").distinct()
            rows = [
                ("products", products.count(), changed_products.count()),
                ("warehouse", self.events.row_count(), stale_count or 0),
                (
                    "daily_sales",
                    daily_sales.count(),
                    daily_sales.join(affected_days, "sale_day").count(),
                ),
                (
                    "customer_metrics",
                    user_metrics.count(),
                    user_metrics.join(affected_users, "user_id").count(),
                ),
            ]
        return create_literal_df(self._warehouse.spark, rows, _CHANGES_SCHEMA)

    def _totals(self) -> DataFrame:
        def compute_totals(name: str, df: DataFrame, **measures: Column) -> DataFrame:
            measures |= {"table_name": F.lit(name), "rows_after": F.count("*")}
            return df.agg(*(expr.alias(column) for column, expr in measures.items()))

        category_measures = {"rows_with_category": F.count("category_id")}
        table_totals = [
            compute_totals("products", self.products.read(), **category_measures),
            compute_totals(
                "warehouse",
                self.events.read(),
                **category_measures,
                revenue=purchase_revenue(),
            ),
            compute_totals(
                "daily_sales", self.sales.read(), revenue=sum_amount("revenue")
            ),
            compute_totals(
                "customer_metrics",
                self.metrics.read(),
                revenue=sum_amount("total_spent"),
            ),
        ]
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), table_totals
        )

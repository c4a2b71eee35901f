"""Input tables for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.customers import activity_features, rfm_features
from tillhouse.operators.catalog import dedup_products
from tillhouse.operators.cleaning import compact_event_log, dedup_events, union_events
from tillhouse.plans.build import RawFiles
from tillhouse.schemas import EVENT_SCHEMA, LINE_SCHEMA, PRODUCT_SCHEMA
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import Warehouse, scan_table


class ShopDataset:
    """Reader for the shop's input tables, stored in one directory as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = str(data_dir).rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the path of an input table."""
        return f"{self._folder}/{table_name}.parquet"

    def log(self) -> DataFrame:
        """Read the raw event log, including duplicates."""
        return scan_table(self._spark, self.path("shop_events"), EVENT_SCHEMA)

    def delivery(self) -> DataFrame:
        """Read the next event batch, including late-arriving and redelivered rows."""
        return scan_table(self._spark, self.path("event_delivery"), EVENT_SCHEMA)

    def log_with_delivery(self) -> DataFrame:
        """Return the union of the event log and the delivery, including duplicates."""
        return union_events(self.log(), self.delivery())

    def catalog(self) -> DataFrame:
        """Read the raw catalogue, including duplicate and null product IDs."""
        return scan_table(self._spark, self.path("product_catalog"), PRODUCT_SCHEMA)

    def catalog_refresh(self) -> DataFrame:
        """Read the updated catalogue export."""
        return scan_table(self._spark, self.path("catalog_refresh"), PRODUCT_SCHEMA)

    def event_lines(self) -> DataFrame:
        """Read the raw lines of the event CSV files."""
        return scan_table(self._spark, self.path("event_csv_lines"), LINE_SCHEMA)

    def catalog_lines(self) -> DataFrame:
        """Read the raw lines of the catalogue CSV files."""
        return scan_table(self._spark, self.path("catalog_csv_lines"), LINE_SCHEMA)

    def raw_files(self) -> RawFiles:
        """Return the raw input paths in the form the loaders expect."""
        return RawFiles(
            [self.path("event_csv_lines")], [self.path("catalog_csv_lines")]
        )

    def events(self) -> DataFrame:
        """Return the deduplicated event log."""
        return dedup_events(self.log())

    def products(self) -> DataFrame:
        """Build the product dimension by deduplicating the catalogue."""
        return dedup_products(self.catalog())

    def activity(self) -> DataFrame:
        """Compute event count, purchase count and spend per user."""
        return activity_features(self.events())

    def rfm(self) -> DataFrame:
        """Compute RFM features per customer as of the end of the season."""
        return rfm_features(compact_event_log(self.log()))


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the cluster's shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))

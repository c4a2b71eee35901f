"""Queries that export data to CSV and read it back."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.build import dedup_and_enrich_events
from tillhouse.plans.exports import export_by_month, export_purchases
from tillhouse.queries import common_sql as sql
from tillhouse.queries.inputs import ShopDataset
from tillhouse.sources import csv_files
from tillhouse.sources.scratch import new_scratch_path


def export_purchases_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export purchases in the reporting period, ordered by event time.

    ``row_position`` is contiguous across all output files, so consumers can check for missing
    files.
    """
    return export_purchases(
        ShopDataset(spark, data_dir).events(), new_scratch_path(spark, "export")
    )


EXPORT_PURCHASES_CSV_SQL = f"""
WITH {sql.PERIOD_PURCHASES}
SELECT row_number() OVER (ORDER BY event_time, user_id NULLS LAST, price NULLS LAST)
           AS row_position,
       user_id, event_time, price
FROM bought
"""


def export_warehouse_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deduplicated, enriched events losslessly, partitioned by month.

    Nulls, empty strings and the literal "NULL" remain distinct, so the files can serve as a backup.
    """
    dataset = ShopDataset(spark, data_dir)
    return export_by_month(
        dedup_and_enrich_events(dataset.log(), dataset.products()),
        new_scratch_path(spark, "export"),
    )


EXPORT_WAREHOUSE_CSV_SQL = f"""
WITH {sql.DEDUPED_EVENTS}, {sql.DIMENSION} SELECT * FROM clean LEFT JOIN dimension USING (product_id)
"""


def export_event_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw event log to CSV and read it back with its schema, preserving duplicates."""
    export_dir = new_scratch_path(spark, "export")
    csv_files.export_csv(ShopDataset(spark, data_dir).log(), export_dir)
    return csv_files.read_events_csv(spark, export_dir, multiLine=True)


EXPORT_EVENT_LOG_CSV_SQL = "SELECT * FROM shop_events"


def export_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw catalogue to CSV and read it back with its schema, preserving duplicates."""
    export_dir = new_scratch_path(spark, "export")
    csv_files.export_csv(ShopDataset(spark, data_dir).catalog(), export_dir)
    return csv_files.read_catalog_csv(spark, export_dir)


EXPORT_CATALOG_CSV_SQL = "SELECT * FROM product_catalog"


def read_export_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event log, read it back without a schema, and profile its columns.

    Shows the column types that a downstream tool would infer without our schema.
    """
    export_dir = new_scratch_path(spark, "export")
    csv_files.export_csv(ShopDataset(spark, data_dir).log(), export_dir)
    return csv_files.describe_columns(csv_files.read_csv_text(spark, export_dir))


READ_EXPORT_INFERRED_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {position} AS column_position,
           CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
                WHEN bool_and(TRY_CAST(cell AS DOUBLE) IS NOT NULL) THEN 'number'
                WHEN bool_and(TRY_CAST(cell AS TIMESTAMP) IS NOT NULL) THEN 'timestamp'
                ELSE 'text' END AS kind,
           count(*) AS present
    FROM (SELECT {column}::VARCHAR AS cell FROM shop_events) WHERE cell <> ''
    """ for position, column in enumerate(sql.EVENT_FIELDS.split(", "), start=1))

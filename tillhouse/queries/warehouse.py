"""Queries that build the warehouse and maintain its tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.catalog import enrich_events
from tillhouse.plans import build, dimension, maintenance, reports
from tillhouse.queries import common_sql as sql
from tillhouse.queries.inputs import ShopDataset, new_warehouse

_WAREHOUSE_CTES = f"""{sql.LOADED}, {sql.DIMENSION_RECORDS},
{sql.dedup_products_cte("dimension", "(FROM listed_accepted WHERE file_name = 'item.csv')")},
built AS (SELECT * FROM (SELECT DISTINCT * FROM loaded) LEFT JOIN dimension USING (product_id))"""


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from raw files in a single run and return its events.

    Events are deduplicated after type casting, so 1.5 and 1.50 are the same price. Events with no
    matching product are retained with null attributes.
    """
    return build.build_warehouse(
        new_warehouse(spark), ShopDataset(spark, data_dir).raw_files()
    ).read()


BUILD_WAREHOUSE_SQL = f"WITH {_WAREHOUSE_CTES} SELECT * FROM built"


def resume_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a build after its first file, resume it in a second run, and return the audit report.

    The report contains four totals, followed by event counts by month and by type. It matches the
    report from an uninterrupted build.
    """
    warehouse = new_warehouse(spark)
    raw_files = ShopDataset(spark, data_dir).raw_files()
    build.ResumableBuild(warehouse, raw_files).run(files_per_batch=1, max_batches=1)
    return build.ResumableBuild(warehouse, raw_files).run()


RESUME_WAREHOUSE_BUILD_SQL = f"""
WITH {_WAREHOUSE_CTES}
SELECT 'total_rows' AS metric, NULL::VARCHAR AS label, count(*) AS row_count FROM loaded
UNION ALL SELECT 'total_rows_after_dedup', NULL, count(*) FROM built
UNION ALL SELECT 'items_count', NULL, count(*) FROM dimension
UNION ALL SELECT 'rows_with_category', NULL, count(category_id) FROM built
UNION ALL SELECT 'month', strftime(event_time, '%Y-%m'), count(*) FROM built GROUP BY 2
UNION ALL SELECT 'event_type', event_type, count(*) FROM built GROUP BY 2
"""


def remove_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log to a table, then rewrite the table without exact duplicates.

    Duplicates come from redelivered files and would inflate every count. Events whose timestamps
    differ by even a microsecond are treated as distinct.
    """
    events_table = new_warehouse(spark).events()
    events_table.replace(ShopDataset(spark, data_dir).log())
    maintenance.remove_duplicates(events_table)
    return events_table.read()


REMOVE_DUPLICATE_EVENTS_SQL = "SELECT DISTINCT * FROM shop_events"


def build_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog by product and write it as the product dimension.

    Keeps the entire first row when ordered by category ID, category code and brand, so the result
    does not depend on input order.
    """
    catalog_df = ShopDataset(spark, data_dir).catalog()
    return dimension.replace_dimension(new_warehouse(spark), catalog_df).read()


PRODUCT_DIMENSION_SQL = f"WITH {sql.DIMENSION} SELECT * FROM dimension"


def upsert_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension, upsert the catalog refresh, and return the outcome for each product.

    All three attributes are overwritten for products in the refresh, even with nulls. Products
    missing from the refresh are retained.
    """
    dataset = ShopDataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    dimension.replace_dimension(warehouse, dataset.catalog())
    return dimension.upsert_dimension(warehouse, dataset.catalog_refresh())


UPSERT_PRODUCT_DIMENSION_SQL = f"""
WITH {sql.LATEST_PRODUCTS}
SELECT *, CASE WHEN product_id NOT IN (SELECT product_id FROM dimension) THEN 'inserted'
               WHEN product_id NOT IN (SELECT product_id FROM refreshed) THEN 'kept'
               WHEN product_id IN (SELECT product_id FROM (FROM refreshed EXCEPT FROM dimension))
                   THEN 'updated'
               ELSE 'unchanged' END AS outcome
FROM latest
"""


def enrich_events_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log to a table, then enrich it with product category and brand.

    Denormalizing lets reports group by these attributes without a join. No events are added or
    dropped, and unmatched products get null attributes.
    """
    dataset = ShopDataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.events().replace(dataset.log())
    return maintenance.fuse_catalog(warehouse, dataset.catalog()).read()


FUSE_CATALOG_INTO_EVENTS_SQL = f"""
WITH {sql.DIMENSION} SELECT * FROM shop_events LEFT JOIN dimension USING (product_id)
"""


def reenrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched event log, then update its product attributes from the catalog refresh.

    Attributes are overwritten for events whose product is in the refresh, even with nulls. All
    other events are unchanged.
    """
    dataset = ShopDataset(spark, data_dir)
    events_table = new_warehouse(spark).events()
    events_table.replace(enrich_events(dataset.log(), dataset.products()))
    maintenance.reenrich(events_table, dataset.catalog_refresh())
    return events_table.read()


REENRICH_EVENTS_SQL = f"""
WITH {sql.LATEST_PRODUCTS} SELECT * FROM shop_events LEFT JOIN latest USING (product_id)
"""


def publish_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse and its five standard reports, and return each table's row count.

    Intended for scheduled runs: after an interruption, or when the inputs are unchanged, only
    missing outputs are built.
    """
    dataset = ShopDataset(spark, data_dir)
    return reports.publish_reports(
        spark,
        dataset.path("shop_events"),
        dataset.path("product_catalog"),
        new_warehouse(spark).folder,
    )


PUBLISH_REPORT_SUITE_SQL = f"""
WITH {sql.PRICED_PURCHASES}
SELECT 'warehouse' AS table_name, count(*) AS row_count FROM clean
UNION ALL SELECT 'event_type_share', count(*) FROM (SELECT DISTINCT event_type FROM clean)
UNION ALL SELECT 'sales_trend_report',
                 count(DISTINCT event_time::DATE) + count(DISTINCT date_trunc('month', event_time))
          FROM bought
UNION ALL SELECT 'price_distribution_report', sign(count(*)) + sign(count(user_id)) FROM priced
UNION ALL SELECT 'customer_histograms', 9
UNION ALL SELECT 'customer_metrics', count(DISTINCT user_id) FROM clean
"""

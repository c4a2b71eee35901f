"""Queries that validate source files and load them into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import file_checks
from tillhouse.operators.catalog import enrich_events
from tillhouse.plans import loading
from tillhouse.plans.monthly import MonthlyTables
from tillhouse.queries import common_sql as sql
from tillhouse.queries.inputs import ShopDataset, new_warehouse
from tillhouse.settings import MONTHLY_FILES
from tillhouse.sources.layouts import (
    DIMENSION_LAYOUT,
    FACT_LAYOUT,
    IMPORT_LAYOUT,
    MONTHLY_LAYOUT,
)


def load_monthly_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each source CSV file into a table named after the file and return the loaded rows.

    Each month is stored as delivered, including duplicates. Files that are nested or whose names
    are not plain lowercase table names are skipped. A file with any invalid record is rejected
    entirely.
    """
    tables = MonthlyTables(new_warehouse(spark))
    tables.load(ShopDataset(spark, data_dir).raw_files().event_drops)
    return tables.read()


LOAD_MONTHLY_TABLES_SQL = rf"""
WITH {sql.MONTHLY_RECORDS}
SELECT file_name[:-5] AS table_name, {sql.EVENT_FIELDS}
FROM monthly_accepted WHERE regexp_full_match(file_name, '[a-z0-9_]+\.csv')
"""


def monthly_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly tables and report each table's file count, row count and size in bytes.

    Row counts and sizes are measured on the stored data, which makes rejected or unusually small
    months easy to spot.
    """
    tables = MonthlyTables(new_warehouse(spark))
    tables.load(ShopDataset(spark, data_dir).raw_files().event_drops)
    return tables.stats()


def union_monthly_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the season's monthly tables and union them into a single fact table.

    The monthly tables store product IDs as strings. Rows with a non-integer ID are quarantined;
    all other rows are tagged with their ``source_table``.
    """
    tables = MonthlyTables(new_warehouse(spark))
    tables.load(ShopDataset(spark, data_dir).raw_files().event_drops, MONTHLY_FILES)
    return tables.combine().read()


UNION_MONTHLY_TABLES_SQL = f"""
WITH {sql.MONTHLY_RECORDS}
SELECT file_name[:-5] AS source_table, event_time, event_type,
       TRY_CAST(product_id_text AS BIGINT) AS product_id, price::DECIMAL(18, 2) AS price,
       user_id, user_session
FROM monthly_accepted
WHERE {sql.IS_SEASON_FILE}
  AND (product_id_text IS NULL OR (regexp_full_match(product_id_text, '[+-]?[0-9]+')
                                   AND TRY_CAST(product_id_text AS BIGINT) IS NOT NULL))
"""


def import_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the catalogue files into the raw catalogue table, preserving duplicate IDs.

    The raw table records what the suppliers sent. Deduplication happens when the product dimension
    is built.
    """
    source_paths = ShopDataset(spark, data_dir).raw_files().catalog_drops
    return loading.import_catalog(new_warehouse(spark), source_paths).read()


IMPORT_CATALOG_SQL = f"""
WITH {sql.IMPORT_RECORDS}
SELECT {sql.PRODUCT_FIELDS} FROM imported_accepted WHERE file_name = 'item.csv'
"""


def load_event_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event fact table from the season's five monthly files.

    The load is a full refresh, so it is idempotent. Duplicates are preserved, and a file with any
    invalid record is rejected entirely.
    """
    source_paths = ShopDataset(spark, data_dir).raw_files().event_drops
    return loading.load_events(new_warehouse(spark), source_paths).read()


LOAD_EVENT_FACT_SQL = f"WITH {sql.LOADED} SELECT * FROM loaded"


def reload_enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an enriched event table and reload it from source files, preserving its wider schema.

    The files have no product attributes, so those columns are null until the events are joined to
    the catalogue again.
    """
    dataset = ShopDataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.events().replace(enrich_events(dataset.log(), dataset.products()))
    return loading.load_events(warehouse, dataset.raw_files().event_drops).read()


RELOAD_ENRICHED_TABLE_SQL = f"""
WITH {sql.LOADED}
SELECT *, NULL::BIGINT AS category_id, NULL::VARCHAR AS category_code, NULL::VARCHAR AS brand
FROM loaded
"""


def parse_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid event records with their source file and line number, and quarantine the rest.

    Use this instead of a strict load when one invalid line should not reject the entire file.
    """
    source_paths = ShopDataset(spark, data_dir).raw_files().event_drops
    return loading.salvage_events(new_warehouse(spark), source_paths).read()


PARSE_EVENT_LINES_SQL = f"""
WITH {sql.FACT_RECORDS}
SELECT folder, file_name, line_no, {sql.EVENT_FIELDS} FROM fact WHERE reason IS NULL
"""


def quarantine_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event records that fail load validation, each with its first rejection reason.

    The reason is ``malformed`` or the name of the invalid field. The file name and line number are
    included so the data producer can fix the record.
    """
    source_paths = ShopDataset(spark, data_dir).raw_files().event_drops
    return loading.quarantine_events(new_warehouse(spark), source_paths).read()


QUARANTINE_EVENT_LINES_SQL = f"""
WITH {sql.FACT_RECORDS}
SELECT folder, file_name, line_no, line_text, reason FROM fact WHERE reason IS NOT NULL
"""


def event_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event file's record count, invalid records, time range and out-of-month rows.

    The audit is read-only, so it can run before a load. A row is out of month if its event time
    falls outside the month in the file name.
    """
    return file_checks.event_file_audit(ShopDataset(spark, data_dir).event_lines())


EVENT_FILE_AUDIT_SQL = rf"""
WITH {sql.FACT_RECORDS}, {sql.MONTHLY_RECORDS},
checked AS (
    SELECT folder, file_name, line_no, f.reason AS fact_reason, m.reason AS monthly_reason,
           CASE WHEN f.reason IS NULL THEN f.event_time END AS valid_time
    FROM event_csv_lines
    LEFT JOIN fact f USING (folder, file_name, line_no)
    LEFT JOIN monthly m USING (folder, file_name, line_no))
SELECT folder, file_name, count(*) FILTER (line_no <> 1) AS records,
       count(monthly_reason) AS invalid_monthly, count(fact_reason) AS invalid_fact,
       min(line_no) FILTER (coalesce(fact_reason, monthly_reason) IS NOT NULL)
           AS first_invalid_line,
       min(valid_time) AS min_time, max(valid_time) AS max_time,
       CASE WHEN regexp_full_match(
                file_name, 'data_\d\d\d\d_(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\.csv')
            THEN count(*) FILTER (lower(strftime(valid_time, 'data_%Y_%b.csv')) <> file_name)
       END AS out_of_month
FROM checked GROUP BY folder, file_name
"""


def column_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and type violations per column for each of the four record layouts.

    Shows which column types are too narrow for the data. Malformed records that cannot be split
    into fields are excluded.
    """
    dataset = ShopDataset(spark, data_dir)
    event_violations = file_checks.column_violations(
        dataset.event_lines(), [MONTHLY_LAYOUT, FACT_LAYOUT]
    )
    catalog_violations = file_checks.column_violations(
        dataset.catalog_lines(), [IMPORT_LAYOUT, DIMENSION_LAYOUT]
    )
    return event_violations.unionByName(catalog_violations)


COLUMN_VIOLATION_COUNTS_SQL = f"""
WITH {sql.MONTHLY_RECORDS}, {sql.FACT_RECORDS}, {sql.IMPORT_RECORDS}, {sql.DIMENSION_RECORDS}
""" + " UNION ALL ".join(
    f"""
    SELECT '{layout}' AS schema_name, '{field}' AS column_name, count(*) AS checked,
           count(*) - count({field}_text) AS null_values,
           count({field}_text) - count({field}) AS violations
    FROM {cte_name} WHERE well_formed
    """
    for layout, cte_name, fields in [
        ("monthly", "monthly", sql.EVENT_FIELDS),
        ("fact", "fact", sql.EVENT_FIELDS),
        ("import", "imported", sql.PRODUCT_FIELDS),
        ("dimension", "listed", sql.PRODUCT_FIELDS),
    ]
    for field in fields.split(", ")
)


def clean_price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event record's raw price as a decimal, dropping records without a valid price.

    Other fields are not validated. Zero and negative prices are kept; non-numeric text, NaN and
    values with a decimal comma are dropped.
    """
    return file_checks.extract_valid_prices(ShopDataset(spark, data_dir).event_lines())


CLEAN_PRICE_TEXT_SQL = f"""
WITH {sql.FACT_RECORDS}
SELECT folder, file_name, line_no, price_text, price FROM fact WHERE price IS NOT NULL
"""

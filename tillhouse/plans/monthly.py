"""Load landing directories into one typed table per file name, and combine those tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.functions.fields import INTEGER
from tillhouse.plans.validation import validated
from tillhouse.schemas import PRICE_TYPE
from tillhouse.sources.drops import read_landing_lines
from tillhouse.sources.layouts import MONTHLY_LAYOUT
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import (
    Table,
    Warehouse,
    append_parquet,
    scan_table,
    list_tables,
)

log = logging.getLogger(__name__)

_LOADABLE_NAME = r"\A[a-z0-9_]+\.csv\z"


def _table_name() -> Column:
    return F.substring_index("file_name", ".", 1).alias("table_name")


class MonthlyTables:
    """Manages the per-file tables of a warehouse.

    Tables are stored as partition directories, ``monthly/table_name=<stem>``. Each works as a
    standalone table, while a single Spark job can read or write any number of them.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._path = warehouse.path("monthly")
        self._verdicts = warehouse.table("monthly_files")

    def table(self, name: str) -> Table:
        """Return the target table for files named ``<name>.csv``."""
        return Table(self._warehouse.spark, f"{self._path}/table_name={name}")

    def read(self) -> DataFrame:
        """Read all tables into one DataFrame with a ``table_name`` column."""
        schema = MONTHLY_LAYOUT.schema.add("table_name", StringType())
        df = scan_table(self._warehouse.spark, self._path, schema)
        return df.select("table_name", *MONTHLY_LAYOUT.columns)

    def create_views(self) -> None:
        """Register each table as a temporary view named after its source files."""
        for table in list_tables(self._warehouse.spark, self._path):
            table.read().createOrReplaceTempView(
                f"`{table.name.removeprefix('table_name=')}`"
            )

    def load(
        self, landing_dirs: Sequence[str], file_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Append each top-level CSV file in the landing directories to its table.

        Creates missing tables and returns the row count per table. Not idempotent: loading the
        same directory again appends its rows again.
        """
        lines = read_landing_lines(self._warehouse.spark, landing_dirs, file_names)
        loadable_lines = lines.filter(F.col("file_name").rlike(_LOADABLE_NAME))
        with validated(loadable_lines, MONTHLY_LAYOUT, self._verdicts) as records:
            for (name,) in (
                self._verdicts.read().select(_table_name()).distinct().toLocalIterator()
            ):
                self.table(name).create(MONTHLY_LAYOUT.schema)
            df = records.select(_table_name(), *MONTHLY_LAYOUT.columns)
            append_parquet(df.write.partitionBy("table_name"), self._path)
        row_counts = materialize(self.stats().select("table_name", "row_count"))
        for name, count in row_counts.toLocalIterator():
            log.info("Table %s has %d rows.", name, count)
        return row_counts

    def stats(self) -> DataFrame:
        """Return the last load's file counts per table, with each one's current rows and bytes."""
        load_stats = (
            self._verdicts.read()
            .groupBy(_table_name())
            .agg(
                F.count_if("accepted").alias("files_loaded"),
                F.count_if(~F.col("accepted")).alias("files_rejected"),
            )
        )
        storage_stats = (
            self.read()
            .groupBy("table_name", "_metadata.file_name", "_metadata.file_size")
            .count()
            .groupBy("table_name")
            .agg(
                F.sum("count").alias("row_count"),
                F.sum("file_size").alias("total_bytes"),
            )
        )
        return load_stats.join(storage_stats, "table_name", "left").fillna(0)

    def combine(
        self, table_names: Sequence[str] | None = None, target: str = "events"
    ) -> Table:
        """Combine all tables, or the named ones, into one table cast to the fact layout's types.

        Rows with a non-integer product id are quarantined individually in ``<target>_quarantine``.
        """
        df = self.read().withColumnRenamed("table_name", "source_table")
        if table_names is not None:
            df = df.filter(F.col("source_table").isin(*table_names))
        product_id = INTEGER.convert(F.col("product_id"))
        has_invalid_id = F.isnotnull("product_id") & product_id.isNull()
        typed_columns = {
            "product_id": product_id,
            "price": F.col("price").cast(PRICE_TYPE),
        }

        quarantine = self._warehouse.table(f"{target}_quarantine")
        quarantine.replace(df.filter(has_invalid_id))
        fact_table = self._warehouse.events(target)
        fact_table.replace(df.filter(~has_invalid_id).withColumns(typed_columns))
        log.info(
            "Combined %d rows and set %d aside.",
            fact_table.row_count(),
            quarantine.row_count(),
        )
        return fact_table

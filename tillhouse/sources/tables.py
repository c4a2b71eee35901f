"""Parquet tables with a declared schema and crash-safe overwrites.

Parquet files are immutable, and Spark empties a directory before overwriting it. Replacement data
for a populated table is therefore written once to a staging directory, then swapped in by renaming.
During the swap, the table metadata points readers to the staged data, and the next writer completes
any interrupted commit. Each table supports only one writer at a time.

Replaced data is deleted if this application wrote it. Data from an earlier application stays in the
staging directory until the next replacement overwrites it. When old data must not be retained,
``in_place`` copies the staged data over it instead, at the cost of a second write.
"""

import json
import re
import secrets
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tillhouse.errors import IntegrityError, MissingTableError, TillhouseError
from tillhouse.functions.dates import timestamp_literal, month_of
from tillhouse.session import use_small_splits
from tillhouse.settings import Period
from tillhouse.sources import files
from tillhouse.sources.literals import create_empty_df

# Partition column for event tables. Derived on write and dropped on read.
MONTH_PARTITION_COLUMN = "stored_month"
_METADATA_FOLDER = "_tables"

Check = Callable[[DataFrame], None]
Transform = Callable[[DataFrame], DataFrame]


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet path with the given schema, raising ``MissingTableError`` if it is missing."""
    if not files.exists(spark, path):
        raise MissingTableError(f"there is no table at {path}")
    return spark.read.schema(schema).parquet(path).select(schema.names)


def month_partition_filter(months: Collection[int | None]) -> Column:
    """Build a partition filter from ``month_start_epoch_day`` values; ``None`` matches nulls."""
    in_months = F.unix_date(MONTH_PARTITION_COLUMN).isin(
        [month for month in months if month is not None]
    )
    return F.when(F.isnull(MONTH_PARTITION_COLUMN), None in months).otherwise(in_months)


def period_partition_filter(period: Period) -> Column:
    """Build a partition filter for the months that overlap a period."""
    overlaps = F.lit(True)
    if period.start is not None:
        overlaps &= F.col(MONTH_PARTITION_COLUMN) >= month_of(
            timestamp_literal(period.start)
        )
    if period.end is not None:
        overlaps &= F.col(MONTH_PARTITION_COLUMN) <= month_of(
            timestamp_literal(period.end)
        )
    return overlaps


def append_parquet(writer: DataFrameWriter, path: str) -> None:
    """Append to a directory without committing leftover files from a killed write.

    By default, every write stages its files under attempt 0 and commits everything there, so a
    killed job's completed tasks would be committed with its retry. A random attempt ID avoids this.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
        path, mode="append"
    )


@dataclass(frozen=True)
class _TableMetadata:
    columns: dict
    partition_by: Sequence[str]
    built_from: str | None = None
    # The Spark application ID, if a single application wrote all the rows.
    written_by: str | None = None
    staged: bool = False
    in_place: bool = False
    # Month partitions that the staged data replaces; None means the whole table.
    staged_months: Sequence[int | None] | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


class Table:
    """A Parquet table. ``partition_by`` only applies when the table is first created."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        parent, _, self.name = self.path.rpartition("/")
        self._partition_by = partition_by
        prefix = f"{parent or '.'}/{_METADATA_FOLDER}/{self.name}"
        self._description_file = f"{prefix}.json"
        self._claim_file = f"{prefix}.claim"
        self._staging = f"{prefix}.staging"
        self._parked = f"{prefix}.parked"
        self._application = spark.sparkContext.applicationId

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return files.read_text(self.spark, self._description_file) is not None

    def built_from(self) -> str | None:
        """Return the input lineage recorded by the last ``replace``, if its data is current."""
        if self.exists() and files.exists(self.spark, self.path):
            metadata = self._describe()
            return None if metadata.staged else metadata.built_from
        return None

    def read(self, month_filter: Column | None = None) -> DataFrame:
        """Read the table, optionally filtering events by month.

        Build the filter with ``month_partition_filter`` or ``period_partition_filter``.
        """
        metadata = self._describe()
        is_staged = metadata.staged and files.exists(self.spark, self._staging)
        df = self._scan(
            self._staging if is_staged else self.path, metadata, month_filter
        )
        if metadata.staged_months is None:
            return df
        is_unchanged = ~month_partition_filter(metadata.staged_months)
        unchanged_df = self._scan(
            self.path,
            metadata,
            is_unchanged if month_filter is None else is_unchanged & month_filter,
        )
        return df.unionByName(unchanged_df)

    def row_count(self) -> int:
        """Return the exact row count."""
        return self.read().count()

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._claim_folder()
            writer_app_id = (
                None if files.exists(self.spark, self.path) else self._application
            )
            self._record(
                _TableMetadata(
                    schema.jsonValue(), self._partition_by, written_by=writer_app_id
                )
            )

    def recover(self) -> None:
        """Complete an interrupted commit. This moves files, so writers call it before reading."""
        self._settle()

    def add_columns(self, columns: StructType) -> None:
        """Add any missing columns to the schema. They read as null for existing rows."""
        metadata = self._settle()
        schema = metadata.schema
        new_fields = [field for field in columns if field.name not in schema.names]
        if new_fields:
            self._record(
                replace(
                    metadata, columns=StructType([*schema, *new_fields]).jsonValue()
                )
            )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name and filling missing columns with null."""
        metadata = self._settle(changing=True)
        with self._bounding_sort(df, metadata):
            append_parquet(
                self._writer(self._conform(df, metadata), metadata), self.path
            )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        metadata = self._settle(changing=True)
        with self._bounding_sort(df, metadata):
            self._overwrite(self.path, self._conform(df, metadata), metadata, "dynamic")

    def reload(self, df: DataFrame, check: Check | None = None) -> None:
        """Overwrite all rows but keep the schema, matching columns by name as ``append`` does."""
        self.replace(self._conform(df, self._describe()), check)

    def rewrite(
        self, transform: Transform, check: Check | None = None, in_place: bool = False
    ) -> None:
        """Overwrite the table with a transformation of its current rows, keeping the schema."""
        metadata = self._settle()
        self.replace(
            self._conform(transform(self.read()), metadata), check, in_place=in_place
        )

    def replace_months(
        self, months: Collection[int | None], df: DataFrame, check: Check | None = None
    ) -> None:
        """Overwrite month partitions in place; ``df`` must cover exactly the given months."""
        staged_metadata = replace(
            self._settle(), in_place=True, staged_months=list(months)
        )
        self._replace_through_staging(
            self._conform(df, staged_metadata), staged_metadata, check
        )

    def data_files(self) -> DataFrame:
        """Complete any interrupted commit, then list each data file's ``path`` and ``length``."""
        self._settle()
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, "path string, length bigint")
        return files.list_data_files(self.spark, [self.path]).select("path", "length")

    def replace(
        self,
        df: DataFrame,
        check: Check | None = None,
        built_from: str | None = None,
        in_place: bool = False,
    ) -> None:
        """Overwrite the table's data and schema with those of ``df``.

        ``check`` validates the written data before readers can see it and raises to reject it.
        If validation or the write fails, the existing data is preserved.
        """
        previous_metadata = self._settle() if self.exists() else None
        partition_by = (
            previous_metadata.partition_by if previous_metadata else self._partition_by
        )
        metadata = _TableMetadata(
            df.schema.jsonValue(), partition_by, built_from, self._application
        )
        if previous_metadata is None:
            self._claim_folder()
        elif check or files.exists(self.spark, self.path):
            self._replace_through_staging(
                df, replace(metadata, in_place=in_place), check
            )
            return
        with self._bounding_sort(df, metadata):
            self._overwrite(self.path, df, metadata)
        if check:
            check(self._scan(self.path, metadata))
        self._record(metadata)

    def _claim_folder(self) -> None:
        """Claim the directory, failing if it is non-empty and no earlier attempt claimed it."""
        if not files.exists(self.spark, self._claim_file):
            if entries := files.children(self.spark, self.path):
                raise TillhouseError(
                    f"will not write over {self.path}: it holds {entries[0]}"
                )
            files.write_text(self.spark, self._claim_file, "")

    def _replace_through_staging(
        self, df: DataFrame, metadata: _TableMetadata, check: Check | None
    ) -> None:
        owns_staging = not files.exists(self.spark, self._staging)
        owns_existing_data = self._describe().written_by == self._application
        try:
            with self._bounding_sort(df, metadata):
                self._overwrite(self._staging, df, metadata)
            owns_staging = True
            if check:
                check(self._scan(self._staging, metadata))
            self._record(replace(metadata, staged=True))
            owns_staging = metadata.in_place or owns_existing_data
            self._settle()
        finally:
            if owns_staging and not self._describe().staged:
                files.remove_temp_folder(self.spark, self._staging)

    def _settle(self, changing: bool = False) -> _TableMetadata:
        """Commit any staged data to the table directory. Must run before the next write."""
        metadata = self._describe()
        if metadata.in_place:
            overwrite_mode = "static" if metadata.staged_months is None else "dynamic"
            self._overwrite(
                self.path, self._scan(self._staging, metadata), metadata, overwrite_mode
            )
        elif metadata.staged and files.exists(self.spark, self._staging):
            if files.exists(self.spark, self.path):
                files.rename(self.spark, self.path, self._parked)
            files.rename(self.spark, self._staging, self.path)
        writer_app_id = (
            metadata.written_by if metadata.written_by == self._application else None
        )
        built_from = None if changing else metadata.built_from
        committed_metadata = _TableMetadata(
            metadata.columns, metadata.partition_by, built_from, writer_app_id
        )
        if committed_metadata != metadata:
            self._record(committed_metadata)
        if files.exists(self.spark, self._parked):
            files.rename(self.spark, self._parked, self._staging)
        return committed_metadata

    def _describe(self) -> _TableMetadata:
        content = files.read_text(self.spark, self._description_file)
        if content is None:
            raise MissingTableError(
                f"table {self.name!r} does not exist at {self.path}"
            )
        return _TableMetadata(**json.loads(content))

    def _record(self, metadata: _TableMetadata) -> None:
        files.write_text(
            self.spark, self._description_file, json.dumps(asdict(metadata))
        )

    def _conform(self, df: DataFrame, metadata: _TableMetadata) -> DataFrame:
        schema = metadata.schema.toNullable()
        unknown_columns = [name for name in df.columns if name not in schema.names]
        if unknown_columns:
            raise IntegrityError(
                f"table {self.name!r} has no columns {unknown_columns}"
            )
        return df.to(schema)

    def _scan(
        self, path: str, metadata: _TableMetadata, month_filter: Column | None = None
    ) -> DataFrame:
        schema = metadata.schema
        if path == self.path and not files.exists(self.spark, path):
            return create_empty_df(self.spark, schema)
        read_schema = StructType([*schema])
        if MONTH_PARTITION_COLUMN in metadata.partition_by:
            read_schema.add(MONTH_PARTITION_COLUMN, DateType())
        df = self.spark.read.schema(read_schema).parquet(path)
        if month_filter is not None:
            if MONTH_PARTITION_COLUMN not in read_schema.names:
                df = df.withColumn(MONTH_PARTITION_COLUMN, month_of("event_time"))
            df = df.filter(month_filter)
        return df.select(schema.names)

    def _overwrite(
        self,
        path: str,
        df: DataFrame,
        metadata: _TableMetadata,
        overwrite_mode: str = "static",
    ) -> None:
        self._writer(df, metadata).mode("overwrite").save(
            path, partitionOverwriteMode=overwrite_mode
        )

    @staticmethod
    def _bounding_sort(
        df: DataFrame, metadata: _TableMetadata
    ) -> AbstractContextManager[None]:
        """Use small input splits for partitioned writes, since each task sorts all its output."""
        return (
            use_small_splits(df.sparkSession)
            if metadata.partition_by
            else nullcontext()
        )

    @staticmethod
    def _writer(df: DataFrame, metadata: _TableMetadata) -> DataFrameWriter:
        if MONTH_PARTITION_COLUMN in metadata.partition_by:
            # The write already sorts by month. Also sorting by event type lets purchase reports
            # skip Parquet pages.
            with_month_df = df.withColumn(
                MONTH_PARTITION_COLUMN, month_of("event_time")
            )
            df = with_month_df.sortWithinPartitions(
                MONTH_PARTITION_COLUMN, "event_type"
            )
        return df.write.format("parquet").partitionBy(*metadata.partition_by)


def list_tables(spark: SparkSession, folder: str) -> list[Table]:
    """List the tables created directly under a directory."""
    entries = files.children(spark, f"{folder}/{_METADATA_FOLDER}")
    names = [name.removesuffix(".json") for name in entries if name.endswith(".json")]
    return [Table(spark, f"{folder}/{name}") for name in names]


@dataclass(frozen=True)
class Warehouse:
    """A directory of named tables."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table or other output."""
        if not re.fullmatch(r"[A-Za-z0-9]\w*", name):
            raise TillhouseError(f"{name!r} is not a table name")
        return f"{self.folder.rstrip('/')}/{name}"

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.path(name), partition_by)

    def events(self, name: str = "events") -> Table:
        """Return an event table, partitioned by month so incremental loads can prune partitions."""
        return self.table(name, [MONTH_PARTITION_COLUMN])

    def products(self) -> Table:
        """Return the product dimension table."""
        return self.table("products")

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        for table in list_tables(self.spark, self.folder):
            table.read().createOrReplaceTempView(f"`{table.name}`")

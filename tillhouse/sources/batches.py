"""Tables stored as numbered batches, for incremental and streaming loads.

Each batch has its own folder and is committed only once Spark writes its ``_SUCCESS`` marker.
Writes are idempotent: reusing a batch ID overwrites that batch, so a retried job neither loses
nor duplicates rows. Write cost scales with the size of the batch rather than the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from tillhouse.errors import TillhouseError
from tillhouse.operators.joins import bloom_prefilter
from tillhouse.sources import files
from tillhouse.sources.literals import to_nullable_schema, create_empty_df

BATCH_COLUMN = "batch"
_TOMBSTONE_COLUMN = "removed"
_PARTITION_COLUMN = "part"
_MAX_BROADCAST_KEYS = 2_000_000


class BatchTable:
    """An append-only Parquet table with one folder per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = to_nullable_schema(schema)
        self._partition_by = partition_by

    def folder(self, batch_id: int) -> str:
        """Return the folder path of a batch."""
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def batches(self, before: int | None = None) -> list[int]:
        """Return sorted committed batch IDs. Writes are serial, so only the last can be partial."""
        names = files.children(self.spark, self.path)
        batch_ids = sorted(
            int(name.split("=")[1])
            for name in names
            if name.startswith(f"{BATCH_COLUMN}=")
        )
        batch_ids = [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]
        if batch_ids and not files.exists(
            self.spark, f"{self.folder(batch_ids[-1])}/_SUCCESS"
        ):
            batch_ids.pop()
        return batch_ids

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, overwriting any previous attempt."""
        (
            df.to(self.schema)
            .write.partitionBy(*self._partition_by)
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(self.folder(batch_id), mode="overwrite")
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID below ``before``."""
        return self.read_batches(self.batches(before)).drop(BATCH_COLUMN)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the ``batch`` column."""
        schema = StructType([*self.schema]).add(BATCH_COLUMN, LongType())
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids)).select(schema.names)


class KeyedTable:
    """A merge-on-read table with one current row per key, where each batch stores changed rows.

    Reads return the latest version of each key. Rows are hashed on the first key column into
    ``parts`` partitions, so lookups can prune partitions. From batch ``parts`` on, each batch also
    compacts one partition, round-robin. This supersedes old batches without a full table rewrite.

    Snapshots for the last ``parts`` batches are retained for retries and slow readers. Data that
    none of them needs is deleted if this instance wrote it, which bounds storage for long streams.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        parts: int = 16,
    ):
        self.spark = spark
        self.keys = list(keys)
        schema = (
            to_nullable_schema(schema)
            .add(_TOMBSTONE_COLUMN, BooleanType())
            .add(_PARTITION_COLUMN, LongType())
        )
        self._versions = BatchTable(spark, path, schema, [_PARTITION_COLUMN])
        self._parts = parts
        self._written: set[int] = set()
        self._part = F.pmod(
            F.xxhash64(F.col(keys[0]).cast(schema[keys[0]].dataType)), parts
        )

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return self._versions.next_batch()

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot before one of the last ``parts`` batches.

        ``matching`` holds the distinct values of the first key column to filter on. Non-matching
        rows are dropped before any shuffle.
        """
        if before is not None and before < self._oldest_readable():
            raise TillhouseError(
                f"{self._versions.path} has moved too far past batch {before}"
            )
        batch_ids = self._live_batches(before)
        versions_df = self._versions.read_batches(batch_ids)
        if matching is not None and batch_ids:
            keys_per_partition = dict(matching.groupBy(self._part).count().collect())
            versions_df = versions_df.filter(
                F.col(_PARTITION_COLUMN).isin(list(keys_per_partition))
            )
            if sum(keys_per_partition.values()) <= _MAX_BROADCAST_KEYS:
                matching = F.broadcast(matching)
            else:
                versions_df = bloom_prefilter(versions_df, matching)
            versions_df = versions_df.join(matching, matching.columns, "left_semi")
        if len(batch_ids) > 1:
            versions_df = self._latest(versions_df)
        return versions_df.filter(~F.col(_TOMBSTONE_COLUMN)).drop(
            _TOMBSTONE_COLUMN, _PARTITION_COLUMN, BATCH_COLUMN
        )

    def upsert(
        self, df: DataFrame, batch_id: int, removed: Column | bool = False
    ) -> None:
        """Upsert ``df``, which must have one row per key. Delete keys where ``removed`` is true."""
        metadata_columns = {
            _TOMBSTONE_COLUMN: F.lit(removed),
            _PARTITION_COLUMN: self._part,
            BATCH_COLUMN: F.lit(batch_id),
        }
        changes_df = df.withColumns(metadata_columns)
        num_prior_batches = len(self._versions.batches(batch_id))
        if num_prior_batches >= self._parts:
            existing_df = self._versions.read_batches(self._live_batches(batch_id))
            compaction_df = existing_df.filter(
                F.col(_PARTITION_COLUMN) == num_prior_batches % self._parts
            )
            changes_df = self._latest(
                compaction_df.union(changes_df.select(compaction_df.columns))
            )
            changes_df = changes_df.filter(
                ~F.col(_TOMBSTONE_COLUMN) | (F.col(BATCH_COLUMN) == batch_id)
            )
        self._versions.write(changes_df.hint("rebalance", _PARTITION_COLUMN), batch_id)
        self._written.add(batch_id)
        if num_prior_batches >= 2 * self._parts:
            self._release_superseded()

    def _oldest_readable(self) -> int:
        """Return the ID following the last batch that is more than one compaction cycle old."""
        return max(self._versions.batches()[: -self._parts], default=-1) + 1

    def _release_superseded(self) -> None:
        """Delete superseded data this instance wrote. Commit markers preserve the batch count."""
        oldest_retained_id = min(self._live_batches(self._oldest_readable()), default=0)
        for batch_id in [
            batch_id for batch_id in self._written if batch_id < oldest_retained_id
        ]:
            folder = self._versions.folder(batch_id)
            for partition in range(self._parts):
                files.remove_temp_folder(
                    self.spark, f"{folder}/{_PARTITION_COLUMN}={partition}"
                )
            self._written.remove(batch_id)

    def _live_batches(self, before: int | None) -> list[int]:
        """Return all batch IDs, or just the last cycle once every partition has been compacted."""
        batch_ids = self._versions.batches(before)
        return (
            batch_ids[-self._parts :]
            if len(batch_ids) >= 2 * self._parts
            else batch_ids
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(BATCH_COLUMN))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

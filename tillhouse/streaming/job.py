"""Base class for streaming jobs, providing a file source, checkpointing and start/resume logic."""

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.schemas import EVENT_SCHEMA
from tillhouse.session import is_local, session_settings
from tillhouse.sources.tables import Warehouse

FILES_PER_BATCH = 1000
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# State never expires, so keep it on disk in RocksDB with changelog checkpointing. Row count
# tracking for progress reports is disabled because it adds a read before every write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _use_state_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply state store defaults for unset configs; a query copies them at startup.

    Adaptive query execution cannot resize state partitions, so their number is based on core count.
    """
    num_cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get(_PARTITIONS_SETTING))
    num_partitions = (
        num_cores if is_local(spark) else max(num_cores, shuffle_partitions)
    )
    settings = {**_STATE_SETTINGS, _PARTITIONS_SETTING: str(num_partitions)}
    unset_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, unset_settings)


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint in a warehouse under the job name."""

    name: str
    input_format = "parquet"
    input_schema: StructType | str = EVENT_SCHEMA
    input_pattern = "*"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def path(self, suffix: str = "") -> str:
        """Return the path of the job's main table, or of the auxiliary output with ``suffix``."""
        return self.warehouse.path(f"{self.name}_{suffix}" if suffix else self.name)

    def watch(
        self,
        input_path: str,
        files_per_batch: int = FILES_PER_BATCH,
        pattern: str | None = None,
    ) -> DataFrame:
        """Create a stream that recursively reads input files matching a glob pattern."""
        return self.spark.readStream.load(
            input_path,
            format=self.input_format,
            schema=self.input_schema,
            recursiveFileLookup=True,
            pathGlobFilter=pattern or self.input_pattern,
            maxFilesPerTrigger=files_per_batch,
            # By default, Spark skips files more than a week older than the newest one.
            maxFileAge="36500d",
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists.

        With a trigger interval such as ``"1 minute"``, the query keeps running. Without one, it
        processes all available data and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(stream_df).option(
            "checkpointLocation", self.path("checkpoint")
        )
        with _use_state_defaults(stream_df.sparkSession):
            return writer.trigger(**trigger).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of its last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

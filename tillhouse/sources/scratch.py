"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.session import is_local
from tillhouse.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise TillhouseError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors see"
            )
        folder = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint so that it can be reused without recomputing."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def spool(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize ``df`` to a temporary Parquet folder that is deleted when the application exits.

    Unlike a checkpoint, this gives Spark accurate size statistics and allows column pruning.
    ``options`` are passed to the Parquet writer.
    """
    folder = new_scratch_path(df.sparkSession, "spool")
    spooled_df = _written(df, folder, options)
    files.remove_temp_folder_at_exit(df.sparkSession, folder)
    return spooled_df


@contextmanager
def spooled(
    df: DataFrame, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Like ``spool``, but clean up when the ``with`` block exits, for data too large to retain."""
    folder = new_scratch_path(df.sparkSession, "spool")
    try:
        yield _written(df, folder, options)
    finally:
        files.remove_temp_folder(df.sparkSession, folder)


def _written(
    df: DataFrame, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    df.write.options(**(options or {})).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

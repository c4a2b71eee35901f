"""Replay a table through a streaming job for backfills or testing on known data."""

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources import files
from tillhouse.sources.tables import scan_table
from tillhouse.streaming.job import StreamJob


def replay(source_path: str, job: StreamJob, num_batches: int = 3) -> DataFrame:
    """Stream a Parquet table through the job in micro-batches and return the job's output.

    The query stops after the oldest file and resumes from its checkpoint for the rest, like a
    scheduled job. A table with enough files is read directly. Otherwise, it is first split into
    consecutive chunks in the job's inbox directory.
    """
    spark = job.spark
    source_df = scan_table(spark, source_path, job.input_schema)
    file_count, oldest_file = _get_file_count_and_oldest(spark, source_path)
    if file_count < max(num_batches, 2):
        source_path = job.path("inbox")
        rows_per_file = math.ceil(source_df.count() / num_batches)
        if not files.exists(spark, f"{source_path}/_SUCCESS"):
            source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                source_path, mode="overwrite"
            )
        file_count, oldest_file = _get_file_count_and_oldest(spark, source_path)
    files_per_batch = max(math.ceil((file_count - 1) / max(num_batches - 1, 1)), 1)
    for pattern in (re.escape(oldest_file), "*"):
        job.start(job.watch(source_path, files_per_batch, pattern)).awaitTermination()
    return job.read()


def _get_file_count_and_oldest(spark: SparkSession, table_path: str) -> tuple[int, str]:
    """Return the number of data files and the name of the oldest file."""
    files_df = files.list_data_files(spark, [table_path])
    oldest_path = F.min(F.struct("modificationTime", "path"))["path"]
    return tuple(
        files_df.agg(F.count("*"), F.substring_index(oldest_path, "/", -1)).first()
    )

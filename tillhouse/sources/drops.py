"""Read landing files into a DataFrame of numbered lines.

Each landing path in ``drops`` is a folder of text files or a single file. A path ending in
``.parquet`` is a table of already numbered lines: ``folder, file_name, line_no, line_text``.
"""

import json
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.errors import TillhouseError
from tillhouse.schemas import FILE_COLUMNS, LINE_SCHEMA
from tillhouse.sources import files
from tillhouse.sources.literals import create_empty_df, create_literal_df
from tillhouse.sources.records import HIDDEN_FILE_LINE
from tillhouse.sources.scratch import materialize

# A million splits cover about 130 TB of text and take a few hundred megabytes to broadcast.
_MAX_BROADCAST_SPLITS = 1_000_000
_LEAST_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def read_landing_lines(
    spark: SparkSession, drops: Sequence[str], names: Sequence[str] | None = None
) -> DataFrame:
    """Read the lines of all landing files, optionally filtered by file name.

    ``file_name`` is relative to the landing folder, so a nested file never matches a base name.
    """
    tables, folders = _split_tables_and_folders(spark, drops)
    dfs = [spark.read.schema(LINE_SCHEMA).parquet(*tables)] if tables else []
    if folders:
        dfs.append(_add_line_numbers(_scan_text(spark, folders, names), folders))
        dfs.append(_build_hidden_file_placeholders(spark, folders))
    lines_df = reduce(DataFrame.unionByName, dfs)
    return (
        lines_df if names is None else lines_df.filter(F.col("file_name").isin(*names))
    )


def read_listed_files(
    spark: SparkSession, drops: Sequence[str], listed: Sequence[tuple[str, str]]
) -> DataFrame:
    """Read the lines of a batch of files from ``list_landing_files``, skipping other text files."""
    tables, folders = _split_tables_and_folders(spark, drops)
    dfs = [spark.read.schema(LINE_SCHEMA).parquet(*tables)] if tables else []
    roots = {unquote(files.get_folder_uri(spark, folder)) for folder in folders}
    if paths := [f"{folder}/{name}" for folder, name in listed if folder in roots]:
        dfs.append(_add_line_numbers(_scan_text(spark, paths, None), folders))
        dfs.append(_build_hidden_file_placeholders(spark, folders))
    requested_files = F.from_json(F.lit(json.dumps(listed)), "array<array<string>>")
    requested_df = spark.range(1, numPartitions=1).select(
        F.explode(requested_files).alias("file")
    )
    lines_df = reduce(DataFrame.unionByName, dfs)
    # The range filter lets Parquet skip row groups belonging to other folders.
    pruned_df = lines_df.filter(F.col("folder").between(min(listed)[0], max(listed)[0]))
    return pruned_df.join(
        F.broadcast(requested_df), F.array(*FILE_COLUMNS) == F.col("file"), "left_semi"
    )


def list_landing_files(spark: SparkSession, drops: Sequence[str]) -> DataFrame:
    """List the ``folder`` and ``file_name`` of each non-empty file without reading its contents."""
    tables, folders = _split_tables_and_folders(spark, drops)
    dfs = (
        [spark.read.schema(LINE_SCHEMA).parquet(*tables).select(*FILE_COLUMNS)]
        if tables
        else []
    )
    if folders:
        files_df = files.list_data_files(spark, folders)
        file_columns = _file_columns(spark, folders, F.col("_metadata.file_path"))
        dfs.append(files_df.filter(F.col("length") > 0).select(file_columns))
        dfs.append(
            _build_hidden_file_placeholders(spark, folders).select(*FILE_COLUMNS)
        )
    return reduce(DataFrame.unionByName, dfs).distinct()


def _split_tables_and_folders(
    spark: SparkSession, drops: Sequence[str]
) -> tuple[list[str], list[str]]:
    if isinstance(drops, str) or not drops:
        raise ValueError("give the drops as a list of one or more paths")
    tables, folders = [], []
    for landing_path in dict.fromkeys(path.rstrip("/") for path in drops):
        if not files.exists(spark, landing_path):
            raise TillhouseError(f"there is nothing to load at {landing_path}")
        (tables if landing_path.endswith(".parquet") else folders).append(landing_path)
    return tables, folders


def _file_columns(
    spark: SparkSession, folders: Sequence[str], uri: Column
) -> list[Column]:
    """Split a file URI into its landing folder and its path relative to that folder."""
    roots = sorted(
        {files.get_folder_uri(spark, folder) for folder in folders},
        key=len,
        reverse=True,
    )
    pattern = rf"\A({'|'.join(map(re.escape, roots))})/(.+)\z"

    def decode_group(group: int) -> Column:
        encoded = F.regexp_extract(uri, pattern, group)
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

    return [decode_group(1).alias("folder"), decode_group(2).alias("file_name")]


def _clone_session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session, pinning its file splits so they do not vary with the core count."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    if cloned_session.conf.get(_LEAST_SPLITS_SETTING, None) is None:
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_cores = spark.sparkContext.defaultParallelism
        cloned_session.conf.set(
            _LEAST_SPLITS_SETTING, max(shuffle_partitions, num_cores)
        )
    return cloned_session


def _scan_text(
    spark: SparkSession, paths: Sequence[str], names: Sequence[str] | None
) -> DataFrame:
    """Read each line as ``value``, with its file ``uri``, ``split`` and a consecutive ``id``.

    Splits depend on the config of the session that listed the files, so they match across scans.
    """
    reader = _clone_session_with_fixed_splits(spark).read.options(
        recursiveFileLookup=True, lineSep="\n"
    )
    if names:
        base_names = (
            re.escape(name.rpartition("/")[2]).replace(",", r"\,") for name in names
        )
        reader = reader.option("pathGlobFilter", "{" + ",".join(base_names) + "}")
    text_df = reader.text(files.escape_glob_paths(paths)).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        "value",
    )
    # The union rebinds the DataFrame to the caller's session.
    return create_empty_df(spark, text_df.schema).union(text_df)


def _build_hidden_file_placeholders(
    spark: SparkSession, folders: Sequence[str]
) -> DataFrame:
    """Build a placeholder line for each hidden CSV file Spark skips, so the load reports it."""
    hidden_uris = {
        (uri,)
        for folder in folders
        for uri in files.list_hidden_files(spark, folder, ".csv")
    }
    file_columns = _file_columns(spark, folders, F.col("uri"))
    hidden_df = create_literal_df(spark, sorted(hidden_uris), "uri string")
    return hidden_df.select(*file_columns, F.lit(HIDDEN_FILE_LINE).alias("line_no")).to(
        LINE_SCHEMA
    )


def _add_line_numbers(text: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Add per-file line numbers without reading a whole file in a single task.

    Row IDs are consecutive within each file split. The first scan counts the lines per split to
    compute the offset from row IDs to line numbers. The second scan applies the offsets and fails
    on any split or ID that the first scan did not see.
    """
    split_stats_df = text.groupBy("uri", "split").agg(
        F.count("*").alias("n"), F.min("id").alias("first")
    )
    lines_before = F.sum("n").over(Window.partitionBy("uri").orderBy("split")) - F.col(
        "n"
    )
    file_columns = _file_columns(text.sparkSession, folders, F.col("uri"))
    splits_df = materialize(
        split_stats_df.select("*", *file_columns, lines_before.alias("before"))
    )
    if splits_df.count() <= _MAX_BROADCAST_SPLITS:
        splits_df = F.broadcast(splits_df)
    offset = F.col("id") - F.col("first")
    value = F.col("value")
    mismatch_error = F.raise_error(
        F.concat("uri", F.lit(" or its splits changed while it was read"))
    )
    lineage = F.struct(*FILE_COLUMNS, (F.col("before") + offset + 1).alias("line_no"))
    validated_lineage = F.when(offset.between(0, F.col("n") - 1), lineage).otherwise(
        mismatch_error
    )
    # Trim by bytes: trimming by characters could drop an invalid last byte along with the CR.
    trimmed = F.substring(value.cast("binary"), 1, F.octet_length(value) - 1).cast(
        "string"
    )
    line_text = F.when(value.endswith("\r"), trimmed).otherwise(value)
    joined_df = text.join(splits_df, ["uri", "split"], "left").withColumn(
        "origin", validated_lineage
    )
    return joined_df.select("origin.*", line_text.alias("line_text"))

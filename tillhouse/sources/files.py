"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark reads."""

import re
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_folder_uri(spark: SparkSession, path: str) -> str:
    """Return the URI of a folder, or of a file's parent folder, in the format Spark reports."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    folder = status.getPath() if status.isDirectory() else status.getPath().getParent()
    return _get_filesystem_and_path(spark, folder.toString())[1].toUri().toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that is the same on every executor. The path need not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a temporary folder. The caller must have written it in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_temp_folder_at_exit(spark: SparkSession, path: str) -> None:
    """Like ``remove_temp_folder``, but deferred until the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small file written by ``write_text``, or return ``None`` if it does not exist."""
    for candidate in (path, f"{path}.new"):
        fs, hadoop_path = _get_filesystem_and_path(spark, candidate)
        if fs.exists(hadoop_path):
            with closing(fs.open(hadoop_path)) as stream:
                return bytes(stream.readAllBytes()).decode()
    return None


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a small UTF-8 file so that the update appears atomic to ``read_text``.

    Most file systems delete the target before renaming over it. During that gap, the complete
    new content is available at ``<path>.new``.
    """
    fs, temp_path = _get_filesystem_and_path(spark, f"{path}.draft")
    with closing(fs.create(temp_path, True)) as stream:
        stream.write(content.encode())
    _rename_over(spark, f"{path}.draft", f"{path}.new")
    _rename_over(spark, f"{path}.new", path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, failing if the target already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"could not rename {source} to {target}")


def _rename_over(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_filesystem_and_path(spark, source)
    rename_mode = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_mode, 1)
    options[0] = rename_mode.OVERWRITE
    _get_hadoop_class(spark, "FileUtil").rename(
        fs, source_path, _get_filesystem_and_path(spark, target)[1], options
    )


def list_hidden_files(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """List the URIs of ``_*<suffix>`` files, which Spark skips, at or directly under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = [fs.getFileStatus(hadoop_path)]
    if statuses[0].isDirectory():
        (escaped_path,) = escape_glob_paths([path])
        statuses = (
            fs.globStatus(
                _get_filesystem_and_path(spark, f"{escaped_path}/_*{suffix}")[1]
            )
            or []
        )
    paths = [status.getPath().toString() for status in statuses if status.isFile()]
    hidden_paths = [path for path in paths if path.rpartition("/")[2].startswith("_")]
    return [
        _get_filesystem_and_path(spark, path)[1].toUri().toString()
        for path in hidden_paths
    ]


def escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark's readers treat the paths literally."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of every data file under ``paths``."""
    files_df = spark.read.load(
        escape_glob_paths(paths), format="binaryFile", recursiveFileLookup=True
    )
    return files_df.select("path", "length", "modificationTime")


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint that changes if a file under ``paths`` is added, deleted or modified."""
    files_df = list_data_files(spark, paths)
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*files_df.columns))
    ).first()
    return f"{count} files, digest {digest}"

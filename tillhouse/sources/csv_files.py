"""Lossless reading and writing of CSV files with a header.

By default, Spark trims whitespace, truncates timestamps to milliseconds, escapes with backslashes
and reads empty strings as null. Here null is an unquoted empty field, an empty string is ``""``
and quotes are escaped by doubling.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import TillhouseError
from tillhouse.schemas import EVENT_SCHEMA, PRODUCT_SCHEMA
from tillhouse.sources import files

ROWS_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_FILE_PREFIXES = ("part-", "_SUCCESS", "_temporary")
_WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_READ_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS][' UTC']"
# Patterns for type inference, ordered from the narrowest type to the widest.
_TYPE_PATTERNS = {
    "integer": r"[+-]?\d+",
    "number": r"[+-]?(?:\d++\.?\d*+|\.\d+)(?:[eE][+-]?\d+)?",
    "timestamp": r"[+-]?\d{4,6}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?(?: UTC)?",
}


def _require_only_exports(spark: SparkSession, folder: str) -> None:
    names = files.children(spark, folder)
    unexpected = [
        name
        for name in names
        if not (name.startswith(_EXPORT_FILE_PREFIXES) or "=" in name)
    ]
    if names and not unexpected:
        is_export_file = F.col("path").rlike(r"/part-[^/]+\.csv\z")
        unexpected = [
            file.path
            for file in files.list_data_files(spark, [folder])
            .filter(~is_export_file)
            .take(1)
        ]
    if unexpected:
        raise TillhouseError(f"will not write over {folder}: it holds {unexpected[0]}")


def export_csv(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write ``df`` to a folder of CSV files, overwriting any previous export.

    Multiline CSV files are not splittable and are each read by a single task, so files are
    capped at ``rows_per_file`` rows.
    """
    _require_only_exports(df.sparkSession, folder)
    (
        df.write.partitionBy(*partition_by)
        .options(
            **_CSV_OPTIONS,
            timestampNTZFormat=_WRITE_TIMESTAMP_FORMAT,
            partitionOverwriteMode="static",
        )
        .option("maxRecordsPerFile", rows_per_file)
        .csv(folder, mode="overwrite", lineSep="\n")
    )


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType, **options: object
) -> DataFrame:
    """Read CSV files, applying ``schema`` by position and failing on any malformed value.

    ``options`` are passed to Spark's reader. If no field contains a line break,
    ``multiLine=False`` lets Spark split large files.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        mode="FAILFAST",
        multiLine=True,
        recursiveFileLookup=True,
        timestampNTZFormat=_READ_TIMESTAMP_FORMAT,
        # Use a sentinel that never occurs, so only unquoted empty fields become null.
        nullValue=uuid.uuid4().hex,
    )
    return reader.options(**options).csv(paths)


def read_events_csv(
    spark: SparkSession, paths: str | list[str], **options: object
) -> DataFrame:
    """Read trusted event files into one DataFrame without deduplicating rows.

    Large files are split across tasks. Pass ``multiLine=True`` if fields may contain line breaks.
    """
    return read_csv(spark, paths, EVENT_SCHEMA, **{"multiLine": False, **options})


def read_catalog_csv(
    spark: SparkSession, paths: str | list[str], **options: object
) -> DataFrame:
    """Read trusted catalog files into one DataFrame without deduplicating product IDs."""
    return read_csv(spark, paths, PRODUCT_SCHEMA, **options)


def read_csv_text(
    spark: SparkSession, paths: str | list[str], **options: object
) -> DataFrame:
    """Read CSV files as string columns named by the header. Empty strings become null.

    Each file is read by a single task, which is why ``export_csv`` keeps its files small. For
    other files with no line breaks in their fields, ``multiLine=False`` lets Spark split them.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    return reader.options(**options).csv(paths)


def describe_columns(raw_df: DataFrame) -> DataFrame:
    """Return each string column's position, narrowest matching type and non-null count."""

    def profile_column(position: int, name: str) -> Column:
        value = raw_df[position - 1]
        inferred_type = F.lit("text")
        for type_name, pattern in reversed(_TYPE_PATTERNS.items()):
            matches = value.rlike(rf"\A(?:{pattern})\z")
            if type_name == "timestamp":
                matches = F.when(
                    matches, value.try_cast("timestamp_ntz").isNotNull()
                ).otherwise(matches)
            inferred_type = F.when(F.bool_and(matches), type_name).otherwise(
                inferred_type
            )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_position"),
            inferred_type.alias("kind"),
            F.count(value).alias("present"),
        )

    profiles = F.array(
        *(profile_column(*column) for column in enumerate(raw_df.columns, start=1))
    )
    return raw_df.agg(profiles.alias("columns")).select(F.inline("columns"))


def read_csv_inferred(
    spark: SparkSession, paths: str | list[str], **options: object
) -> DataFrame:
    """Read CSV files and cast each column to the type inferred by ``describe_columns``.

    Integer columns that overflow 64 bits remain strings, so IDs never lose precision.
    """
    raw_df = read_csv_text(spark, paths, **options)
    spark_types = {"number": "double", "timestamp": "timestamp_ntz", "text": "string"}
    columns = [raw_df[position] for position in range(len(raw_df.columns))]
    fits_long_flags = raw_df.agg(
        *(F.count(c) == F.count(c.try_cast("long")) for c in columns)
    ).first()
    inferred_types = [row.kind for row in describe_columns(raw_df).collect()]
    typed_columns = (
        column.cast(spark_types.get(inferred_type, "long" if fits_long else "string"))
        for column, inferred_type, fits_long in zip(
            columns, inferred_types, fits_long_flags, strict=True
        )
    )
    return raw_df.select(*typed_columns).toDF(*raw_df.columns)

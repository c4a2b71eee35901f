"""Write web pages as dictionary-compressed WARC archives, and read them back.

Each task streams its pages into ``.warc.zst`` files. Each file gets a Zstandard dictionary trained
on its first records, which recovers most of the ratio lost by compressing records individually.

A file is renamed to its final name only once complete, and that name includes a content digest. A
retried task therefore writes either an identical file or a separate one, and never overwrites
different content. The manifest is committed by Spark and lists the files from successful attempts;
readers use it as the source of truth.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.frames import stored
from tillhouse.llm.texts import utf8
from tillhouse.llm.warc_format import (
    decode_record,
    dictionary_frame,
    encode_record,
    read_frames,
    train_dictionary,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources import files

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30
DICTIONARY_BYTES = 110 << 10
_MANIFEST = "manifest"
_BATCH_BYTES = 2 << 20
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    level: int = 3,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` to a shared directory with no existing archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is stored as a response and the others as revisits of it. Returns the manifest: each
    ``file`` with its ``records`` and ``bytes``.

    Each row produces one record, and empty input produces no WARC files. Null html becomes an empty
    payload. Null ids sort last, and duplicates of the page with the smallest id are all responses.
    Spaces and control characters in URLs are percent-encoded, and an empty URL reads back as null.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _WarcWriter(files.qualify_path(spark, path), date, file_bytes, level)
    records = _with_revisits(pages, min_revisit_bytes)
    manifest = records.mapInArrow(
        writer.write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    manifest.write.parquet(f"{path}/{_MANIFEST}")
    return _read_manifest(spark, path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive as one row per record, including its ``file`` and ``offset``.

    A revisit has a null ``payload`` but keeps the original payload's size and digest. Each response
    is verified against its digest, and a corrupt file fails the job.
    """
    uri = files.qualify_path(spark, path)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with fs.open_input_stream(f"{root}/{name}", None, _BATCH_BYTES) as stream:
                rows, size = [], 0
                for offset, record in read_frames(stream):
                    rows.append(
                        decode_record(record) | {"file": name, "offset": offset}
                    )
                    if (size := size + len(record)) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    file_names = _read_manifest(spark, path).select("file")
    return file_names.repartition(max(1, file_names.count())).mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for all records, resolving revisit payloads."""
    records = stored(
        records.select("page_id", "url", "refers_to", "payload_digest", "payload")
    )
    responses = records.where(F.col("refers_to").isNull())
    revisits = records.where(F.col("refers_to").isNotNull()).drop("payload")
    payloads = responses.groupBy("payload_digest").agg(
        F.first("payload").alias("payload")
    )
    resolved = responses.unionByName(
        lookup_join(revisits, payloads, ["payload_digest"])
    )
    return resolved.select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{path}/{_MANIFEST}"
    )


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``refers_to``: the original page's id for a revisit, otherwise null."""
    page_id = F.col("page_id")
    hashed_pages = pages.select(
        page_id.cast("long"),
        F.make_valid_utf8("url").alias("url"),
        utf8("html").alias("payload"),
        F.unhex(F.sha2(utf8("html"), 256)).alias("digest"),
    )
    digests = stored(
        hashed_pages.select(
            "page_id", "digest", F.octet_length("payload").alias("size")
        )
    )
    duplicates = (
        digests.where(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    refers_to = F.when(~page_id.eqNullSafe(F.col("first")), F.col("first"))
    joined = lookup_join(
        hashed_pages, stored(duplicates), ["digest"], skew_like=digests
    )
    return joined.select("page_id", "url", "payload", refers_to.alias("refers_to"))


@dataclass(frozen=True)
class _WarcWriter:
    """Writes the WARC files for one Spark task."""

    uri: str
    date: str
    file_bytes: int
    level: int

    def write_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        records = (
            encode_record(**page, date=self.date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, sample in enumerate(iter(lambda: self._sample(records), [])):
            prefix = f"pages-{TaskContext.get().partitionId():05}-{file_index:03}"
            yield pa.RecordBatch.from_pylist(
                [self._write_file(prefix, sample, records)], _MANIFEST_SCHEMA
            )

    def _sample(self, records: Iterator[bytes]) -> list[bytes]:
        """Consume the first records of the next file as its dictionary training sample."""
        sample, size = [], 0
        while size < min(_BATCH_BYTES, self.file_bytes) and (
            record := next(records, None)
        ):
            sample.append(record)
            size += len(record)
        return sample

    def _write_file(
        self, prefix: str, sample: list[bytes], remaining: Iterator[bytes]
    ) -> dict:
        dictionary = train_dictionary(sample, DICTIONARY_BYTES)
        compressor = zstandard.ZstdCompressor(
            self.level, dictionary, write_checksum=True
        )
        fs, root = FileSystem.from_uri(self.uri)
        fs.create_dir(root)
        temp_path = f"{root}/.{uuid.uuid4().hex}.open"
        digest = hashlib.sha256()
        count = 0
        with fs.open_output_stream(temp_path, None, _BATCH_BYTES) as stream:
            size = stream.write(dictionary_frame(dictionary))
            for count, record in enumerate(chain(sample, remaining), 1):
                frame = compressor.compress(record)
                digest.update(frame)
                size += stream.write(frame)
                if count >= len(sample) and size >= self.file_bytes:
                    break
        name = f"{prefix}-{digest.hexdigest()[:16]}.warc.zst"
        fs.move(temp_path, f"{root}/{name}")
        return {"file": name, "records": count, "bytes": size}

"""Count hashed keys across a corpus and join the counts back to the texts that contain them.

A corpus has far too many words or shingles to broadcast, and one Spark row for each would be many
times the size of the corpus. Texts are therefore processed in *bundles* of a few megabytes. Each
bundle counts its keys locally and sends them as packed requests to the buckets that own them. Each
bucket sums the counts and responds to every sender with the totals for its requested keys.

A bucket receives a hot key once from every sender. When there are very many bundles, they are split
into groups whose relays pre-aggregate the requests and route the responses back. This bounds the
size of each bucket and keeps packets from shrinking to single keys.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    iter_chunks,
    count_pairs,
    lookup_sorted,
    segment_ids_at,
    run_offsets,
)
from tillhouse.llm.frames import stored
from tillhouse.llm.texts import Texts, text_key, utf8

# Per-row overhead added to the text size, so bundles of tiny texts are bounded too.
_ROW_BYTES = 64
_SERIAL_BITS = 20
_MAX_BUNDLE_BYTES = _ROW_BYTES << _SERIAL_BITS
_KEYS_PER_BUCKET = 1 << 20
_BUNDLES_PER_TEAM = 1 << 14
_REQUEST_SCHEMA = "bucket long, bundle long, keys binary, counts binary"
_RESPONSE_SCHEMA = "bundle long, n_keys long, keys binary, counts binary"


class KeyCounts(NamedTuple):
    """Distinct, uniformly distributed uint64 ``keys`` in ascending order, with int64 ``counts``."""

    keys: np.ndarray
    counts: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each given key, or 0 if it is missing."""
        return np.append(self.counts, 0)[lookup_sorted(self.keys, keys)]


class KeySets(NamedTuple):
    """The distinct keys of each text: text ``owners[i]`` contains ``keys[members[i]]``."""

    keys: np.ndarray
    owners: np.ndarray
    members: np.ndarray

    @classmethod
    def collect(cls, text_indices: np.ndarray, occurrences: np.ndarray) -> Self:
        keys, key_indices = np.unique(occurrences, return_inverse=True)
        return cls(keys, *count_pairs(text_indices, key_indices)[:2])

    def texts_per_key(self) -> KeyCounts:
        return KeyCounts(self.keys, np.bincount(self.members))


def split_into_bundles(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition's rows into bundles by ``text`` size and yield each with its ID.

    IDs are unique across tasks. A task retry may split differently, so materialise the result.
    """
    bundle_id = TaskContext.get().partitionId() << _SERIAL_BITS
    for batch in batches:
        offsets = Texts.of(batch["text"]).offsets + _ROW_BYTES * np.arange(
            len(batch) + 1
        )
        for row_slice in iter_chunks(offsets, min(max_bytes, _MAX_BUNDLE_BYTES)):
            yield bundle_id, batch[row_slice]
            bundle_id += 1


def serialize_array(array: np.ndarray) -> pa.Array:
    """Serialise a NumPy array to one compressed value, for tables with one bundle per row."""
    buffer = io.BytesIO()
    np.save(buffer, array)
    return pa.array([zstandard.compress(buffer.getbuffer(), 1)], pa.binary())


def deserialize_array(value: pa.Scalar) -> np.ndarray:
    """Deserialise an array written by ``serialize_array``."""
    return np.load(io.BytesIO(zstandard.decompress(value.as_buffer())))


def deduplicate_texts(docs: DataFrame, bundle_bytes: int) -> DataFrame:
    """Return a materialised table of distinct ``text`` values, as bytes.

    Duplicates are combined before the shuffle. Each row also has ``text_key``, ``n_bytes``,
    ``first_id`` (the smallest non-null ``doc_id`` with that text), ``bundle`` and a unique
    ``text_no``.
    """
    texts = (
        docs.groupBy(text_key().alias("text_key"))
        .agg(
            F.min("doc_id").cast("long").alias("first_id"),
            F.first(utf8()).alias("text"),
        )
        .withColumn("n_bytes", F.octet_length("text").cast("long"))
    )

    def assign_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle_id, rows in split_into_bundles(batches, bundle_bytes):
            text_ids = pa.array((bundle_id << _SERIAL_BITS) + np.arange(len(rows)))
            rows = rows.append_column("bundle", pa.repeat(bundle_id, len(rows)))
            yield rows.append_column("text_no", text_ids)

    schema = texts.schema.toNullable().add("bundle", "long").add("text_no", "long")
    return stored(texts.mapInArrow(assign_ids, schema))


def bucket_count(df: DataFrame, column: str, bucket_size: float) -> int:
    """Return the bucket count needed for a column's sum, at least the shuffle partition count."""
    total = df.agg(F.sum(column)).first()[0] or 0
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil(total / bucket_size), shuffle_partitions)


def corpus_counts(
    bundles: DataFrame,
    count_keys: Callable[[pa.RecordBatch], KeyCounts],
    bytes_per_key: float,
    at_least: int,
) -> DataFrame:
    """Sum key counts across bundles and materialise each bundle's totals of ``at_least`` or more.

    ``bundles`` must have ``bundle`` and ``n_bytes`` columns. ``count_keys`` may receive a bundle's
    rows in several batches. The ``bytes_per_key`` estimate is only used to size the buckets. Pass
    the result to ``map_bundles_with_counts``; its ``n_keys`` column sums to the number of distinct
    keys that met the threshold.
    """
    num_groups = 1 + bundles.select("bundle").distinct().count() // _BUNDLES_PER_TEAM
    num_buckets = math.ceil(
        bucket_count(bundles, "n_bytes", bytes_per_key * _KEYS_PER_BUCKET) / num_groups
    )

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bundle_ids = batch["bundle"].to_numpy()
            for start, stop in pairwise(run_offsets(bundle_ids)):
                yield _build_requests(
                    bundle_ids[start], count_keys(batch[start:stop]), num_buckets
                )

    def preaggregate_requests(requests: pa.Table) -> pa.Table:
        totals, _ = _sum_request_counts(requests)
        return pa.table(
            _build_requests(
                requests["bucket"][0].as_py(), totals, num_buckets * num_groups
            )
        )

    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        totals, key_indices = _sum_request_counts(requests)
        thresholded_counts = totals.counts * (totals.counts >= at_least)
        return _build_responses(
            requests,
            thresholded_counts[key_indices],
            np.count_nonzero(thresholded_counts),
        )

    def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        totals = _merge_responses(responses).of(_unpack_counts(requests)[0])
        return _build_responses(requests, totals, responses["n_keys"].to_numpy().sum())

    requests = bundles.mapInArrow(emit_requests, _REQUEST_SCHEMA)
    if num_groups == 1:
        return stored(
            requests.groupBy("bucket").applyInArrow(aggregate_bucket, _RESPONSE_SCHEMA)
        )
    salted_bucket = F.col("bucket") * num_groups + F.pmod(
        F.xxhash64("bundle"), num_groups
    )
    relay_groups = stored(requests.withColumn("bucket", salted_bucket)).groupBy(
        "bucket"
    )
    relay_requests = relay_groups.applyInArrow(preaggregate_requests, _REQUEST_SCHEMA)
    responses = stored(
        relay_requests.groupBy("bucket").applyInArrow(
            aggregate_bucket, _RESPONSE_SCHEMA
        )
    )
    return stored(
        relay_groups.cogroup(responses.groupBy("bundle")).applyInArrow(
            route_responses, _RESPONSE_SCHEMA
        )
    )


def map_bundles_with_counts(
    bundles: DataFrame,
    counts: DataFrame,
    func: Callable[[pa.Table, KeyCounts], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each bundle's rows and its key totals from ``corpus_counts``."""
    cogrouped = bundles.groupBy("bundle").cogroup(counts.groupBy("bundle"))
    return cogrouped.applyInArrow(
        lambda rows, responses: func(rows, _merge_responses(responses)), schema
    )


def _build_requests(
    sender_id: int, key_counts: KeyCounts, num_buckets: int
) -> pa.RecordBatch:
    """Range-partition the keys into buckets and build one request per non-empty bucket."""
    bucket_ids = (key_counts.keys >> np.uint64(33)).astype(np.int64) * num_buckets >> 31
    offsets = run_offsets(bucket_ids)
    header = {
        "bucket": bucket_ids[offsets[:-1]],
        "bundle": np.full(len(offsets) - 1, sender_id),
    }
    return pa.record_batch(header | _pack_counts(*key_counts, offsets))


def _sum_request_counts(requests: pa.Table) -> tuple[KeyCounts, np.ndarray]:
    """Return the total per distinct key and each requested key's index into those totals."""
    keys, counts, _ = _unpack_counts(requests)
    keys, key_indices = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, key_indices, counts)
    return KeyCounts(keys, totals), key_indices


def _build_responses(requests: pa.Table, totals: np.ndarray, n_keys: int) -> pa.Table:
    """Pack the requested keys' non-zero ``totals`` by sender, with ``n_keys`` on the first row."""
    keys, _, offsets = _unpack_counts(requests)
    nonzero_indices = np.flatnonzero(totals)
    request_indices = segment_ids_at(offsets, nonzero_indices)
    offsets = run_offsets(request_indices)
    n_keys_per_row = n_keys * (np.arange(len(offsets) - 1) == 0)
    header = {
        "bundle": requests["bundle"].take(request_indices[offsets[:-1]]),
        "n_keys": n_keys_per_row,
    }
    return pa.table(
        header | _pack_counts(keys[nonzero_indices], totals[nonzero_indices], offsets)
    )


def _merge_responses(responses: pa.Table) -> KeyCounts:
    keys, totals, _ = _unpack_counts(responses)
    keys, first_indices = np.unique(keys, return_index=True)
    return KeyCounts(keys, totals[first_indices])


def _pack_counts(
    keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    return {
        name: Texts(values.view(np.uint8), 8 * offsets).to_arrow().cast(pa.binary())
        for name, values in (("keys", keys), ("counts", counts))
    }


def _unpack_counts(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = Texts.of(packets["keys"])
    counts = Texts.of(packets["counts"])
    return keys.data.view(np.uint64), counts.data.view(np.int64), keys.offsets // 8

"""Exact BM25 top-k search over a sharded inverted index.

Each shard is searched independently with block-max WAND, using the corpus-wide document count, mean
length and document frequencies. Scores are therefore comparable across shards, and merging the
per-shard top k gives the exact global top k.

Shards are searched in waves, covering 1, 8, 64 and so on in total. Each wave uses the k-th best
score so far as its threshold, so it prunes more and returns only a few rows per query regardless of
its shard count. The index is never shuffled; queries are sent to it in blocks of bounded size.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, and are
identified by 64-bit hashes. Documents and queries are never truncated.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from tillhouse.llm.bundles import split_into_bundles, serialize_array, deserialize_array
from tillhouse.llm.frames import iter_query_blocks, stored
from tillhouse.llm.texts import Texts, utf8
from tillhouse.llm.wand import SCORE_UNIT, Bm25, InvertedIndex, Searcher
from tillhouse.operators.ranking import add_row_number
from tillhouse.sources.literals import create_empty_df

SHARD_BYTES = 40 << 20
QUERY_BLOCK_BYTES = 24 << 20
_WAVE_GROWTH = 8
_HITS_SCHEMA = "query long, query_id long, doc_id long, units double"


@dataclass(frozen=True)
class SearchIndex:
    """Materialized index: one row per shard, and each term's document frequency (``holders``)."""

    shards: DataFrame
    terms: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``doc_id``, ``score``.

        ``queries`` has ``query_id`` and ``text``; each distinct query term counts once. A document
        must contain a query term to match, so a null query or one without terms has no results.
        Ties are broken by ascending id, nulls last. Query rows are deduplicated, including those
        with null ids.
        """
        if k < 1:
            raise ValueError("k must be positive")
        n_docs, n_words = self.shards.agg(
            F.sum(F.size("doc_id")), F.sum("words")
        ).first()
        bm25 = Bm25(n_docs or 0, (n_words or 1) / (n_docs or 1), k1, b)
        waves = self._waves()
        queries = queries.select(F.col("query_id").cast("long"), utf8().alias("text"))
        results = [_top_k_hits(create_empty_df(queries.sparkSession, _HITS_SCHEMA), k)]
        for rows in iter_query_blocks(queries, block_bytes):
            block = self._prepare(rows, bm25)
            top_hits = results[0]
            for shards in waves:
                kth_hits = top_hits.filter(F.col("rank") == k).toArrow()
                thresholds = np.zeros(len(rows))
                thresholds[kth_hits["query"].to_numpy()] = kth_hits["units"].to_numpy()
                hits = _search_shards(shards, block, bm25, k, thresholds)
                top_hits = stored(_top_k_hits(top_hits.drop("rank").union(hits), k))
            results.append(top_hits)
        score = (F.col("units") * SCORE_UNIT).alias("score")
        return reduce(DataFrame.union, results).select(
            "query_id", "rank", "doc_id", score
        )

    def _waves(self) -> list[DataFrame]:
        """Split the shards, in pseudorandom order, into waves of increasing size."""
        ranked = add_row_number(self.shards.select("turn"), ["turn"], "number")
        n_shards = ranked.count()
        wave_ends = {
            min(_WAVE_GROWTH**wave, n_shards) for wave in range(n_shards.bit_length())
        }
        cutoffs = sorted(
            row.turn for row in ranked.filter(F.col("number").isin(wave_ends)).collect()
        )
        bounds = pairwise([-1, *cutoffs])
        return [
            self.shards.filter(F.col("turn").between(low + 1, high))
            for low, high in bounds
        ]

    def _prepare(self, rows: list[Row], bm25: Bm25) -> "_Queries":
        """Build a query block with the corpus-wide IDF of each of its terms."""
        query_index = InvertedIndex.of(
            Texts.of(pa.array([row.text for row in rows], pa.binary()))
        )
        lookup = pa.table(
            {
                "term": query_index.terms.view(np.int64),
                "place": np.arange(len(query_index.terms)),
            }
        )
        matched = self.terms.join(
            self.terms.sparkSession.createDataFrame(lookup), "term"
        ).toArrow()
        doc_freqs = np.bincount(
            matched["place"].to_numpy(), matched["holders"].to_numpy(), len(lookup)
        )
        term_indices = offsets_to_segment_ids(query_index.offsets).astype(np.int32)
        term_indices = term_indices[
            np.lexsort((doc_freqs[term_indices], query_index.docs))
        ]
        offsets = lengths_to_offsets(np.bincount(query_index.docs, minlength=len(rows)))
        query_ids = pa.array([row.query_id for row in rows], pa.int64())
        return _Queries(
            query_ids, query_index.terms, bm25.idf(doc_freqs), term_indices, offsets
        )


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> SearchIndex:
    """Index the ``text`` of every row under its ``doc_id``; other columns are ignored.

    Every row is a document, including duplicates and rows with null ids. Null or empty texts count
    toward the corpus statistics but never match. An empty index returns no results.
    """

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, rows in split_into_bundles(batches, shard_bytes):
            rows = rows.sort_by("doc_id")
            shard = InvertedIndex.of(Texts.of(rows["text"]))
            doc_ids = pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"])
            metadata = {
                "shard": [shard_id],
                "words": [shard.lengths.sum()],
                "doc_id": doc_ids,
            }
            yield pa.record_batch(
                metadata | {k: serialize_array(v) for k, v in shard._asdict().items()}
            )

    def count_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, offsets in zip(batch["terms"], batch["offsets"], strict=True):
                counts = {
                    "term": deserialize_array(terms).view(np.int64),
                    "holders": np.diff(deserialize_array(offsets)),
                }
                yield pa.record_batch(counts)

    index_schema = ", ".join(f"{name} binary" for name in InvertedIndex._fields)
    rows = docs.select(F.col("doc_id").cast("long"), utf8().alias("text"))
    shards = rows.mapInArrow(
        build_shards, f"shard long, words long, doc_id array<long>, {index_schema}"
    )
    shards = stored(
        shards.withColumn("turn", F.shiftrightunsigned(F.xxhash64("shard"), 1))
    )
    doc_freqs = shards.select("terms", "offsets").mapInArrow(
        count_postings, "term long, holders long"
    )
    return SearchIndex(
        shards, stored(doc_freqs.groupBy("term").agg(F.sum("holders").alias("holders")))
    )


class _Queries(NamedTuple):
    """A query block. ``members`` holds each query's indices into ``terms``, rarest term first."""

    ids: pa.Array
    terms: np.ndarray
    idf: np.ndarray
    members: np.ndarray
    offsets: np.ndarray


def _search_shards(
    shards: DataFrame, block: _Queries, bm25: Bm25, k: int, thresholds: np.ndarray
) -> DataFrame:
    """Return each shard's top ``k`` hits per query that meet the query's score threshold."""

    def search_shard(row: pa.RecordBatch) -> pa.RecordBatch:
        index = InvertedIndex(
            *(deserialize_array(row[name][0]) for name in InvertedIndex._fields)
        )
        searcher = Searcher(index, block.terms, block.idf, bm25)
        queries = zip(
            np.split(block.members, block.offsets[1:-1]), thresholds, strict=True
        )
        docs, scores = zip(
            *(searcher.top(terms, k, threshold) for terms, threshold in queries),
            strict=True,
        )
        query_indices = np.repeat(np.arange(len(docs)), [len(hits) for hits in docs])
        query_cols = {"query": query_indices, "query_id": block.ids.take(query_indices)}
        doc_ids = row["doc_id"][0].values.take(np.concatenate(docs))
        return pa.record_batch(
            query_cols | {"doc_id": doc_ids, "units": np.concatenate(scores)}
        )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            search_shard(batch.slice(i, 1))
            for batch in batches
            for i in range(len(batch))
        )

    return shards.mapInArrow(search_partition, _HITS_SCHEMA)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query").orderBy(
        F.desc("units"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )

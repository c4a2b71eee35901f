"""Detect benchmark contamination with suffix arrays and remove the affected training documents.

Each task splits its documents into shards and builds a suffix array over each shard's words. Every
suffix of every item is binary-searched in it, and the occurrences are merged into maximal verbatim
matches. The corpus is never shuffled. The benchmark is sent to the tasks in blocks of bounded size,
and each block requires one pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A match
must span at least ``window`` words; shorter items must match in full. Null and empty texts have no
words and never match, and long texts are never truncated. Items may be duplicated or share an ID; a
null item ID is treated as the empty string. An empty benchmark produces no matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    iter_chunks,
    lengths_to_offsets,
    segment_ids_at,
    concat_ranges,
    remaining_in_segment,
)
from tillhouse.llm.frames import iter_query_blocks, stored
from tillhouse.llm.suffix_array import SuffixArray
from tillhouse.llm.texts import (
    BLOCK_BYTES,
    NON_ALPHANUMERIC,
    Texts,
    Words,
    map_texts,
    utf8,
)

WINDOW = 10
BENCHMARK_BLOCK_BYTES = 16 << 20
_MAX_OCCURRENCES_PER_CHUNK = 1 << 20
_MATCH_RESULT_TYPE = """struct<n_words: long,
    matches: array<struct<doc_word: long, words: long, item_id: string, item_word: long>>>"""


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find each document's verbatim overlap with a ``benchmark`` of ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``matches`` (each with its length in ``words`` and its 0-based
    start in the document and in the item), ``n_hit`` (the number of words covered by any match) and
    ``longest_match``. Null IDs are preserved. Rows are deduplicated by ID and text, and other
    columns are ignored.
    """
    key_cols = ["doc_id", F.xxhash64("text").alias("version")]
    block_results = [
        stored(docs.select(*key_cols, match_col.alias("found")))
        for match_col in _iter_match_columns(
            benchmark, window, shard_bytes, benchmark_block_bytes
        )
    ]
    matches = F.sort_array(F.flatten(F.collect_set("found.matches")))
    return (
        reduce(DataFrame.union, block_results)
        .groupBy("doc_id", "version")
        .agg(F.max("found.n_words").alias("n_words"), matches.alias("matches"))
        .drop("version")
        .withColumn("n_hit", _count_covered_words(F.col("matches")))
        .withColumn("longest_match", F.coalesce(F.array_max("matches.words"), F.lit(0)))
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that match the benchmark, preserving all columns, duplicates and null IDs."""
    match_cols = _iter_match_columns(
        benchmark, window, shard_bytes, benchmark_block_bytes
    )
    for block_index, match_col in enumerate(match_cols):
        docs = (stored(docs) if block_index else docs).filter(
            F.size(match_col["matches"]) == 0
        )
    return docs


def _iter_match_columns(
    benchmark: DataFrame, window: int, shard_bytes: int, block_bytes: int
) -> Iterator[Column]:
    """Yield a column of matches in ``text`` per benchmark block. Always yields at least one."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    blocks = iter_query_blocks(
        benchmark.select(item_id, utf8().alias("text")), block_bytes
    )

    def build_match_column(rows: list[Row]) -> Column:
        texts = Texts.of(pa.array([row.text for row in rows], pa.binary()))
        ids = pa.array([row.item_id for row in rows], pa.string())
        block = _BenchmarkBlock(ids, Words.of(texts, NON_ALPHANUMERIC), window)
        return map_texts("text", block.find_in, _MATCH_RESULT_TYPE, shard_bytes)

    yield build_match_column(next(blocks, []))
    yield from map(build_match_column, blocks)


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["doc_word"] + match["words"])
        newly_covered = end - F.greatest(acc["end"], match["doc_word"])
        return F.struct(
            end.alias("end"), (acc["covered"] + newly_covered).alias("covered")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("end"), zero.alias("covered")), merge_match
    )["covered"]


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A tokenised block of benchmark items that is sent to the tasks."""

    ids: pa.Array
    words: Words
    window: int

    def find_in(self, texts: Texts) -> pa.Array:
        """Return the word count and maximal matches for each text in a shard."""
        shard = Words.of(texts, NON_ALPHANUMERIC)
        shard_starts, item_starts, lengths = self._maximal_matches(shard)
        doc_indices = segment_ids_at(shard.offsets, shard_starts)
        item_indices = segment_ids_at(self.words.offsets, item_starts)
        matches = pa.record_batch(
            {
                "doc_word": shard_starts - shard.offsets[doc_indices],
                "words": lengths,
                "item_id": self.ids.take(item_indices),
                "item_word": item_starts - self.words.offsets[item_indices],
            }
        ).to_struct_array()
        matches_per_text = pa.ListArray.from_arrays(
            np.searchsorted(shard_starts, shard.offsets), matches
        )
        result = {"n_words": np.diff(shard.offsets), "matches": matches_per_text}
        return pa.record_batch(result).to_struct_array()

    def _maximal_matches(self, shard: Words) -> np.ndarray:
        """Return maximal matches as three rows: shard starts (ascending), item starts and lengths.

        A match is a run of window occurrences on one diagonal (shard position minus item position).
        Only its first and last occurrences are kept, to limit memory use on repetitive text.
        """
        code_map = (
            pc.index_in(self.words.vocabulary, shard.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        items = Words(code_map[self.words.codes], self.words.offsets, shard.vocabulary)
        item_lengths = np.diff(items.offsets)
        min_lengths = np.repeat(np.minimum(item_lengths, self.window), item_lengths)
        suffixes = np.flatnonzero(remaining_in_segment(items.offsets) >= min_lengths)
        suffix_array = SuffixArray(shard.codes, shard.offsets)
        range_starts, counts = suffix_array.search(
            items.codes, suffixes, min_lengths[suffixes]
        )

        match_starts = [np.zeros((2, 0), np.int64)]
        match_ends = [np.zeros((2, 0), np.int64)]
        for chunk in iter_chunks(
            lengths_to_offsets(counts), _MAX_OCCURRENCES_PER_CHUNK
        ):
            item_starts = np.repeat(suffixes[chunk], counts[chunk])
            window_starts = np.stack(
                [
                    suffix_array.positions[
                        concat_ranges(range_starts[chunk], counts[chunk])
                    ],
                    item_starts,
                ]
            )
            window_ends = window_starts + min_lengths[item_starts]
            match_starts.append(
                window_starts[:, ~_match_extends(shard, items, window_starts, -1)]
            )
            match_ends.append(
                window_ends[:, ~_match_extends(shard, items, window_ends, 0)]
            )
        match_starts = _sort_by_diagonal(np.hstack(match_starts))
        match_ends = _sort_by_diagonal(np.hstack(match_ends))
        return np.vstack([match_starts, match_ends[0] - match_starts[0]])[
            :, np.argsort(match_starts[0])
        ]


def _match_extends(
    shard: Words, items: Words, boundaries: np.ndarray, direction: int
) -> np.ndarray:
    """Check if matches extend past (shard, item) word boundaries, backward (-1) or forward (0)."""
    is_interior = ~np.isin(boundaries[0], shard.offsets) & ~np.isin(
        boundaries[1], items.offsets
    )
    shard_codes = shard.codes.take(boundaries[0] + direction, mode="clip")
    return is_interior & (
        shard_codes == items.codes.take(boundaries[1] + direction, mode="clip")
    )


def _sort_by_diagonal(pairs: np.ndarray) -> np.ndarray:
    return pairs[:, np.lexsort((pairs[0], pairs[0] - pairs[1]))]

"""Compute each text's word shingles, ordered by ascending document frequency."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    count_pairs,
    segment_ids_at,
    remaining_in_segment,
    mix_hashes,
)
from tillhouse.llm.bundles import (
    KeyCounts,
    KeySets,
    corpus_counts,
    map_bundles_with_counts,
)
from tillhouse.llm.texts import WHITE_SPACE, Texts, Words

_BYTES_PER_WORD = 6


def shingle_sets(texts: Texts, width: int) -> KeySets:
    """Hash each text's ``width``-word shingles to 64 bits. A shorter text is a single shingle."""
    words = Words.of(texts, WHITE_SPACE)
    word_hashes = words.keys()[words.codes]
    word_counts = np.diff(words.offsets)
    remaining = remaining_in_segment(words.offsets)
    starts = np.flatnonzero(
        remaining >= np.repeat(np.minimum(word_counts, width), word_counts)
    )
    hashes = word_hashes[starts]
    remaining = remaining[starts]
    for step in range(1, width):
        hashes = mix_hashes(hashes) + word_hashes.take(starts + step, mode="clip") * (
            remaining > step
        )
    return KeySets.collect(segment_ids_at(words.offsets, starts), hashes)


def ordered_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return ``text_no``, ``n_shingles`` and ``shared`` shingles per ``deduplicate_texts`` row.

    Shingles are ordered by exact document frequency, then by hash. Shingles unique to one text
    would sort first; they cannot contribute to any overlap, so they are counted but not listed.
    """

    def count_shingles(rows: pa.RecordBatch) -> KeyCounts:
        return shingle_sets(Texts.of(rows["text"]), width).texts_per_key()

    def sort_shingles(rows: pa.Table, shingle_counts: KeyCounts) -> pa.Table:
        shingles = shingle_sets(Texts.of(rows["text"]), width)
        doc_freqs = shingle_counts.of(shingles.keys)
        freq_order = np.flatnonzero(doc_freqs)
        freq_order = freq_order[np.argsort(doc_freqs[freq_order], kind="stable")]
        rank_by_key = np.full(len(shingles.keys), -1)
        rank_by_key[freq_order] = np.arange(len(freq_order))
        ranks = rank_by_key[shingles.members]
        text_indices, ranks, _ = count_pairs(
            shingles.owners[ranks >= 0], ranks[ranks >= 0]
        )
        offsets = np.searchsorted(text_indices, np.arange(len(rows) + 1))
        shared = pa.ListArray.from_arrays(
            offsets, shingles.keys[freq_order[ranks]].view(np.int64)
        )
        n_shingles = np.bincount(shingles.owners, minlength=len(rows))
        return pa.table(
            {"text_no": rows["text_no"], "n_shingles": n_shingles, "shared": shared}
        )

    bundles = texts.select("bundle", "text_no", "n_bytes", "text")
    shingle_counts = corpus_counts(bundles, count_shingles, _BYTES_PER_WORD, at_least=2)
    schema = "text_no long, n_shingles long, shared array<long>"
    return map_bundles_with_counts(bundles, shingle_counts, sort_shingles, schema)

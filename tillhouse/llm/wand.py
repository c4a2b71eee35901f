"""Per-shard inverted index with exact top-k search using block-max WAND.

WAND (Broder et al., 2003) scores a document only if it is a *pivot*: the terms whose cursors have
reached it, plus the upper bounds of those whose cursors lag behind, could beat the current k-th
best score. Block-max WAND (Ding and Suel, 2011) rechecks the pivot against the bounds of just the
blocks that contain it before advancing the lagging cursors. The threshold rises as results are
found, so the long posting lists of common terms are mostly skipped.

This implementation advances cursors in batches for NumPy vectorization: the rare terms' lists are
scanned in one pass, and the resulting pivots are checked and scored in batches, in document order.

A document-length query has too many common terms for all of them to lag. Each long posting list
therefore also stores *impacts*: term scores quantized upwards to a few levels, one byte per
document. A leading long list adds its impacts to the score bounds, and its postings are read only
for pivots that pass every bound check.
"""

from typing import NamedTuple, Self

import numpy as np

from tillhouse.llm.arrays import (
    count_pairs,
    lookup_sorted,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from tillhouse.llm.texts import BLOCK_BYTES, NON_ALPHANUMERIC, Texts, Words

# Term scores are integer multiples of this unit. This makes sums exact in any order, so identical
# documents tie on every shard and rounding errors cannot invalidate a bound.
SCORE_UNIT = 2.0**-32
BLOCK_DOCS = 16

# The lagging terms' upper bounds may sum to this fraction of the threshold. Any value below 1 gives
# exact results; a higher one skips more postings but yields more pivots.
_LAG = 0.35
_PIVOTS_PER_BATCH = 256
# A posting list is long if it covers at least one in this many documents, where summing impacts is
# faster than summing postings. Lists over the impact memory budget are scanned like short lists.
_LONG_LIST_RATIO = 32
_MAX_IMPACT_BYTES = 32 << 20
# The impacts of this many lists can be summed in one byte without overflow.
_LISTS_PER_BYTE = 4
_IMPACT_LEVELS = 255 // _LISTS_PER_BYTE
# Short lists are padded to rows of this many postings, because fetching whole rows is much faster.
_ROW_POSTINGS = 8


class Bm25(NamedTuple):
    """BM25 scoring with corpus-wide statistics."""

    documents: int
    mean_length: float
    k1: float
    b: float

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def saturation(self, frequencies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        return frequencies * (self.k1 + 1) / (frequencies + length_norm)


class InvertedIndex(NamedTuple):
    """Sorted hashed ``terms``, each with a posting list of sorted ``docs`` and ``frequencies``."""

    terms: np.ndarray
    offsets: np.ndarray
    docs: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Self:
        parts, doc_offset = [], 0
        for block in texts.blocks(BLOCK_BYTES):
            words = Words.of(block, NON_ALPHANUMERIC)
            codes, docs, counts = count_pairs(
                words.codes, offsets_to_segment_ids(words.offsets) + doc_offset
            )
            postings = (
                words.keys()[codes],
                docs.astype(np.int32),
                counts.astype(np.int32),
            )
            parts.append((*postings, np.diff(words.offsets)))
            doc_offset += len(block)
        terms, docs, frequencies, lengths = map(
            np.concatenate, zip(*parts, strict=True)
        )
        del parts
        order = np.argsort(terms, kind="stable")
        offsets = run_offsets(terms[order])
        return cls(
            terms[order[offsets[:-1]]],
            offsets,
            docs[order],
            frequencies[order],
            lengths,
        )


class Searcher:
    """One shard's posting lists for ``terms``, with scores and bounds from corpus statistics."""

    def __init__(
        self, index: InvertedIndex, terms: np.ndarray, idf: np.ndarray, bm25: Bm25
    ):
        term_indices = lookup_sorted(index.terms, terms)
        sizes = np.append(np.diff(index.offsets), 0)[term_indices]

        def score_postings(
            selected: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            postings = concat_ranges(
                index.offsets[term_indices[selected]], sizes[selected]
            )
            docs = index.docs.take(postings)
            scores = bm25.saturation(
                index.frequencies.take(postings), index.lengths.take(docs)
            )
            scores *= np.repeat(idf[selected] / SCORE_UNIT, sizes[selected])
            return sizes[selected], docs, np.ceil(scores, out=scores)

        self._span = -(-len(index.lengths) // BLOCK_DOCS) * BLOCK_DOCS
        long_terms = np.flatnonzero(sizes * _LONG_LIST_RATIO >= len(index.lengths))
        long_terms = long_terms[
            np.argsort(-sizes[long_terms])[: _MAX_IMPACT_BYTES // self._span]
        ]
        self._long_number = np.full(len(terms), -1, np.int32)
        self._long_number[long_terms] = np.arange(len(long_terms))
        self._keep_long(*score_postings(long_terms))

        short_terms = np.flatnonzero((sizes > 0) & (self._long_number < 0))
        self._rows = np.zeros((len(terms), 2), np.int32)
        self._rows[short_terms] = self._keep_short(*score_postings(short_terms))

    def _keep_short(
        self, sizes: np.ndarray, docs: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Store short posting lists in padded rows; return each list's first row and row count."""
        row_counts = -(-sizes // _ROW_POSTINGS)
        starts = lengths_to_offsets(row_counts)
        positions = concat_ranges(starts[:-1] * _ROW_POSTINGS, sizes)
        self._docs = np.zeros(
            (starts[-1], _ROW_POSTINGS), np.min_scalar_type(self._span)
        )
        self._gains = np.zeros(self._docs.shape)
        self._docs.put(positions, docs)
        self._gains.put(positions, scores)
        return np.column_stack([starts[:-1], row_counts])

    def _keep_long(
        self, sizes: np.ndarray, docs: np.ndarray, scores: np.ndarray
    ) -> None:
        """Build the quantized impacts and block metadata for the long posting lists."""
        positions = np.repeat(np.arange(len(sizes)) * self._span, sizes) + docs
        self._long_gains = np.append(scores, 0)
        self._level = self._long_gains.max() // _IMPACT_LEVELS + 1
        self._impacts = np.zeros((len(sizes), self._span), np.uint8)
        levels = (scores / self._level).astype(np.uint8) + 1
        self._impacts.put(positions, levels)

        # Each block stores an upper bound, a document bitmap and the offset of its first posting.
        self._block_max = np.zeros((len(sizes), self._span // BLOCK_DOCS), np.uint8)
        np.maximum.at(self._block_max.ravel(), positions // BLOCK_DOCS, levels)
        self._list_max = self._block_max.max(axis=1) * self._level
        self._block_docs = np.packbits(self._impacts, bitorder="little").view("<u2")
        self._block_starts = lengths_to_offsets(
            np.bitwise_count(self._block_docs)
        ).astype(np.int32)

    def top(
        self, terms: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents that reach ``threshold`` and their scores, in score units.

        ``terms`` are indices into the searcher's terms, rarest first. Ties go to the earlier
        document.
        """
        list_ids = self._long_number.take(terms)
        partial_scores = self._walk(terms)
        long_ids = list_ids[list_ids >= 0]
        if threshold < 1:
            threshold = max(
                np.partition(partial_scores, -k)[-k] if k <= len(partial_scores) else 0,
                1,
            )
        pivots, bounds = self._pivots(partial_scores, long_ids, threshold)
        if len(pivots) > 2 * k:
            top_pivots = np.sort(pivots[np.argpartition(bounds, -k)[-k:]])
            threshold = max(
                threshold,
                (partial_scores[top_pivots] + self._seek(long_ids, top_pivots)).min(),
            )
        docs, scores = np.zeros(0, np.intp), np.zeros(0)
        while len(candidates := (bounds >= threshold).nonzero()[0]):
            batch = pivots[candidates[:_PIVOTS_PER_BATCH]]
            pending = candidates[_PIVOTS_PER_BATCH:]
            docs = np.concatenate([docs, batch])
            scores = np.concatenate(
                [scores, partial_scores[batch] + self._seek(long_ids, batch)]
            )
            top_k = np.argsort(-scores, kind="stable")[:k]
            top_k = top_k[scores[top_k] >= threshold]
            docs = docs[top_k]
            scores = scores[top_k]
            pivots = pivots[pending]
            bounds = bounds[pending]
            if len(top_k) == k:
                threshold = scores[-1] + 1
        return docs, scores

    def _walk(self, terms: np.ndarray) -> np.ndarray:
        """Scan the terms' short posting lists and return each document's partial score."""
        rows = concat_ranges(*self._rows.take(terms, axis=0).T)
        docs = self._docs.take(rows, axis=0)
        scores = self._gains.take(rows, axis=0)
        return np.bincount(docs.ravel(), scores.ravel(), self._span)

    def _pivots(
        self, partial_scores: np.ndarray, long_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return documents that could reach the threshold with the long lists, and their bounds.

        Pruning uses successively tighter bounds on the lagging lists: per list, block and document.
        """
        list_max = self._list_max.take(long_ids)
        n_leading = len(long_ids) - list_max[::-1].cumsum().searchsorted(
            _LAG * threshold, "right"
        )
        lead_bounds = self._bound(self._impacts.take(long_ids[:n_leading], axis=0))
        lagging = long_ids[n_leading:]
        lead_bounds += partial_scores
        pivots = (lead_bounds >= threshold - list_max[n_leading:].sum()).nonzero()[0]
        if len(pivots):
            block_bounds = self._bound(self._block_max.take(lagging, axis=0))
            pivots = pivots[
                lead_bounds[pivots] + block_bounds[pivots // BLOCK_DOCS] >= threshold
            ]
        bounds = lead_bounds[pivots]
        if len(pivots):
            bounds += self._bound(
                self._impacts.take(lagging[:, None] * self._span + pivots)
            )
        is_candidate = bounds >= threshold
        return pivots[is_candidate], bounds[is_candidate]

    def _bound(self, impacts: np.ndarray) -> np.ndarray:
        """Sum rows of impacts into upper bounds in score units, using narrow dtypes for speed."""
        n_rows, width = impacts.shape
        n_groups, remainder = divmod(n_rows, _LISTS_PER_BYTE)
        sums = (
            impacts[remainder:]
            .reshape(_LISTS_PER_BYTE, n_groups, width)
            .sum(axis=0, dtype=np.uint8)
        )
        total = sums.sum(axis=0, dtype=np.min_scalar_type(n_rows * _IMPACT_LEVELS))
        total += impacts[:remainder].sum(axis=0, dtype=np.uint8)
        return total * self._level

    def _seek(self, long_ids: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Look up ``docs`` in the long posting lists and sum each document's exact term scores."""
        blocks = (long_ids * (self._span // BLOCK_DOCS))[:, None] + docs // BLOCK_DOCS
        bitmaps = self._block_docs.take(blocks)
        doc_bits = (1 << docs % BLOCK_DOCS).astype(np.uint16)
        positions = self._block_starts.take(blocks) + np.bitwise_count(
            bitmaps & (doc_bits - 1)
        )
        return self._long_gains.take(np.where(bitmaps & doc_bits, positions, -1)).sum(
            axis=0
        )

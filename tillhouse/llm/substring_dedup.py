"""Exact substring deduplication: remove passages seen in an earlier document, using suffix arrays.

In suffix order, identical windows of ``min_bytes`` are adjacent, and every occurrence outside the
earliest document is a duplicate. The order is computed by prefix-free parsing, whose cost scales
with the amount of distinct content. Three steps distribute the work without missing a match:

1. A window's *anchor* is its minimizer, the smallest hash among its shorter substrings, so equal
   windows have equal anchors. Anchors are counted across the corpus. A window whose anchor occurs
   in only one text cannot be a duplicate.
2. Each bundle of texts sorts and deduplicates its candidate windows locally. Even a passage shared
   by a third of the corpus is therefore shuffled only once per bundle.
3. The remaining windows are bucketed by anchor as short excerpts, and sorted within each bucket.
   Windows with a hot anchor are bucketed by their full content instead, to avoid skew.

Hashes only determine partitioning. Window equality is always checked on the bytes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import segment_ids_at, concat_ranges, run_offsets, mix_hashes
from tillhouse.llm.bundles import (
    KeyCounts,
    KeySets,
    bucket_count,
    corpus_counts,
    deduplicate_texts,
    map_bundles_with_counts,
)
from tillhouse.llm.frames import stored, materialize_with_cleanup
from tillhouse.llm.prefix_free import PrefixFreeParse, rolling_hashes
from tillhouse.llm.texts import BLOCK_BYTES, Texts, text_key, utf8
from tillhouse.operators.joins import lookup_join

MIN_BYTES = 50
HOT_ANCHOR_TEXTS = 4096
_BUCKET_BYTES = 1 << 20
_WINDOWS_PER_BATCH = 1 << 15
_MAX_DOC_ID = (1 << 63) - 1
_EXCERPTS_SCHEMA = (
    "text_no long, first_id long, start long, size long, route long, excerpt binary"
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bundle_bytes: int = BLOCK_BYTES,
    crowded_texts: int = HOT_ANCHOR_TEXTS,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Returns, for every row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (0-based
    ``start`` and exclusive ``end``) and the ``kept`` bytes. A span can split a UTF-8 character.

    Null text is treated as empty, and texts are never truncated. Duplicates within a document, or
    among rows with the same id, are retained. Null ids sort last. Other columns are ignored.
    ``crowded_texts`` is the document frequency at which an anchor is considered hot. Neither it
    nor ``bundle_bytes`` affects the result.
    """
    if min_bytes < 2:
        raise ValueError("a repeat needs at least two bytes")
    search = _Search(min_bytes, crowded_texts)
    text_spans = materialize_with_cleanup(
        lambda: _spans_by_text(deduplicate_texts(docs, bundle_bytes), search)
    )
    keyed_docs = docs.select(
        "doc_id", utf8().alias("text"), text_key().alias("text_key")
    )
    n_bytes = F.octet_length("text").cast("long")
    is_duplicate = (_doc_id_sort_key("doc_id") > F.col("first_id")) & (
        n_bytes >= min_bytes
    )
    full_span = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), n_bytes.alias("end"))
    )
    removed_spans = F.coalesce(F.when(is_duplicate, full_span), "spans", F.array())
    return (
        lookup_join(keyed_docs, text_spans, ["text_key"])
        .withColumn("spans", removed_spans)
        .select(
            "doc_id", n_bytes.alias("n_bytes"), "spans", _retained_bytes().alias("kept")
        )
    )


def _doc_id_sort_key(id_col: str) -> Column:
    return F.coalesce(id_col, F.lit(_MAX_DOC_ID))


def _spans_by_text(texts: DataFrame, search: "_Search") -> DataFrame:
    """Return each ``text_key``, its ``first_id`` and any ``spans`` to remove from that document."""
    texts = texts.withColumn("first_id", _doc_id_sort_key("first_id"))
    spans = _merge_ranges(_find_duplicate_ranges(texts.drop("text_key"), search))
    return texts.join(spans, "text_no", "left").select("text_key", "first_id", "spans")


def _find_duplicate_ranges(texts: DataFrame, search: "_Search") -> DataFrame:
    """Return ``text_no``, ``start`` and ``size`` of ranges whose windows are all duplicates."""
    anchor_counts = corpus_counts(
        texts, search.tally, search.anchors_per_window / 2, at_least=2
    )
    excerpts = stored(
        map_bundles_with_counts(
            texts, anchor_counts, search.within_bundle, _EXCERPTS_SCHEMA
        )
    )
    local_duplicates = excerpts.filter(F.col("route").isNull()).select(
        "text_no", "start", "size"
    )
    candidates = excerpts.filter(F.col("route").isNotNull())
    bucket = F.pmod("route", F.lit(bucket_count(candidates, "size", _BUCKET_BYTES)))
    by_bucket = candidates.withColumn("route", bucket).groupBy("route")
    bucket_duplicates = by_bucket.applyInArrow(
        lambda rows: search.within_bucket(rows), local_duplicates.schema
    )
    return local_duplicates.union(bucket_duplicates)


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges. Assumes no range contains another."""
    span = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    per_text = ranges.groupBy("text_no").agg(
        F.sort_array(F.collect_list(span)).alias("all")
    )

    def has_gap_before(index: Column) -> Column:
        has_gap = F.get("all", index - 1)["end"] < F.get("all", index)["start"]
        return F.coalesce(has_gap, F.lit(True))

    first_ranges = F.filter("all", lambda _, index: has_gap_before(index))
    last_ranges = F.filter("all", lambda _, index: has_gap_before(index + 1))
    spans = F.arrays_zip(
        first_ranges["start"].alias("start"), last_ranges["end"].alias("end")
    )
    return per_text.select("text_no", spans.alias("spans"))


def _retained_bytes() -> Column:
    """Concatenate the bytes of ``text`` that fall outside its ``spans``."""
    starts = F.concat(F.array(F.lit(0).cast("long")), "spans.end")
    ends = F.concat("spans.start", F.array(F.octet_length("text").cast("long")))

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring("text", start + 1, end - start).cast("string")

    return F.array_join(F.zip_with(starts, ends, slice_text), "").cast("binary")


class _AnchorRuns(NamedTuple):
    """Runs of ``counts`` consecutive windows that begin at ``starts`` and share an anchor."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def texts_per_anchor(self, texts: Texts) -> KeyCounts:
        return KeySets.collect(
            segment_ids_at(texts.offsets, self.starts), self.anchors
        ).texts_per_key()


@dataclass(frozen=True)
class _Search:
    """Executor-side steps of the search. A window is identified by its starting byte offset."""

    width: int
    crowded_texts: int

    @property
    def anchors_per_window(self) -> int:
        """Anchors span just over half a window, keeping chance matches rare and anchors sparse."""
        return self.width * 4 // 9 + 1

    def tally(self, rows: pa.RecordBatch) -> KeyCounts:
        texts = Texts.of(rows["text"])
        return self._runs(texts).texts_per_anchor(texts)

    def within_bundle(self, rows: pa.Table, anchor_counts: KeyCounts) -> pa.Table:
        """Return a bundle's local duplicates (null ``route``) and excerpts of other candidates."""
        texts = Texts.of(rows["text"])
        doc_ids = rows["first_id"].to_numpy()
        runs = self._runs(texts)
        doc_freqs = anchor_counts.of(runs.anchors)
        runs, doc_freqs = (
            _AnchorRuns(*(column[doc_freqs > 0] for column in runs)),
            doc_freqs[doc_freqs > 0],
        )
        windows = concat_ranges(runs.starts, runs.counts)

        is_resolved = np.repeat(
            runs.texts_per_anchor(texts).of(runs.anchors) > 1, runs.counts
        )
        starts, sizes = self._stretches(windows[is_resolved])
        local_excerpts = texts.excerpts(starts, sizes)
        is_resolved[is_resolved.nonzero()] = self._repeats(
            local_excerpts, doc_ids[segment_ids_at(texts.offsets, starts)]
        )

        bucket_keys = np.repeat(runs.anchors, runs.counts)[~is_resolved]
        is_hot = np.repeat(doc_freqs >= self.crowded_texts, runs.counts)[~is_resolved]
        candidates = windows[~is_resolved]
        bucket_keys[is_hot] = self._content_hashes(texts, candidates[is_hot])

        def locate_ranges(starts: np.ndarray, sizes: np.ndarray) -> dict[str, object]:
            text_indices = segment_ids_at(texts.offsets, starts)
            id_cols = {
                "text_no": rows["text_no"].take(text_indices),
                "first_id": doc_ids[text_indices],
            }
            return id_cols | {
                "start": starts - texts.offsets[text_indices],
                "size": sizes,
            }

        starts, sizes = self._stretches(candidates, bucket_keys)
        excerpt_cols = {
            "route": bucket_keys[np.searchsorted(candidates, starts)].view(np.int64),
            "excerpt": texts.excerpts(starts, sizes).to_arrow().cast(pa.binary()),
        }
        parts = [
            locate_ranges(starts, sizes) | excerpt_cols,
            locate_ranges(*self._stretches(windows[is_resolved])),
        ]
        return pa.concat_tables(map(pa.table, parts), promote_options="default")

    def within_bucket(self, rows: pa.Table) -> pa.Table:
        """Find duplicate ranges in one bucket's excerpts and map them to source text offsets."""
        excerpts = Texts.of(rows["excerpt"])
        is_duplicate = self._repeats(excerpts, rows["first_id"].to_numpy())
        starts, sizes = self._stretches(self._windows(excerpts)[is_duplicate])
        row_indices = segment_ids_at(excerpts.offsets, starts)
        starts += rows["start"].to_numpy()[row_indices] - excerpts.offsets[row_indices]
        return pa.table(
            {
                "text_no": rows["text_no"].take(row_indices),
                "start": starts,
                "size": sizes,
            }
        )

    def _repeats(self, excerpts: Texts, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the excerpt windows that also occur under a smaller document id."""
        windows = self._windows(excerpts)
        if not len(windows):
            return np.zeros(0, bool)
        order = PrefixFreeParse.of(excerpts).suffix_order(windows)
        window_bytes = sliding_window_view(excerpts.data, self.width)
        is_group_start = np.ones(len(windows), bool)
        for start in range(1, len(windows), _WINDOWS_PER_BATCH):
            batch = window_bytes[windows[order[start - 1 : start + _WINDOWS_PER_BATCH]]]
            is_group_start[start : start + _WINDOWS_PER_BATCH] = (
                batch[1:] != batch[:-1]
            ).any(axis=1)
        doc_ids = np.repeat(doc_ids, np.diff(excerpts.offsets) - self.width + 1)[order]
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))
        is_duplicate = np.empty(len(windows), bool)
        is_duplicate[order] = doc_ids > min_doc_ids[np.cumsum(is_group_start) - 1]
        return is_duplicate

    def _runs(self, texts: Texts) -> _AnchorRuns:
        """Compute anchor runs for all windows that do not cross a text boundary."""
        n_candidates = self.anchors_per_window
        is_start = np.zeros(len(texts.data) + 1, bool)
        is_start[texts.offsets] = True
        is_start[np.maximum(texts.offsets - self.width + 1, 0)] = True
        n_windows = max(len(texts.data) - self.width + 1, 0)
        anchors = [np.zeros(0, np.uint64)]
        for offset in range(0, n_windows, _WINDOWS_PER_BATCH):
            chunk = texts.data[offset : offset + _WINDOWS_PER_BATCH + self.width - 1]
            minimizers = _sliding_minima(
                rolling_hashes(chunk, self.width - n_candidates + 1), n_candidates
            )
            start_mask = is_start[offset : offset + len(minimizers)]
            start_mask[run_offsets(minimizers)[:-1]] = True
            anchors.append(minimizers[start_mask])
        boundaries = np.append(np.flatnonzero(is_start[:n_windows]), n_windows)
        starts = boundaries[:-1]
        in_bounds = (
            starts + self.width
            <= texts.offsets[segment_ids_at(texts.offsets, starts) + 1]
        )
        anchors = mix_hashes(np.concatenate(anchors)[in_bounds])
        return _AnchorRuns(starts[in_bounds], np.diff(boundaries)[in_bounds], anchors)

    def _content_hashes(self, texts: Texts, windows: np.ndarray) -> np.ndarray:
        excerpts = texts.excerpts(*self._stretches(windows))
        return rolling_hashes(excerpts.data, self.width)[self._windows(excerpts)]

    def _windows(self, excerpts: Texts) -> np.ndarray:
        return concat_ranges(
            excerpts.offsets[:-1], np.diff(excerpts.offsets) - self.width + 1
        )

    def _stretches(
        self, windows: np.ndarray, *labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge consecutive windows with equal labels into byte ranges, as starts and sizes."""
        boundaries = run_offsets(windows - np.arange(len(windows)), *labels)
        return windows[boundaries[:-1]], np.diff(boundaries) + self.width - 1


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values

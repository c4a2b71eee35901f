"""Cluster a vocabulary into a few classes for a language model's class-based softmax.

The network can only distinguish subwords in different classes. Subwords are therefore clustered by
their preceding context, which separates word starts, word endings and languages into their own
classes.

Everything is derived from one count matrix, with a row per subword and a column per *context*: the
id of the previous subword, modulo the number of columns. Its size depends on the vocabulary, not
on the corpus.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tillhouse.llm.arrays import run_offsets

CONTEXTS = 128

_EXCHANGE_ITERATIONS = 30
_PSEUDO_COUNT = 0.1
# Weight, in pseudo-counts, of the within-class unigram prior used to smooth each context.
_PRIOR_WEIGHT = 100


@dataclass(frozen=True)
class SubwordClasses:
    """Maps each subword id to its class and ``log_shares`` row: log P(subword | class, context).

    All unseen subwords in a class share one row.
    """

    classes: np.ndarray
    rows: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, is_word_start: np.ndarray, n_classes: int) -> Self:
        """Initialize classes by frequency binning, then reassign subwords by context similarity."""
        totals = counts.sum(axis=1)
        freqs = totals + _PSEUDO_COUNT
        seen_ids = np.flatnonzero(totals)
        classes = _frequency_classes(freqs, is_word_start, n_classes)
        counts = counts[seen_ids]
        classes[seen_ids] = _run_exchange_clustering(
            counts, classes[seen_ids], n_classes
        )
        row_indices = classes.copy()
        row_indices[seen_ids] = n_classes + np.arange(len(seen_ids))

        weights = np.pad(counts.astype(float), ((n_classes, 0), (0, 0)))
        prior = np.ones(len(weights))
        prior[row_indices] = freqs / np.bincount(classes, freqs)[classes]
        row_classes = np.append(np.arange(n_classes), classes[seen_ids])
        class_weights = _class_sums(weights, row_classes, n_classes) + _PRIOR_WEIGHT
        weights += _PRIOR_WEIGHT * prior[:, None]
        weights /= class_weights[row_classes]
        return cls(classes, row_indices, np.log(weights, dtype=np.float32))

    def log_shares_of(self, ids: np.ndarray) -> np.ndarray:
        """Return each subword's natural log probability given its class and preceding subword."""
        n_contexts = self.log_shares.shape[1]
        return self.log_shares.take(
            self.rows.take(ids) * n_contexts + get_context_ids(ids, n_contexts)
        )


def get_context_ids(ids: np.ndarray, n_contexts: int) -> np.ndarray:
    """Return context ids for concatenated texts. A text's first subword follows an end token."""
    return np.roll(ids, 1) % n_contexts


def _frequency_classes(
    freqs: np.ndarray, is_word_start: np.ndarray, n_classes: int
) -> np.ndarray:
    """Bin subwords into classes of similar total frequency, reserving half for word starts."""
    classes = np.zeros(len(freqs), np.int32)
    class_ranges = {
        True: range(n_classes // 2),
        False: range(n_classes // 2, n_classes),
    }
    for is_start, class_ids in class_ranges.items():
        ids = np.flatnonzero(is_word_start == is_start)
        ids = ids[np.argsort(-freqs[ids], kind="stable")]
        for class_id in class_ids:
            target_freq = freqs[ids].sum() / (class_ids.stop - class_id)
            classes[ids] = class_id
            ids = ids[max(1, np.searchsorted(np.cumsum(freqs[ids]), target_freq)) :]
    return classes


def _run_exchange_clustering(
    counts: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Iteratively move each subword to the class that maximizes the likelihood of its contexts.

    The member with the smallest gain always stays in its class, because an empty class would
    receive softmax probability that belongs to no subword.
    """
    for _ in range(_EXCHANGE_ITERATIONS):
        class_counts = _class_sums(counts, classes, n_classes) + _PSEUDO_COUNT
        log_likelihoods = (
            counts @ np.log(class_counts / class_counts.sum(axis=1, keepdims=True)).T
        )
        gains = (
            log_likelihoods.max(axis=1)
            - log_likelihoods[np.arange(len(classes)), classes]
        )
        order = np.lexsort((gains, classes))
        gains[order[run_offsets(classes[order])[:-1]]] = 0
        if not gains.any():
            break
        classes = np.where(gains > 0, log_likelihoods.argmax(axis=1), classes)
    return classes


def _class_sums(counts: np.ndarray, classes: np.ndarray, n_classes: int) -> np.ndarray:
    return np.eye(n_classes)[classes].T @ counts

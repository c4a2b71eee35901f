"""A bag-of-subwords toxicity classifier, based on Joulin, Grave, Bojanowski and Mikolov (2017).

Each word and its character n-grams are hashed to rows of an embedding table. A text is represented
by the average of its word vectors, which a linear softmax layer maps to a probability. The
embeddings and softmax layer are trained jointly in NumPy. An unseen misspelling shares most of its
n-grams with the original word, so it gets a similar vector.

Only a few percent of the words make a text toxic, and uniform weighting dilutes their signal. Each
embedding is therefore scaled by how strongly its subword is associated with toxic texts, and
subwords with no significant association contribute zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillhouse.llm.arrays import (
    count_pairs,
    offsets_to_segment_ids,
    concat_ranges,
    remaining_in_segment,
    mix_hashes,
)
from tillhouse.llm.texts import BLOCK_BYTES, NON_ALPHANUMERIC, Texts, Words, map_texts
from tillhouse.llm.training import (
    MAX_EXAMPLES,
    MAX_SAMPLE_BYTES,
    Adam,
    fit_in_task,
    labelled_sample,
    views,
)

NGRAM_SIZES = range(3, 8)
HASH_BITS = 24
DIMENSIONS = 16

_TRAIN_STEPS = 300
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 0.05
_GAIN = 4.0
# A subword is selected only if it exceeds this z-score and this toxic-to-clean log rate ratio.
_NOISE = 3.0
_LEAN = 2.0
# Added to the word count when averaging, so that a single word cannot dominate a very short text.
_SMOOTHING_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """The ``embeddings`` for the hash buckets in ``rows``, and a clean/toxic softmax layer."""

    rows: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic.

        Null texts and texts with no words are scored from the bias alone. The score depends only on
        the text, so ids, duplicates and other columns have no effect.
        """
        return map_texts(
            text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )

    def probabilities(self, texts: Texts) -> np.ndarray:
        features = _SparseFeatures.of(texts, self.rows)
        return _softmax(features.average(self.embeddings @ self.output) + self.bias)[
            :, 1
        ]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on up to ``max_examples`` labelled documents totalling at most ``max_sample_bytes``.

    Unless both classes are present, every text is scored with the smoothed toxic class prior, which
    is one third for an empty sample.
    """
    sample = labelled_sample(docs, labels, label_col, max_examples, max_sample_bytes)
    return fit_in_task(sample, fit_toxicity, ToxicityModel)


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score() < threshold)


def fit_toxicity(texts: Texts, toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit the embeddings and softmax layer jointly, minimising cross-entropy with weight decay."""
    buckets, scales = _select_toxic_subwords(texts, toxic)
    features = _SparseFeatures.of(texts, buckets)
    shapes = [(len(buckets), DIMENSIONS), (DIMENSIONS, 2), (2,)]
    parameters = np.random.default_rng(seed).normal(0, 0.1, sum(map(np.prod, shapes)))
    embeddings, output, bias = views(parameters, shapes)
    bias[:] = np.log(np.bincount(toxic, minlength=2) + [2, 1])
    targets = np.eye(2)[toxic]
    optimizer = Adam(parameters)
    for step in range(_TRAIN_STEPS if len(buckets) else 0):
        # Averaging commutes with the output layer, so project first and average only two columns.
        errors = (
            _softmax(features.average(scales * embeddings @ output) + bias) - targets
        )
        bucket_grads = scales * features.spread(errors)
        gradients = [
            bucket_grads @ output.T + _WEIGHT_DECAY * embeddings,
            embeddings.T @ bucket_grads + _WEIGHT_DECAY * output,
            errors.sum(axis=0),
        ]
        optimizer.step(
            np.concatenate(gradients, axis=None),
            _LEARNING_RATE * (1 - step / _TRAIN_STEPS),
        )
    return ToxicityModel(buckets, scales * embeddings, output, bias)


def subwords(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield vocabulary indices and hash buckets for whole words, then for each n-gram size.

    ``<`` and ``>`` mark the word boundaries.
    """
    marked = b"".join(
        b"<%b>" % word for word in words.vocabulary.to_numpy(zero_copy_only=False)
    )
    characters = np.frombuffer(
        marked.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
    )
    offsets = np.append(np.flatnonzero(characters == ord("<")), len(characters))
    word_ids = offsets_to_segment_ids(offsets)
    remaining = remaining_in_segment(offsets)
    yield np.arange(len(words.vocabulary)), _hash_buckets(words.keys())
    rolling_hashes = np.ones(len(characters), np.uint64)
    for size in range(1, NGRAM_SIZES.stop):
        last_chars = characters[size - 1 :]
        rolling_hashes = mix_hashes(rolling_hashes[: len(last_chars)] + last_chars)
        if size in NGRAM_SIZES:
            starts = np.flatnonzero(remaining >= size)
            yield word_ids[starts], _hash_buckets(rolling_hashes[starts])


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - HASH_BITS)).astype(np.int32)


def _select_toxic_subwords(
    texts: Texts, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets overrepresented in toxic texts (by G-test) and their scales."""
    bucket_counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    doc_offset = 0
    for block in texts.blocks(BLOCK_BYTES // 4):
        words = Words.of(block, NON_ALPHANUMERIC)
        doc_ids, codes, _ = count_pairs(
            offsets_to_segment_ids(words.offsets), words.codes
        )
        doc_freqs = np.zeros((2, len(words.vocabulary)), np.int32)
        np.add.at(doc_freqs, (toxic[doc_offset + doc_ids], codes), 1)
        for word_ids, hashes in subwords(words):
            for class_counts, class_doc_freqs in zip(
                bucket_counts, doc_freqs, strict=True
            ):
                np.add.at(class_counts, hashes, class_doc_freqs[word_ids])
        doc_offset += len(block)
    buckets = np.flatnonzero(bucket_counts[1])
    observed = bucket_counts[:, buckets]
    expected = np.outer(
        bucket_counts.sum(axis=1) / max(bucket_counts.sum(), 1), observed.sum(axis=0)
    )
    g_stats = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=0)
    z_scores = np.sqrt(np.maximum(g_stats, 0))
    log_ratios = np.log(
        (observed[1] + 0.5)
        / (expected[1] + 0.5)
        * (expected[0] + 0.5)
        / (observed[0] + 0.5)
    )
    is_significant = (z_scores > _NOISE) & (log_ratios > _LEAN)
    scales = log_ratios[is_significant] * (1 - _NOISE / z_scores[is_significant])
    return buckets[is_significant], _GAIN * scales[:, None]


class _SparseFeatures(NamedTuple):
    """A sparse text-by-feature matrix in COO format.

    ``shares[i]`` is the count of feature ``members[i]`` in text ``owners[i]``, divided by that
    text's smoothed word count.
    """

    owners: np.ndarray
    members: np.ndarray
    shares: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, texts: Texts, buckets: np.ndarray) -> Self:
        is_selected = np.zeros(1 << HASH_BITS, bool)
        is_selected[buckets] = True
        parts = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        doc_offset = 0
        for block in texts.blocks(BLOCK_BYTES // 4):
            words = Words.of(block, NON_ALPHANUMERIC)
            matches = [
                np.compress(is_selected[pairs[1]], pairs, axis=1)
                for pairs in subwords(words)
            ]
            word_ids, hashes = np.hstack(matches)
            word_ids, feature_ids, _ = count_pairs(
                word_ids, np.searchsorted(buckets, hashes)
            )
            offsets = np.searchsorted(word_ids, np.arange(len(words.vocabulary) + 1))
            sizes = np.diff(offsets)[words.codes]
            doc_ids, feature_ids, counts = count_pairs(
                np.repeat(offsets_to_segment_ids(words.offsets), sizes),
                feature_ids[concat_ranges(offsets[words.codes], sizes)],
            )
            weights = counts / (np.diff(words.offsets)[doc_ids] + _SMOOTHING_WORDS)
            parts.append((doc_offset + doc_ids, feature_ids, weights))
            doc_offset += len(block)
        return cls(
            *map(np.concatenate, zip(*parts, strict=True)), (len(texts), len(buckets))
        )

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """Average the feature ``vectors`` over the words of each text."""
        return self._product(self.owners, self.members, vectors, self.shape[0])

    def spread(self, errors: np.ndarray) -> np.ndarray:
        """Backpropagate per-text ``errors`` through ``average`` to get per-feature gradients."""
        return self._product(self.members, self.owners, errors, self.shape[1])

    def _product(
        self, dst: np.ndarray, src: np.ndarray, matrix: np.ndarray, size: int
    ) -> np.ndarray:
        return np.stack(
            [np.bincount(dst, self.shares * col[src], size) for col in matrix.T], axis=1
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

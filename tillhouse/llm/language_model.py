"""Train a self-attention language model on a full corpus and score its documents.

The model takes subword ids as input and uses a class-factored softmax: the network predicts the
next subword's class, and corpus counts conditioned on the previous subword distribute that
probability within the class. This gives a normalized distribution over the full vocabulary with
only a few dozen outputs.

Training runs for one epoch, split into rounds. In each round, every task starts from the current
parameters and runs Adam on its own bundles. Spark then averages the parameters, weighted by token
count. A failed task recomputes only its own partition of one round. Networks trained independently
from a random initialization average poorly, so a warm-up round on a single bundle runs first.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import segment_sums
from tillhouse.llm.attention import (
    Architecture,
    AttentionNetwork,
    Windows,
    make_windows,
)
from tillhouse.llm.bundles import KeyCounts, corpus_counts, map_bundles_with_counts
from tillhouse.llm.subword_classes import CONTEXTS, SubwordClasses, get_context_ids
from tillhouse.llm.tokenized import TokenizedCorpus, Tokens
from tillhouse.llm.training import Adam

SMOOTHING = 0.1
TRAINING_ROUNDS = 3
_LEARNING_RATE = 0.03
_BATCH_TOKENS = 4096
_SCORES_SCHEMA = """doc_id long, training boolean, n_tokens long, n_known long, base_score double,
    n_subwords long, score double"""


@dataclass(frozen=True)
class LanguageModel:
    """Network parameters and the ``vocabulary`` mapping subwords to embedding rows and classes."""

    architecture: Architecture
    vocabulary: SubwordClasses
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, starts_word: np.ndarray, architecture: Architecture
    ) -> Self:
        """Initialize a model from a subword-by-context count matrix."""
        vocabulary = SubwordClasses.fit(counts, starts_word, architecture.classes)
        parameters = AttentionNetwork(
            architecture, len(vocabulary.log_shares)
        ).parameters
        return cls(architecture, vocabulary, parameters)

    def network(self) -> AttentionNetwork:
        # A plain copy would keep the dtype object of an unpickled array, which slows ``np.add.at``.
        parameters = self.parameters.astype(np.float32)
        return AttentionNetwork(
            self.architecture, len(self.vocabulary.log_shares), parameters
        )

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability. Its ids must end with the end-of-text token."""
        batches = self._windows(ids, offsets).batches(_BATCH_TOKENS)
        class_logp = np.concatenate(
            list(map(self.network().log_probabilities, batches))
        )
        return segment_sums(
            class_logp + self.vocabulary.log_shares_of(ids), offsets
        ) / math.log(10)

    def shuffled_batches(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Windows]:
        """Return batches that cover every window once, shuffled with a fixed seed."""
        windows = self._windows(ids, offsets)
        order = np.random.default_rng(0).permutation(len(windows.ids))
        return Windows(*(array.take(order, axis=0) for array in windows)).batches(
            _BATCH_TOKENS
        )

    def _windows(self, ids: np.ndarray, offsets: np.ndarray) -> Windows:
        """Build windows with inputs shifted right, so each text's first input is end-of-text."""
        inputs = np.roll(self.vocabulary.rows.take(ids), 1)
        return make_windows(
            inputs, self.vocabulary.classes.take(ids), offsets, self.architecture
        )


def train_language_model(
    corpus: TokenizedCorpus,
    architecture: Architecture | None = None,
    rounds: int = TRAINING_ROUNDS,
) -> LanguageModel:
    """Train for one epoch. With no training texts, the model keeps its seeded initialization."""
    bundles = corpus.bundles.filter(F.col("train_words") > 0)
    starts_word = corpus.subwords.starts_word
    counts = _count_subwords(bundles, len(starts_word))
    model = LanguageModel.untrained(counts, starts_word, architecture or Architecture())
    largest = bundles.agg(F.max(F.struct("train_words", "bundle"))["bundle"]).first()[0]
    round_col = F.when(F.col("bundle") == largest, 0).otherwise(
        1 + F.pmod(F.hash("bundle"), rounds)
    )
    learning_rate = _LEARNING_RATE
    for round_index in range(1 + rounds):
        parameters = _train_round(
            model, bundles.filter(round_col == round_index), learning_rate
        )
        if len(parameters):
            model = replace(model, parameters=parameters)
            learning_rate = learning_rate / 3
    return model


def score_documents(corpus: TokenizedCorpus, model: LanguageModel) -> DataFrame:
    """Score each document with the language model and a unigram baseline.

    ``score`` is the model's log10 probability of the document's ``n_subwords`` subwords.
    ``base_score`` is its log10 probability under the smoothed training word counts. ``n_tokens``
    counts its words plus the end-of-text token, ``n_known`` counts those seen in training, and
    ``train_tokens`` is the total token count of the training texts.

    Every row is scored without truncation, including duplicates and null ids. Only ``doc_id`` and
    ``training`` are carried over from the input. Empty input produces empty output.
    """

    def count_words(batch: pa.RecordBatch) -> KeyCounts:
        (tokens,) = Tokens.read([batch])
        order = np.argsort(tokens.word_keys)
        return KeyCounts(tokens.word_keys[order], tokens.word_counts[order])

    counts = corpus_counts(corpus.bundles, count_words, bytes_per_key=30, at_least=1)
    total_tokens = corpus.bundles.agg(F.sum("train_words")).first()[0] or 0
    vocab_size = counts.agg(F.sum("n_keys")).first()[0] or 0

    def score_bundle(bundle: pa.Table, train_counts: KeyCounts) -> pa.Table:
        (tokens,) = Tokens.read([bundle])
        freqs = train_counts.of(tokens.word_keys)
        word_logp = np.log10(
            (freqs + SMOOTHING) / (total_tokens + SMOOTHING * (vocab_size + 1))
        )
        ids, offsets = tokens.subword_ids()
        return pa.table(
            {
                "doc_id": bundle["doc_id"][0].values,
                "training": bundle["training"][0].values,
                "n_tokens": np.diff(tokens.offsets),
                "n_known": segment_sums((freqs > 0)[tokens.codes], tokens.offsets),
                "base_score": segment_sums(word_logp[tokens.codes], tokens.offsets),
                "n_subwords": np.diff(offsets),
                "score": model.log10_probabilities(ids, offsets),
            }
        )

    scores = map_bundles_with_counts(
        corpus.bundles, counts, score_bundle, _SCORES_SCHEMA
    )
    return scores.withColumn("train_tokens", F.lit(total_tokens).cast("long"))


def _iter_training_sequences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the subword ids and text offsets of each bundle's training texts."""
    for batch in batches:
        for tokens, train_mask in zip(
            Tokens.read([batch]), batch["training"], strict=True
        ):
            yield tokens.subword_ids(train_mask.values.to_numpy(zero_copy_only=False))


def _count_subwords(bundles: DataFrame, vocab_size: int) -> np.ndarray:
    """Return the subword-by-context count matrix over all training texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _ in _iter_training_sequences(batches):
            counts = np.bincount(
                ids.astype(np.intp) * CONTEXTS + get_context_ids(ids, CONTEXTS)
            )
            indices = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": indices.astype(np.int32), "n": counts[indices]}
            )

    totals = (
        bundles.mapInArrow(count, "cell int, n long").groupBy("cell").sum("n").toArrow()
    )
    count_matrix = np.zeros((vocab_size, CONTEXTS))
    count_matrix.put(totals[0].to_numpy(), totals[1].to_numpy())
    return count_matrix


def _train_round(
    model: LanguageModel, bundles: DataFrame, learning_rate: float
) -> np.ndarray:
    """Train on each partition and return the token-weighted average of the parameters.

    The result is empty if there are no bundles.
    """

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, total_tokens = model.network(), 0
        optimizer = Adam(network.parameters)
        for ids, offsets in _iter_training_sequences(batches):
            n_seen = 0
            for windows in model.shuffled_batches(ids, offsets):
                optimizer.step(
                    network.gradient(windows), learning_rate * (1 - n_seen / len(ids))
                )
                n_seen += np.count_nonzero(windows.targets >= 0)
            total_tokens += len(ids)
        if total_tokens:
            index = np.arange(len(network.parameters))
            weights = np.full(len(index), float(total_tokens))
            yield pa.record_batch(
                {"place": index, "value": network.parameters, "weight": weights}
            )

    task_params = bundles.mapInArrow(
        train_partition, "place long, value float, weight double"
    )
    mean = F.sum(F.col("value") * F.col("weight")) / F.sum("weight")
    averaged = (
        task_params.groupBy("place").agg(mean.cast("float").alias("value")).toArrow()
    )
    return averaged.sort_by("place")["value"].to_numpy()

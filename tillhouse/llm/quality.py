"""Text quality classifier using a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad based on its own features and on the features and labels of
adjacent lines. The forward-backward algorithm gives each line's marginal probability of being good.
The text's quality score is the mean of these probabilities, weighted by line length.

Training labels are per document, and every line inherits its document's label. Single-label chains
would contain no transitions to learn from, so training concatenates several documents per chain.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillhouse.llm.arrays import lengths_to_offsets, segment_sums
from tillhouse.llm.line_features import line_features, add_neighbour_features
from tillhouse.llm.texts import Texts, map_texts
from tillhouse.llm.training import (
    MAX_EXAMPLES,
    MAX_SAMPLE_BYTES,
    Adam,
    fit_in_task,
    labelled_sample,
    sigmoid,
)

_BLOCK_BYTES = 1 << 20
_DOCUMENTS_PER_CHAIN = 3
_TRAIN_STEPS = 200
_LEARNING_RATE = 0.15
_WEIGHT_DECAY = 0.3
# Regularize neighbour features more strongly so that a line's own features dominate its score.
_NEIGHBOUR_WEIGHT_DECAY = 10.0
_SCORE_SCHEMA = "struct<score: double, lines: array<double>>"


@dataclass(frozen=True)
class QualityModel:
    """CRF ``weights``, label transition cost and feature scaling (``centre``, ``spread``)."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    switch_cost: float

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of the text's ``score`` and P(good) for each of its non-empty ``lines``.

        Text is never truncated. Null texts and texts with no non-empty lines score 0. The result
        depends only on the text, not on ids, duplicate rows or other columns.
        """
        return map_texts(text, self.assessments, _SCORE_SCHEMA, _BLOCK_BYTES)

    def assessments(self, texts: Texts) -> pa.Array:
        features, lengths, offsets = line_features(texts)
        inputs = add_neighbour_features((features - self.centre) / self.spread, offsets)
        probs, _ = forward_backward(inputs @ self.weights, self.switch_cost, offsets)
        score = segment_sums(probs * lengths, offsets) / np.maximum(
            segment_sums(lengths, offsets), 1
        )
        columns = {
            "score": score.clip(0, 1),
            "lines": pa.ListArray.from_arrays(offsets, probs),
        }
        return pa.record_batch(columns).to_struct_array()


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
) -> QualityModel:
    """Train on up to ``max_examples`` labelled documents totalling at most ``max_sample_bytes``.

    With no examples, the model predicts a probability of 0.5 for every line.
    """
    sample = labelled_sample(docs, labels, label_col, max_examples, max_sample_bytes)
    return fit_in_task(sample, fit_quality, QualityModel)


def fit_quality(texts: Texts, good: np.ndarray) -> QualityModel:
    """Fit the CRF by maximizing the line labels' conditional likelihood, with weight decay."""
    blocks = list(map(line_features, texts.blocks(_BLOCK_BYTES))) or [
        line_features(texts)
    ]
    features = np.vstack([features for features, _, _ in blocks])
    n_lines = np.concatenate([np.diff(offsets) for _, _, offsets in blocks])
    labels = np.repeat(good, n_lines)
    chain_offsets = np.append(
        lengths_to_offsets(n_lines)[:-1:_DOCUMENTS_PER_CHAIN], len(labels)
    )
    switches = np.setdiff1d(np.flatnonzero(np.diff(labels)) + 1, chain_offsets).size

    mean = features.sum(axis=0) / max(len(features), 1)
    scale = (
        np.sqrt(np.square(features - mean).sum(axis=0) / max(len(features), 1)) + 0.05
    )
    inputs = add_neighbour_features((features - mean) / scale, chain_offsets)
    decay = np.repeat(
        [_WEIGHT_DECAY, _NEIGHBOUR_WEIGHT_DECAY, _NEIGHBOUR_WEIGHT_DECAY],
        inputs.shape[1] // 3,
    )
    parameters = np.zeros(inputs.shape[1] + 1)
    weights = parameters[:-1]
    optimizer = Adam(parameters)
    for step in range(_TRAIN_STEPS):
        emissions = inputs @ weights.astype(np.float32)
        probs, expected_switches = forward_backward(
            emissions, parameters[-1], chain_offsets
        )
        gradient = (probs - labels).astype(np.float32) @ inputs + decay * weights
        gradient = np.append(
            gradient, switches - expected_switches + _WEIGHT_DECAY * parameters[-1]
        )
        optimizer.step(gradient, _LEARNING_RATE * (1 - step / _TRAIN_STEPS))
    return QualityModel(mean, scale, weights, float(parameters[-1]))


def forward_backward(
    emissions: np.ndarray, switch_cost: float, offsets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each line's marginal P(good) and the expected number of label changes.

    A label sequence's score is the sum of ``emissions`` over its good lines, minus ``switch_cost``
    per label change. With two labels, each message is a single log-odds value. Each message-passing
    step is vectorized across all chains.
    """

    def compute_message(belief: np.ndarray) -> np.ndarray:
        return np.logaddexp(belief, -switch_cost) - np.logaddexp(
            belief - switch_cost, 0
        )

    forward = np.zeros(len(emissions))
    backward = np.zeros(len(emissions))
    fwd_index = offsets[:-1]
    bwd_index = offsets[1:] - 1
    starts = offsets[:-1]
    while (active := bwd_index > starts).any():
        fwd_index = fwd_index[active] + 1
        bwd_index = bwd_index[active] - 1
        starts = starts[active]
        forward[fwd_index] = compute_message(
            forward[fwd_index - 1] + emissions[fwd_index - 1]
        )
        backward[bwd_index] = compute_message(
            backward[bwd_index + 1] + emissions[bwd_index + 1]
        )

    has_previous = np.ones(len(emissions) + 1, bool)
    has_previous[offsets] = False
    indices = np.flatnonzero(has_previous)
    left = (forward + emissions)[indices - 1]
    right = (backward + emissions)[indices]
    switch_logits = (
        np.logaddexp(left, right) - switch_cost - np.logaddexp(left + right, 0)
    )
    return sigmoid(forward + emissions + backward), float(sigmoid(switch_logits).sum())

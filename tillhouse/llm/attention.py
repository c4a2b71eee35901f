"""A small causal self-attention network in NumPy, with manual backpropagation.

One layer: token and position embeddings, one masked attention head, a ReLU layer over each token's
state and attention output, and a softmax. With a single head, the key projection folds into the
query's and the value projection into the next layer's, so neither needs a separate weight matrix.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import concat_ranges
from tillhouse.llm.training import views

# Clip logits to this magnitude so exponentials cannot overflow or underflow.
_MAX_LOGIT = 30
_BITS_PER_NAT = np.float32(2**23 / np.log(2))
_BITS_OF_ONE = np.float32(1).view(np.int32)


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. These drive compute cost, as the network processes every corpus token.

    ``context`` is the window length, including ``overlap`` tokens shared with the previous window.
    """

    width: int = 8
    hidden: int = 16
    classes: int = 32
    context: int = 16
    overlap: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context or self.classes < 4:
            raise ValueError(
                "the overlap must be shorter than the context, with 4 classes or more"
            )


class Windows(NamedTuple):
    """One row of input ``ids`` per window, with target classes for the positions after the overlap.

    Targets past the end of a sequence are padded with -1.
    """

    ids: np.ndarray
    targets: np.ndarray

    def batches(self, tokens_per_batch: int) -> Iterator["Windows"]:
        batch_size = math.ceil(tokens_per_batch / self.targets.shape[1])
        for start in range(0, len(self.ids), batch_size):
            yield Windows(
                *(array[start : start + batch_size].astype(np.intp) for array in self)
            )


def make_windows(
    inputs: np.ndarray,
    classes: np.ndarray,
    offsets: np.ndarray,
    architecture: Architecture,
) -> Windows:
    """Split non-empty sequences into overlapping windows that predict each token once, in order.

    Each sequence is left-padded with its first input. A window may extend into the next sequence,
    but the causal mask hides those tokens from all of its predictions.
    """
    context = architecture.context
    overlap = architecture.overlap
    stride = context - overlap
    seq_lengths = np.diff(offsets)
    window_counts = -(-seq_lengths // stride)
    window_starts = stride * concat_ranges(np.zeros_like(seq_lengths), window_counts)
    seq_starts = np.repeat(offsets[:-1], window_counts)
    ids = sliding_window_view(np.pad(inputs, (overlap, stride)), context)[
        seq_starts + window_starts
    ]
    targets = sliding_window_view(np.pad(classes, (0, stride)), stride)[
        seq_starts + window_starts
    ]

    left_padded = np.flatnonzero(window_starts < overlap)
    last_windows = np.cumsum(window_counts) - 1
    positions = np.maximum(
        window_starts[left_padded, None] - overlap + np.arange(context), 0
    )
    ids[left_padded] = inputs.take(
        seq_starts[left_padded, None] + positions, mode="clip"
    )
    in_bounds = (
        window_starts[last_windows, None] + np.arange(stride) < seq_lengths[:, None]
    )
    targets[last_windows] = np.where(in_bounds, targets[last_windows], -1)
    return Windows(ids, targets)


class _Activations(NamedTuple):
    """Forward-pass activations. ``joined`` concatenates each state with its attention output.

    ``joined``, ``hidden`` and ``powers`` (the softmax numerators) have one row per target.
    """

    states: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    joined: np.ndarray
    hidden: np.ndarray
    powers: np.ndarray


class AttentionNetwork:
    """Predicts the class of each token from the inputs up to its position in its window."""

    def __init__(
        self,
        architecture: Architecture,
        vocab_size: int,
        parameters: np.ndarray | None = None,
    ):
        width = architecture.width
        hidden_size = architecture.hidden
        context = architecture.context
        shapes = [
            (vocab_size, width),
            (context, width),
            (width, width),
            (2 * width, hidden_size),
            (hidden_size, architecture.classes),
        ]
        if parameters is None:
            initial_weights = np.random.default_rng(0).normal(
                0, 0.2, sum(map(np.prod, shapes))
            )
            parameters = initial_weights.astype(np.float32)
        self.parameters = parameters
        self._tokens, self._places, self._query, self._mix, self._output = views(
            parameters, shapes
        )
        self._overlap = architecture.overlap
        self._causal = np.tri(context, dtype=parameters.dtype)[self._overlap :]
        self._gradient = np.zeros_like(parameters)
        self._gradients = views(self._gradient, shapes)

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log probability of each non-padding target."""
        exp_logits = self._forward(windows.ids).powers
        targets = windows.targets.ravel()
        target_exp_logits = exp_logits.take(
            np.arange(0, exp_logits.size, exp_logits.shape[1]) + targets
        )
        return np.log(target_exp_logits / _row_sums(exp_logits).ravel())[targets >= 0]

    def gradient(self, windows: Windows) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood.

        The returned buffer is overwritten by the next call.
        """
        states, queries, attention, joined, hidden, d_logits = self._forward(
            windows.ids
        )
        d_tokens, d_positions, d_query, d_mix, d_output = self._gradients
        width = states.shape[-1]
        targets = windows.targets.ravel()
        target_mask = targets >= 0
        d_logits *= target_mask[:, None] / _row_sums(d_logits)
        d_logits.ravel()[
            np.arange(0, d_logits.size, d_logits.shape[1]) + targets * target_mask
        ] -= target_mask
        d_output[:] = hidden.T @ d_logits
        d_hidden = d_logits @ self._output.T
        d_hidden *= hidden > 0
        d_mix[:] = joined.T @ d_hidden

        d_attn_output = (d_hidden @ self._mix[width:].T).reshape(queries.shape)
        d_scores = d_attn_output @ states.mT
        d_scores -= _row_sums(d_scores * attention)
        d_scores *= attention
        d_queries = (d_scores @ states).reshape(-1, width)
        d_query[:] = joined[:, :width].T @ d_queries

        d_query_states = d_hidden @ self._mix[:width].T
        d_query_states += d_queries @ self._query.T
        d_states = attention.mT @ d_attn_output
        d_states += d_scores.mT @ queries
        d_states[:, self._overlap :] += d_query_states.reshape(queries.shape)
        d_positions[:] = d_states.sum(axis=0)
        d_tokens[:] = 0
        for d_token_col, d_state_col in zip(
            d_tokens.T, d_states.reshape(-1, width).T, strict=True
        ):
            np.add.at(d_token_col, windows.ids.ravel(), d_state_col)
        return self._gradient

    def _forward(self, ids: np.ndarray) -> _Activations:
        states = self._tokens.take(ids, axis=0)
        states += self._places
        query_states = states[:, self._overlap :]
        width = states.shape[-1]
        concat_buffer = np.empty((*query_states.shape[:2], 2 * width), states.dtype)
        concat_buffer[..., :width] = query_states
        joined = concat_buffer.reshape(-1, 2 * width)
        queries = (joined[:, :width] @ self._query).reshape(query_states.shape)
        attention = _softmax_numerators(queries @ states.mT)
        attention *= self._causal
        attention *= 1 / _row_sums(attention)
        np.matmul(attention, states, out=concat_buffer[..., width:])
        hidden = joined @ self._mix
        np.maximum(hidden, 0, out=hidden)
        exp_logits = _softmax_numerators(hidden @ self._output)
        return _Activations(states, queries, attention, joined, hidden, exp_logits)


def _softmax_numerators(logits: np.ndarray) -> np.ndarray:
    """Return the softmax numerators. Modifies ``logits`` in place.

    ``exp`` would take a quarter of the total compute. For float32 it is instead interpolated
    between powers of two, by writing the scaled logit into a float's bits (Schraudolph, 1999).
    Probabilities are ratios of these same values, so they still sum to one.
    """
    logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    if logits.dtype != np.float32:
        return np.exp(logits)
    logits *= _BITS_PER_NAT
    bits = logits.astype(np.int32)
    bits += _BITS_OF_ONE
    return bits.view(np.float32)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over a short last axis with a matrix product, several times faster than ``sum``."""
    sums = values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )
    return sums.reshape(*values.shape[:-1], 1)

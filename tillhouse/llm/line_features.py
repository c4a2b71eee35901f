"""Language-agnostic line features for distinguishing prose from low-quality text."""

import string

import numpy as np

from tillhouse.llm.arrays import count_pairs, offsets_to_segment_ids, segment_sums
from tillhouse.llm.texts import WHITE_SPACE, Texts, Words

_SENTENCE_ENDS = b".!?\"'"
_PROSE_PUNCTUATION = _SENTENCE_ENDS + b",;:-()"
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PROSE_PUNCTUATION,
    string.punctuation.encode().translate(None, _PROSE_PUNCTUATION),
    WHITE_SPACE,
    bytes(range(128, 256)),
)
_SHORT_WORD_BYTES = 3
_SHORT_TEXT_WORDS = (8, 16, 32, 64)


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix, byte lengths and per-text offsets of all non-empty lines."""
    starts, lengths = texts.fields(b"\r\n")
    offsets = np.searchsorted(starts, texts.offsets)
    lines = texts.excerpts(starts, lengths)
    text_ids = offsets_to_segment_ids(offsets)
    words = Words.of(lines, WHITE_SPACE)
    line_ids = offsets_to_segment_ids(words.offsets)
    n_words = np.diff(words.offsets)

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.offsets) / np.maximum(n_words, 1)

    def byte_fraction(byte_class: bytes) -> np.ndarray:
        positions = np.flatnonzero(lines.among(byte_class))
        return np.diff(np.searchsorted(positions, lines.offsets)) / lengths

    word_bytes = np.diff(Texts.of(words.vocabulary).offsets)[words.codes]
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(line_ids, prepend=-1) == 0
    )
    n_distinct = np.bincount(
        count_pairs(line_ids, words.codes)[0], minlength=len(lines)
    )
    line_keys = text_ids << 32 | lines.to_arrow().dictionary_encode().indices.to_numpy()
    _, inverse, line_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    text_words = np.maximum(segment_sums(n_words, offsets), 1)[text_ids]
    columns = [
        np.log(lengths),
        np.log1p(n_words),
        *(np.sqrt(byte_fraction(byte_class)) for byte_class in _BYTE_CLASSES),
        np.log1p(mean_per_line(word_bytes)),
        mean_per_line(word_bytes == 1),
        mean_per_line(word_bytes <= _SHORT_WORD_BYTES),
        mean_per_line(repeats_previous),
        1 - n_distinct / np.maximum(n_words, 1),
        np.isin(lines.data[lines.offsets[:-1]], list(string.ascii_lowercase.encode())),
        np.isin(lines.data[lines.offsets[1:] - 1], list(_SENTENCE_ENDS)),
        np.log(line_counts[inverse]),
        *(np.log(limit / text_words).clip(0, np.log(2)) for limit in _SHORT_TEXT_WORDS),
    ]
    return np.stack(columns, axis=1, dtype=np.float32), lengths, offsets


def add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features to each row, zero-padded at chain boundaries.

    A constant 1 is first appended to every row, as both the bias term and an indicator that a
    neighbour exists.
    """
    current = np.pad(features, ((0, 0), (0, 1)), constant_values=1)
    previous = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    chain_starts = offsets[offsets < len(current)]
    previous[chain_starts] = following[chain_starts - 1] = 0
    return np.hstack([current, previous, following])

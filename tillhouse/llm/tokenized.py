"""Tokenize a corpus into words and subwords once, for reuse across language model passes."""

import base64
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, segment_sums, concat_ranges
from tillhouse.llm.bundles import split_into_bundles, serialize_array, deserialize_array
from tillhouse.llm.frames import stored
from tillhouse.llm.texts import BLOCK_BYTES, WHITE_SPACE, Texts, Words, utf8

BUNDLE_BYTES = 2 * BLOCK_BYTES
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# BPE merges stay within a run of letters, digits or symbols, so they never cross word boundaries.
_PRETOKEN_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"
_ALL = slice(None)


class Subwords:
    """A pretrained byte-level BPE vocabulary, plus an end-of-text token id (``end``).

    ``path`` points to a ``.tiktoken`` rank file and defaults to one in ``TOKENIZER_DIR``. The file
    is read on the driver, and the vocabulary is serialized with the tasks.
    """

    def __init__(self, path: str | None = None):
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_bytes()
        pairs = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.end = self._encoding.n_vocab
        self.starts_word = np.zeros(self.end + 1, bool)
        self.starts_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True
        self.starts_word[self.end] = True

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words and a final end token; return flat subword ids and per-word lengths."""
        joined = b" ".join([b"", *words.to_numpy(zero_copy_only=False)])
        ids = self._encoding.encode_to_numpy(
            joined.decode(errors="replace"), disallowed_special=()
        )
        ids = np.append(ids, self.end).astype(np.min_scalar_type(self.end))
        return ids, np.diff(
            np.flatnonzero(self.starts_word[ids]), append=len(ids)
        ).astype(np.int32)


class Tokens(NamedTuple):
    """One bundle of texts, dictionary-encoded as word ``codes`` with an end token after each text.

    For each code, stores the word's hash key, its count in the training texts and its subword ids.
    """

    codes: np.ndarray
    offsets: np.ndarray
    word_keys: np.ndarray
    word_counts: np.ndarray
    spellings: np.ndarray
    spelling_sizes: np.ndarray

    @classmethod
    def of(cls, texts: Texts, is_training: np.ndarray, subwords: Subwords) -> Self:
        words = Words.of(texts, WHITE_SPACE)
        with_eos = Words(
            np.insert(words.codes, words.offsets[1:], len(words.vocabulary)),
            words.offsets + np.arange(len(texts) + 1),
            pa.concat_arrays(
                [words.vocabulary, pa.array([b""], words.vocabulary.type)]
            ),
        )
        train_codes = with_eos.codes[np.repeat(is_training, np.diff(with_eos.offsets))]
        counts = np.bincount(train_codes, minlength=len(with_eos.vocabulary))
        encoded_vocab = subwords.spell(words.vocabulary)
        return cls(
            with_eos.codes, with_eos.offsets, with_eos.keys(), counts, *encoded_vocab
        )

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[Self]:
        for batch in batches:
            for row in range(len(batch)):
                yield cls(
                    *(deserialize_array(batch[name][row]) for name in cls._fields)
                )

    def subword_ids(
        self, selection: np.ndarray | slice = _ALL
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat subword ids of the selected texts and the per-text offsets."""
        n_words = np.diff(self.offsets)[selection]
        codes = self.codes.take(concat_ranges(self.offsets[:-1][selection], n_words))
        sizes = self.spelling_sizes.take(codes)
        ids = self.spellings.take(
            concat_ranges(lengths_to_offsets(self.spelling_sizes).take(codes), sizes)
        )
        return ids, lengths_to_offsets(segment_sums(sizes, lengths_to_offsets(n_words)))


@dataclass(frozen=True)
class TokenizedCorpus:
    """A materialized table with one row per bundle: document ids, training flags and ``Tokens``."""

    bundles: DataFrame
    subwords: Subwords


def tokenize(
    docs: DataFrame,
    is_training: Column,
    subwords: Subwords,
    bundle_bytes: int = BUNDLE_BYTES,
) -> TokenizedCorpus:
    """Tokenize the full ``text`` of every row; ``is_training`` marks the training rows.

    Words are split on ASCII whitespace, and A to Z are lowercased. Null is treated as an empty
    text, which produces only the end token.
    """

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bundle_id, rows in split_into_bundles(batches, bundle_bytes):
            texts = Texts.of(rows["text"])
            flags = rows["training"].to_numpy(zero_copy_only=False)
            tokens = Tokens.of(texts, flags, subwords)
            stats = {
                "n_bytes": [len(texts.data)],
                "train_words": [tokens.word_counts.sum()],
            }
            doc_cols = {
                name: pa.ListArray.from_arrays([0, len(rows)], rows[name])
                for name in ("doc_id", "training")
            }
            token_cols = {
                name: serialize_array(array) for name, array in tokens._asdict().items()
            }
            yield pa.record_batch(
                {"bundle": [bundle_id]} | stats | doc_cols | token_cols
            )

    training_flag = F.coalesce(is_training, F.lit(False)).alias("training")
    rows = docs.select(
        F.col("doc_id").cast("long"), training_flag, utf8().alias("text")
    )
    fields = ["bundle long, n_bytes long, train_words long"]
    fields += ["doc_id array<long>, training array<boolean>"]
    fields += [f"{name} binary" for name in Tokens._fields]
    return TokenizedCorpus(
        stored(rows.mapInArrow(tokenize_partition, ", ".join(fields))), subwords
    )

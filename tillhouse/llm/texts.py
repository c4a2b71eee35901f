"""Flat byte arrays for executor-side text processing, word tokenization and text column helpers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import iter_chunks, lengths_to_offsets, concat_ranges

# Word separators: either whitespace only, or every non-alphanumeric ASCII byte.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Bytes of text a task processes at a time. Its working arrays use about 40x as much memory.
BLOCK_BYTES = 4 << 20
_COPY_BYTES = 1 << 17


@dataclass(frozen=True)
class Texts:
    """Byte strings stored as one contiguous buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build from an Arrow string or binary column, treating nulls as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Copy byte ranges of ``data`` into a new instance, with one text per range."""
        offsets = lengths_to_offsets(lengths)
        data = np.empty(offsets[-1], np.uint8)
        for chunk in iter_chunks(offsets, _COPY_BYTES):
            chunk_data = self.data[concat_ranges(starts[chunk], lengths[chunk])]
            data[offsets[chunk.start] : offsets[chunk.stop]] = chunk_data
        return type(self)(data, offsets)

    def blocks(self, max_bytes: int) -> Iterator[Self]:
        """Yield blocks of about ``max_bytes`` in order, without splitting any text."""
        for chunk in iter_chunks(self.offsets, max_bytes):
            offsets = self.offsets[chunk.start : chunk.stop + 1]
            yield type(self)(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_values``."""
        lookup_table = bytes(byte in byte_values for byte in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def fields(self, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Split each text on ``separators``; return the starts and lengths of non-empty tokens."""
        in_token = ~self.among(separators)
        continues_token = np.zeros(len(in_token) + 1, bool)
        continues_token[1:-1] = in_token[1:] & in_token[:-1]
        continues_token[self.offsets] = False
        starts = np.flatnonzero(in_token & ~continues_token[:-1])
        return starts, np.flatnonzero(in_token & ~continues_token[1:]) + 1 - starts


@dataclass(frozen=True)
class Words:
    """Words dictionary-encoded as ``codes`` into a ``vocabulary``, with A to Z lowercased."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: Texts, separators: bytes) -> Self:
        starts, lengths = texts.fields(separators)
        word_bytes = texts.data.tobytes().translate(
            bytes(range(256)).lower(), separators
        )
        words = Texts(np.frombuffer(word_bytes, np.uint8), lengths_to_offsets(lengths))
        encoded = words.to_arrow().dictionary_encode()
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(encoded.indices.to_numpy(), offsets, encoded.dictionary)

    def keys(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, which identifies the word across tasks."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))


def utf8(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def text_key(text: Column | str = "text") -> Column:
    """Return a 128-bit digest of the text for use as a join key, treating null as empty."""
    return F.unhex(F.substring(F.sha2(utf8(text), 256), 1, 32))


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def map_texts(
    text: Column | str,
    func: Callable[[Texts], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of whole texts in an Arrow UDF; it returns one value per text."""

    def map_blocks(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in Texts.of(column).blocks(block_bytes)]
        )

    return F.arrow_udf(map_blocks, result_type)(utf8(text))

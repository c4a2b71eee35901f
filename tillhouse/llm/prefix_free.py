"""Suffix sorting of repetitive text by prefix-free parsing (Boucher, Gagie, Kuhnle et al., 2019).

A short window is a *trigger* if its rolling hash is divisible by a modulus. Text is split into
phrases that span from one trigger through the next, so repeated text produces identical phrases.
Only the dictionary of distinct phrases and the parse (the sequence of phrase ranks) then need to be
sorted.

No phrase suffix longer than the window is a proper prefix of another. Two text suffixes can
therefore be compared by their phrase suffixes, with ties broken by the rest of the parse.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tillhouse.llm.arrays import segment_ids_at, mix_hashes, fast_argsort
from tillhouse.llm.suffix_array import suffix_ranks
from tillhouse.llm.texts import Texts

TRIGGER_BYTES = 4
TRIGGER_MODULUS = 24
_HASH_BASE = 0x100000001B3


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every ``width``-byte window by repeated window doubling."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    hashes, current_width = data.astype(np.uint64), 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-current_width] * np.uint64(
            pow(_HASH_BASE, current_width, 1 << 64)
        )
        doubled += hashes[current_width:]
        hashes, current_width = doubled, 2 * current_width
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE)
            hashes += data[current_width:]
            current_width += 1
    return mix_hashes(hashes)


@dataclass(frozen=True)
class PrefixFreeParse:
    """Texts encoded as a phrase ``dictionary`` and a ``parse`` of indices into it.

    Parse entry ``i`` begins at byte ``starts[i]``. ``offsets`` marks text boundaries in the parse.
    """

    dictionary: Texts
    parse: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: Texts, window: int = TRIGGER_BYTES, modulus: int = TRIGGER_MODULUS
    ) -> Self:
        def get_text_ends(positions: np.ndarray) -> np.ndarray:
            return texts.offsets[segment_ids_at(texts.offsets, positions) + 1]

        hashes = (rolling_hashes(texts.data, window) >> np.uint64(32)).astype(np.uint32)
        triggers = np.flatnonzero(hashes % modulus == 0)
        boundaries = np.zeros(len(texts.data) + 1, bool)
        boundaries[triggers[triggers + window <= get_text_ends(triggers)]] = True
        boundaries[texts.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        starts = boundaries[:-1]
        ends = np.minimum(boundaries[1:] + window, get_text_ends(starts))
        phrases = texts.excerpts(starts, ends - starts).to_arrow().dictionary_encode()
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(
            Texts.of(phrases.dictionary), phrases.indices.to_numpy(), starts, offsets
        )

    def suffix_order(self, positions: np.ndarray) -> np.ndarray:
        """Argsort the suffixes starting at byte ``positions``. Each stops at its text's end."""
        dictionary_ranks = suffix_ranks(self.dictionary.data, self.dictionary.offsets)
        phrase_offsets = self.dictionary.offsets[self.parse]
        parse_ranks = np.append(
            suffix_ranks(dictionary_ranks[phrase_offsets], self.offsets) + 1, 0
        )
        parse_ranks[self.offsets] = 0
        parse_index = segment_ids_at(self.starts, positions)
        ranks = dictionary_ranks[
            phrase_offsets[parse_index] + positions - self.starts[parse_index]
        ]
        return fast_argsort(ranks * len(parse_ranks) + parse_ranks[parse_index + 1])

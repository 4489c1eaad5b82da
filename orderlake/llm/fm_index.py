"""A word-level FM-index over one shard of documents (based on Ferragina and Manzini, 2000).

Every operation is vectorized, so all phrases are searched, and all their occurrences located,
as a single batch.
"""

from __future__ import annotations

import numpy as np

from orderlake.llm.words import Words

# Suffix array sampling interval, in words per text. Other positions are recovered by LF-mapping.
SAMPLE_INTERVAL = 16

# Sentinel ids in a phrase: a word missing from the shard, and left padding for short phrases.
ABSENT, PADDING = -1, -2


class BitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._blocks = np.packbits(padded, bitorder="little").view("<u8")
        self._before = np.append(
            0, np.cumsum(np.bitwise_count(self._blocks), dtype=np.int64)
        )
        self.n_zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[block] + np.bitwise_count(self._blocks[block] & mask)


class WaveletTree:
    """A pointerless wavelet tree (wavelet matrix): one bit vector per level, zero branches first.

    Levels run from the least to the most significant bit, which leaves the symbols sorted. Each
    position therefore maps to the number of smaller symbols plus the rank of its own symbol.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF-mapping: the count of smaller symbols plus the symbol's rank at a position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, vector in enumerate(self._levels):
            bits = vector.at(positions) if symbols is None else symbols >> level & 1
            ones = vector.rank(positions)
            positions = np.where(bits, vector.n_zeros + ones, positions - ones)
        return positions


class FmIndex:
    """A phrase search index over ``words``. Matches never cross text boundaries."""

    def __init__(self, words: Words) -> None:
        n_texts = len(words.counts)
        ends = words.offsets[1:]
        # Each text gets a unique terminator that sorts before all words, so comparisons stop there.
        suffix_array = build_suffix_array(
            np.insert(words.ids + np.int64(n_texts), ends, np.arange(n_texts))
        )
        bwt = np.insert(words.ids + 1, ends, 0)[suffix_array - 1]
        self._size = len(suffix_array)
        self._tree = WaveletTree(bwt)

        positions = np.arange(len(words.ids))
        is_sampled = (positions - words.offsets[words.text_of]) % SAMPLE_INTERVAL == 0
        samples = np.insert(np.where(is_sampled, positions, -1), ends, -1)[suffix_array]
        self._sampled = BitVector(samples >= 0)
        self._samples = samples[samples >= 0]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array index and the match count per row of word ids."""
        start = np.zeros(len(phrases), np.int64)
        end = np.where((phrases == ABSENT).any(axis=1), 0, self._size)
        for column in phrases.T[::-1]:
            active = np.flatnonzero((start < end) & (column != PADDING))
            for bound in (start, end):
                bound[active] = self._tree.sorted_place(
                    bound[active], column[active] + 1
                )
        return start, end - start

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Convert the suffix array indices in ``suffixes`` to word offsets."""
        positions = np.empty(len(suffixes), np.int64)
        pending = np.arange(len(suffixes))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(suffixes)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(suffixes[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            suffixes = self._tree.sorted_place(suffixes[~is_sampled])
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be unique.

    Suffixes are first sorted by the longest prefix that fits in an integer. Ties are then broken by
    repeatedly doubling the prefix length, using the ranks from the previous iteration.
    """
    size = len(symbols)
    bit_width = max(int(symbols.max()).bit_length(), 1)
    prefix_len = 63 // bit_width
    keys = np.zeros(size, np.int64)
    padded = np.append(symbols, np.zeros(prefix_len, np.int64))
    for offset in range(prefix_len):
        keys = keys << bit_width | padded[offset : offset + size]

    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    slots = tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        keys, tied = keys[order], tied[order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        suffix_array[slots], rank[tied] = tied, np.maximum.accumulate(
            slots * is_group_start
        )
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots, tied = slots[still_tied], tied[still_tied]
        keys = rank[tied] * size + rank[tied + prefix_len]
        prefix_len *= 2
    return suffix_array

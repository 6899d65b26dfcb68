"""An FM-index over one shard's integer sequence, with batched phrase search.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications" (FOCS 2000).
"""

import numpy as np

from statustide.llm.texts import lengths_to_offsets

SAMPLE_STEP = 16
_ONE = np.uint64(1)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling on tied suffixes. The sequence must end with a unique 0 sentinel."""
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank, prefix_length = symbols.astype(np.int64), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied.compress(~(is_group_start[:-1] & is_group_start[1:]))
        prefix_length = 2 * prefix_length
    return order


class _RankedBits:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & _ONE
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (_ONE << (positions & 63).astype(np.uint64)) - _ONE
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """Rank and access queries over an integer sequence, using one bit vector per tree level.

    Each level stores all left children before all right ones, so it needs no pointers (Claude and Navarro,
    "The Wavelet Matrix", SPIRE 2012). Splitting on the least significant bit first puts the leaves in symbol order.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.smaller = lengths_to_offsets(np.bincount(symbols))
        self._levels: list[tuple[_RankedBits, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            is_right = symbols & (1 << level) != 0
            left_children = symbols.compress(~is_right)
            self._levels.append((_RankedBits(is_right), len(left_children)))
            symbols = np.concatenate([left_children, symbols.compress(is_right)])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for level, (bits, left_size) in enumerate(self._levels):
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols >> level & 1, left_size + n_ones, positions - n_ones
            )
        return positions - self.smaller[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level, (bits, left_size) in enumerate(self._levels):
            is_right = bits.get(positions)
            n_ones = bits.rank(positions)
            symbols |= is_right.astype(np.int64) << level
            positions = np.where(is_right, left_size + n_ones, positions - n_ones)
        return symbols, positions - self.smaller[symbols]


class FMIndex:
    """The Burrows-Wheeler transform of positive integers, stored in a wavelet tree with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SAMPLE_STEP == 0
        self._size = len(symbols)
        self._tree = WaveletTree(symbols[suffixes - 1])
        self._sampled = _RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open suffix array interval matching each phrase ``symbols[start : start + length]``.

        Negative values denote symbols absent from the sequence. A phrase with no occurrences gets an empty interval.
        """
        intervals = np.tile([[0], [self._size]], len(starts))
        active, n_matched = np.flatnonzero(lengths > 0), 0
        while len(active):
            n_matched += 1
            next_symbols = symbols[starts[active] + lengths[active] - n_matched]
            intervals[:, active[next_symbols < 0]] = 0
            active = active[next_symbols >= 0]
            next_symbols = next_symbols[next_symbols >= 0]
            intervals[:, active] = self._tree.smaller[next_symbols] + self._tree.rank(
                next_symbols, intervals[:, active]
            )
            active = active[
                (intervals[0, active] < intervals[1, active])
                & (lengths[active] > n_matched)
            ]
        return intervals

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._tree.access(rows[~is_sampled])
            rows = self._tree.smaller[symbols] + ranks
            pending = pending[~is_sampled]
        return positions

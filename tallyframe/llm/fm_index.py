"""FM-index over a shard's word ids (Ferragina and Manzini, 2000), with batched queries."""

import numpy as np

from tallyframe.llm.arrays import lengths_to_offsets
from tallyframe.llm.suffix_array import suffix_array

LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.bytes = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8))
        self.words = self.bytes.view("<u8")
        self.earlier = lengths_to_offsets(np.bitwise_count(self.words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self.bytes[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        return self.earlier[word_idx] + np.bitwise_count(
            self.words[word_idx] & LOW_BIT_MASKS[positions & 63]
        )


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, with all left children first."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            bits = (symbols & (1 << shift)) != 0
            zero_positions = np.flatnonzero(~bits)
            self.levels.append((shift, BitVector(bits), len(zero_positions)))
            symbols = symbols[np.concatenate([zero_positions, np.flatnonzero(bits)])]
        alphabet = np.arange(int(symbols.max()) + 1)
        self.leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self.leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros_like(positions)
        for shift, bit_vector, n_zeros in self.levels:
            bits = bit_vector.at(positions)
            ranks = bit_vector.rank(positions)
            symbols |= bits << shift
            positions = np.where(bits, n_zeros + ranks, positions - ranks)
        return symbols, positions - self.leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, bit_vector, n_zeros in self.levels:
            ranks = bit_vector.rank(positions)
            positions = np.where(
                (symbols >> shift) & 1, n_zeros + ranks, positions - ranks
            )
        return positions


class FmIndex:
    """A phrase index over positive integers, sampling suffixes every `sample_rate` positions."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8) -> None:
        suffixes = np.append(len(symbols), suffix_array(symbols))
        bwt = np.append(symbols, 0).astype(np.int32)[suffixes - 1]
        self.size = len(suffixes)
        self.smaller = lengths_to_offsets(np.bincount(bwt))
        self.tree = WaveletTree(bwt)
        is_sampled = suffixes % sample_rate == 0
        self.sampled = BitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        Phrases are ranges of `symbols`, in which 0 represents an out-of-vocabulary symbol.
        """
        cumulative_oov = lengths_to_offsets(symbols == 0)
        low = np.zeros(len(starts), np.int64)
        high = np.where(
            cumulative_oov[starts + lengths] == cumulative_oov[starts], self.size, 0
        )
        active = np.arange(len(starts))
        for step in range(int(lengths.max(initial=0))):
            active = active[(low[active] < high[active]) & (lengths[active] > step)]
            symbol = symbols[starts[active] + lengths[active] - 1 - step]
            for bound in (low, high):
                bound[active] = self.smaller[symbol] + self.tree.rank(
                    symbol, bound[active]
                )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled.at(rows) == 1
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self.tree.symbol_and_rank(rows[~is_sampled])
            rows = self.smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions

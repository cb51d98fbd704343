"""An FM-index (compressed full-text index) with search vectorized over a batch of queries.

Backward search follows Ferragina and Manzini (2000), matching statistics follow Ohlebusch, Gog and
Kügel (2010), and wavelet trees use the level-wise layout of Claude and Navarro (2012).
"""

import numpy as np

from fareword.llm.kernels.ragged import Ragged, lengths_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class _BitVector:
    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self.zeros = len(bits) - int(self._ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        masked_words = self._words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        return self._ones_before.take(word_idx) + np.bitwise_count(masked_words)


class WaveletTree:
    """A sequence of small integers, stored as one bit vector per bit position."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit_pos in reversed(range(int(values.max(initial=0)).bit_length())):
            bits = values & 1 << bit_pos != 0
            self._levels.append((bit_pos, _BitVector(bits)))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def leaf_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's rank (occurrences before its position) plus its leaf offset."""
        for bit_pos, bits in self._levels:
            ones = bits.rank(positions)
            positions = np.where(
                symbols & 1 << bit_pos, bits.zeros + ones, positions - ones
            )
        return positions

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum value in each range ``[bounds[0], bounds[1])``."""
        min_values = np.zeros(bounds.shape[1], np.int64)
        for bit_pos, bits in self._levels:
            ones = bits.rank(bounds)
            zeros = bounds - ones
            all_ones = zeros[0] == zeros[1]
            min_values += all_ones * (1 << bit_pos)
            bounds = np.where(all_ones, bits.zeros + ones, zeros)
        return min_values


class FMIndex:
    """An index over the rows of ``texts`` for finding substrings of up to ``max_depth`` symbols.

    Symbols are non-negative integers. The texts and their suffix array are not retained. The index
    stores only the longest common prefix (LCP) array and wavelet trees of the Burrows-Wheeler
    transform and of each suffix's owner ID.
    """

    def __init__(self, texts: Ragged, owner_ids: np.ndarray, max_depth: int):
        terminated = Ragged(texts.values.astype(np.int32) + 1, texts.offsets).ending_in(
            0
        )
        suffix_array, self._common = _sort_suffixes(terminated.values, max_depth)
        self._depth = max_depth
        self._transform = WaveletTree(terminated.values[suffix_array - 1])

        symbol_offsets = lengths_to_offsets(np.bincount(terminated.values))[:-1]
        leaf_offsets = self._transform.leaf_places(
            np.arange(len(symbol_offsets)), np.zeros_like(symbol_offsets)
        )
        self._leaf_to_suffix = symbol_offsets - leaf_offsets

        self._owners, ranks = np.unique(owner_ids, return_inverse=True)
        self._suffix_owners = WaveletTree(
            np.repeat(ranks.astype(np.int32), terminated.lengths)[suffix_array]
        )

    def matching_statistics(self, queries: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest indexed substring starting at each position of each query.

        Returns the match lengths, capped at ``max_depth``, and their suffix array intervals.
        """
        match_lengths = np.zeros(len(queries.values), np.int32)
        match_bounds = np.zeros((2, len(queries.values)), np.int64)
        current_lengths = np.zeros(len(queries), np.int32)
        bounds = np.tile([[0], [len(self._common) - 1]], len(queries))

        def truncate_matches(query_idx: np.ndarray, length: np.ndarray | int) -> None:
            current_lengths[query_idx] = length
            bounds[:, query_idx] = self._widen(
                bounds[:, query_idx], current_lengths[query_idx]
            )

        for step in range(queries.lengths.max(initial=0)):
            active = np.flatnonzero(queries.lengths > step)
            positions = queries.offsets[active + 1] - 1 - step
            truncate_matches(
                active[current_lengths[active] == self._depth], self._depth - 1
            )
            pending = active
            symbols = queries.values[positions] + 1
            while len(pending):
                extended = self._prepend(symbols, bounds[:, pending])
                has_match = extended[0] < extended[1]
                bounds[:, pending[has_match]] = extended[:, has_match]
                current_lengths[pending[has_match]] += 1
                should_retry = ~has_match & (current_lengths[pending] > 0)
                pending = pending[should_retry]
                symbols = symbols[should_retry]
                truncate_matches(pending, self._common[bounds[:, pending]].max(axis=0))
            match_lengths[positions], match_bounds[:, positions] = (
                current_lengths[active],
                bounds[:, active],
            )
        return match_lengths, match_bounds

    def first_owner(self, bounds: np.ndarray) -> np.ndarray:
        """Return the smallest owner ID in each suffix array interval."""
        return self._owners[self._suffix_owners.minimum(bounds)]

    def _prepend(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Run one backward search step. An unknown symbol yields an empty interval."""
        in_alphabet = symbols < len(self._leaf_to_suffix)
        shift = self._leaf_to_suffix.take(symbols, mode="clip")
        return (self._transform.leaf_places(symbols, bounds) + shift) * in_alphabet

    def _widen(self, bounds: np.ndarray, prefix_lengths: np.ndarray) -> np.ndarray:
        """Expand each interval to all suffixes that share its prefix of the given length."""
        for length in np.unique(prefix_lengths):
            mask = prefix_lengths == length
            full_range = np.array([0, len(self._common) - 1])
            boundaries = (
                np.flatnonzero(self._common < int(length)) if length else full_range
            )
            bounds[0, mask] = boundaries[
                np.searchsorted(boundaries, bounds[0, mask], "right") - 1
            ]
            bounds[1, mask] = boundaries[np.searchsorted(boundaries, bounds[1, mask])]
        return bounds


def _sort_suffixes(text: np.ndarray, max_depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays, doubling the prefix length until it exceeds ``max_depth``.

    Each 0 is a unique terminator: it compares unequal to all other symbols, including other 0s.
    """
    terminator_counts = np.cumsum(text == 0)
    rank = np.where(text == 0, terminator_counts, text + terminator_counts[-1]).astype(
        np.int32
    )
    ranks_by_length = {}
    for level in range(max_depth.bit_length()):
        ranks_by_length[1 << level] = rank
        rank_pairs = rank.astype(np.int64) << 32 | np.roll(rank, -(1 << level))
        suffix_array = np.argsort(rank_pairs)
        rank = np.empty_like(rank)
        rank[suffix_array] = np.cumsum(
            np.diff(rank_pairs[suffix_array], prepend=-1) != 0, dtype=np.int32
        )

    lcp = np.zeros(len(text) - 1, np.int64)
    for length, rank in reversed(ranks_by_length.items()):
        lcp += length * (
            rank.take(suffix_array[:-1] + lcp) == rank.take(suffix_array[1:] + lcp)
        )
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(2 * max_depth))

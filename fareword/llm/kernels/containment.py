"""Size-partitioned MinHash index for finding small sets contained in long sequences."""

from itertools import pairwise

import numpy as np

from fareword.llm.kernels.ragged import Ragged, concat_ranges, run_offsets
from fareword.llm.kernels.words import minhash_factors, minhash_keys

# Partition ``p`` holds sets with size in ``[2 ** p, 2 ** (p + 1))``; the last has no upper bound.
_LAST_PARTITION = 6
_MAX_SEGMENT_LENGTH = 1 << _LAST_PARTITION


class ContainmentIndex:
    """Inverted index from (hash function, partition, MinHash value) to the matching sets."""

    def __init__(self, sets: Ragged, n_hashes: int):
        self._sets = sets
        self._factors = minhash_factors(n_hashes)
        set_ids = np.flatnonzero(sets.lengths)
        partitions = np.minimum(
            np.log2(sets.lengths[set_ids]).astype(np.int64), _LAST_PARTITION
        )
        self._partitions = set(partitions.tolist())

        keys = minhash_keys(sets.values)
        starts = sets.offsets[set_ids]
        entries = np.concatenate(
            [
                _pack_index_key(
                    hash_id, partitions, np.minimum.reduceat(keys * factor, starts)
                )
                for hash_id, factor in enumerate(self._factors)
            ]
        )
        order = np.argsort(entries)
        self._entries = entries[order]
        self._members = np.tile(set_ids, n_hashes)[order]

        # Most lookups miss the index, so reject them early with a single-hash Bloom filter.
        self._mask = (1 << max(len(entries).bit_length() + 4, 18)) - 1
        self._maybe = np.zeros(self._mask + 1, bool)
        self._maybe[entries.astype(np.uint32) >> 1 & self._mask] = True

    def search(self, sequences: Ragged, threshold: float) -> list[np.ndarray]:
        """Return sequence indices, set indices and exact containment for pairs meeting ``threshold``."""
        rows, entries = self._sketch(sequences)
        matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for start, stop in pairwise(run_offsets(rows)):
            query_keys = np.unique(entries[start:stop])
            lower, upper = (
                np.searchsorted(self._entries, query_keys, side)
                for side in ("left", "right")
            )
            set_ids = np.unique(self._members[concat_ranges(lower, upper - lower)])
            candidates = self._sets.take(set_ids)
            sorted_seq = np.sort(sequences[rows[start]])
            present = (
                sorted_seq.take(
                    np.searchsorted(sorted_seq, candidates.values), mode="clip"
                )
                == candidates.values
            )
            containment = candidates.where(present).lengths / candidates.lengths
            is_match = containment >= threshold
            matches.append(
                (
                    np.full(is_match.sum(), rows[start]),
                    set_ids[is_match],
                    containment[is_match],
                )
            )
        return [np.concatenate(column) for column in zip(*matches)]

    def _sketch(self, sequences: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and index key of each segment MinHash found in the index, sorted by row."""
        # Each grid column is a maximum-length segment; a sequence is padded by repeating its last key.
        n_segments = -(-sequences.lengths // _MAX_SEGMENT_LENGTH)
        segment_rows = np.repeat(np.arange(len(sequences)), n_segments)
        positions = concat_ranges(
            sequences.offsets[:-1], n_segments * _MAX_SEGMENT_LENGTH
        )
        last_positions = sequences.offsets[segment_rows + 1] - 1
        positions = np.minimum(
            positions.reshape(-1, _MAX_SEGMENT_LENGTH).T, last_positions
        )
        grid = np.ascontiguousarray(minhash_keys(sequences.values)[positions])

        rows = [np.zeros(0, np.int64)]
        entries = [np.zeros(0, np.int64)]
        for hash_id, factor in enumerate(self._factors):
            minima = grid * factor
            for partition in range(max(self._partitions, default=-1) + 1):
                if partition:
                    minima = np.minimum(minima[0::2], minima[1::2])
                if partition in self._partitions:
                    hits = np.flatnonzero(self._maybe.take(minima >> 1 & self._mask))
                    rows.append(segment_rows[hits % len(segment_rows)])
                    entries.append(
                        _pack_index_key(hash_id, partition, minima.take(hits))
                    )

        rows = np.concatenate(rows)
        entries = np.concatenate(entries)
        nearest = self._entries.take(
            np.searchsorted(self._entries, entries), mode="clip"
        )
        match_indices = np.flatnonzero(nearest == entries)
        match_indices = match_indices[np.argsort(rows[match_indices])]
        return rows[match_indices], entries[match_indices]


def _pack_index_key(
    hash_id: int, partition: np.ndarray | int, minhashes: np.ndarray
) -> np.ndarray:
    return (hash_id * (_LAST_PARTITION + 1) + partition) << 32 | minhashes.astype(
        np.int64
    )

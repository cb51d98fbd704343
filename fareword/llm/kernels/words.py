"""Vectorized word tokenization and 64-bit n-gram hashing for batches of text."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareword.llm.kernels.ragged import Ragged, lengths_to_offsets, concat_ranges

WHITESPACE = b"\t\n\v\f\r "

# SplitMix64 constants.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = values + _GOLDEN
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


class Words:
    """A batch of texts tokenized on ASCII ``separators``, with words indexed across the batch.

    Word ``i`` is ``data.values[starts[i]:ends[i]]``, and text ``t`` contains the words in
    ``[offsets[t], offsets[t + 1])``. Each text in ``data`` has a trailing space appended.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        self.data = Ragged.of_bytes(
            pc.binary_join_element_wise(texts.cast("binary"), b"", b" ")
        )
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(
            self.data.values.tobytes().translate(word_byte_table), bool
        )
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.data.offsets)

    def strings(self, indices: np.ndarray | None = None) -> pa.StringArray:
        """Return the words at ``indices``, or all words by default."""
        words_and_gaps = Ragged(
            self.data.values, np.append(self._edges, len(self.data.values))
        )
        indices = np.arange(len(self.starts)) if indices is None else indices
        return words_and_gaps.to_strings().take(2 * indices)

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """Join each span of words into a space-separated string."""
        offsets = lengths_to_offsets(lengths).astype(np.int32)
        spans = pa.ListArray.from_arrays(
            offsets, self.strings(concat_ranges(starts, lengths))
        )
        return pc.binary_join(spans, " ")

    def hashes(self) -> Ragged:
        """Hash every word in full, returning one row of hashes per text."""
        padded = np.pad(self.data.values, (0, 8))
        uint64_windows = np.ndarray(len(self.data.values), "<u8", padded, strides=1)

        def hash_lanes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            excess_bytes = np.maximum(starts + 8 - ends, 0).view(np.uint64)
            return mix64(uint64_windows[starts] << 8 * excess_bytes | excess_bytes)

        hashes = hash_lanes(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        n_extra_lanes = (self.ends[long_words] - self.starts[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, n_extra_lanes)
        lane_idx = concat_ranges(1, n_extra_lanes)
        extra_hashes = hash_lanes(
            self.starts[word_idx] + 8 * lane_idx, self.ends[word_idx]
        )
        np.add.at(hashes, word_idx, mix64(extra_hashes + lane_idx.view(np.uint64)))
        return Ragged(hashes, self.offsets)


def hash_ngrams(word_hashes: Ragged, size: int) -> Ragged:
    """Hash every n-gram of ``size`` words in each row, in text order."""
    n_windows = max(len(word_hashes.values) - size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(size):
        hashes *= _GOLDEN
        hashes += word_hashes.values[offset : offset + n_windows]
    lengths = np.maximum(word_hashes.lengths - size + 1, 0)
    return Ragged(
        mix64(hashes[concat_ranges(word_hashes.offsets[:-1], lengths)]),
        lengths_to_offsets(lengths),
    )


def shingle_sets(word_hashes: Ragged, size: int) -> Ragged:
    """Return the distinct shingle hashes of each row.

    Rows shorter than ``size``, including empty rows, are zero-padded to form a single shingle.
    """
    pad_lengths = np.maximum(size - word_hashes.lengths, 0)
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], pad_lengths), 0
    )
    return distinct(
        hash_ngrams(
            Ragged(padded, lengths_to_offsets(word_hashes.lengths + pad_lengths)), size
        )
    )


def distinct(rows: Ragged) -> Ragged:
    """Sort and deduplicate the values within each row."""
    values = rows.values.copy()
    for start, stop in pairwise(rows.offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[rows.offsets] = True
    return Ragged(values, rows.offsets).where(is_first[:-1])


def minhash_keys(hashes: np.ndarray) -> np.ndarray:
    """Convert hashes to odd 32-bit keys, to be permuted by ``minhash_factors``."""
    return (hashes >> 32).astype(np.uint32) | 1


def minhash_factors(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each defining a pseudorandom permutation of keys."""
    return minhash_keys(mix64(np.arange(count, dtype=np.uint64)))

"""Cached chunk-level tokenization for byte-level BPE with the standard pre-tokenizer pattern.

That pattern never merges the last whitespace before a non-whitespace character with anything to its
left, or punctuation with the preceding letter. A text can therefore be split at those positions and
its chunks tokenized independently. Most chunks are single words, so the cache hit rate is high.
"""

import string
from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareword.llm.kernels.ragged import Ragged, lengths_to_offsets, concat_ranges
from fareword.llm.kernels.words import WHITESPACE

TOKEN_LIST_TYPE = pa.list_(pa.int32())

EncodeFn = Callable[[pa.StringArray], pa.ListArray]

# Lead bytes of UTF-8 sequences that may encode whitespace.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"

_PUNCTUATION = b".,;:!?"

# Byte class flags. A split requires the next byte's flag to be two bits above the current byte's.
_BLANK, _LETTER, _VISIBLE, _MARK = 1, 2, 4, 8

_PIECE_BYTES = 32


class TokenCache:
    """Cache of tokens by string, limited to roughly ``capacity`` bytes."""

    def __init__(self, capacity: int = 24 << 20):
        self._capacity = capacity
        self._strings = pa.array([], pa.string())
        self._tokens = pa.array([], TOKEN_LIST_TYPE)

    def tokens(self, strings: pa.StringArray, encode: EncodeFn) -> pa.ListArray:
        """Return the tokens of ``strings``, calling ``encode`` only on distinct cache misses."""
        dict_array = strings.dictionary_encode()
        dict_indices = (
            pc.index_in(self._strings, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        if len(misses := dict_array.dictionary.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._strings) + np.arange(
                len(misses)
            )
            self._tokens = pa.concat_arrays([self._tokens, encode(misses)])
            self._strings = pa.concat_arrays([self._strings, misses])
        tokens = self._tokens.take(cache_indices).take(dict_array.indices)

        # Frequent strings tend to be cached early, so evict the newer half.
        while self._strings.nbytes + self._tokens.nbytes > self._capacity:
            half = len(self._strings) // 2
            self._strings, self._tokens = self._strings[:half], self._tokens[:half]
        return tokens


def encode_by_chunks(
    texts: pa.Array,
    cache: TokenCache,
    encode: EncodeFn,
    special_tokens: Sequence[bytes] = (),
) -> Ragged:
    """Tokenize each text in chunks, never splitting a special token or the whitespace before it."""
    bytes_by_flag = {
        _BLANK: set(WHITESPACE),
        _LETTER: set(string.ascii_letters.encode()),
        _VISIBLE: set(range(256)).difference(
            _WHITESPACE_LEAD_BYTES, (token[0] for token in special_tokens)
        ),
        _MARK: set(_PUNCTUATION).difference(*special_tokens),
    }
    flag_table = bytes(
        sum(flag for flag in bytes_by_flag if byte in bytes_by_flag[flag])
        for byte in range(256)
    )
    data = Ragged.of_bytes(texts)
    flags = np.frombuffer(data.values.tobytes().translate(flag_table), np.uint8)
    is_boundary = np.zeros(len(flags) + 1, bool)
    # The lookahead from a text's last byte must not see the first byte of the next text.
    lookahead = np.append(flags >> 2, np.uint8(0))
    lookahead[data.offsets] = 0
    transitions = flags & lookahead[1:]
    is_boundary[:-1] = transitions == _BLANK
    is_boundary[1:] |= transitions == _LETTER
    is_boundary[data.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    tokens = Ragged.of_lists(
        cache.tokens(Ragged(data.values, boundaries).to_strings(), encode)
    )
    return Ragged(
        tokens.values, tokens.offsets[np.searchsorted(boundaries, data.offsets)]
    )


def encode_by_pieces(
    words: pa.Array, merge: EncodeFn, token_lengths: np.ndarray
) -> Ragged:
    """Compute ``merge(words)`` for very long words by encoding short pieces independently.

    BPE merges across a split point only if it also does so when given just the two adjacent
    tokens. Such invalid split points are removed iteratively until none remain. ``token_lengths``
    holds the byte length of each token.
    """
    data, cache = Ragged.of_bytes(words), TokenCache()
    n_splits = np.maximum(data.lengths - 1, 0) // _PIECE_BYTES
    splits = np.repeat(data.offsets[:-1], n_splits) + _PIECE_BYTES * concat_ranges(
        1, n_splits
    )
    for attempt in count():
        boundaries = np.union1d(data.offsets, splits)
        tokens = Ragged.of_lists(
            cache.tokens(Ragged(data.values, boundaries).to_strings(), merge)
        )
        right_indices = tokens.offsets[np.searchsorted(boundaries, splits)]
        left = tokens.values[right_indices - 1]
        right = tokens.values[right_indices]

        lengths = token_lengths[left] + token_lengths[right]
        pairs = Ragged(
            data.values[concat_ranges(splits - token_lengths[left], lengths)],
            lengths_to_offsets(lengths),
        )
        pair_tokens = Ragged.of_lists(cache.tokens(pairs.to_strings(), merge))
        is_invalid = pair_tokens.values[pair_tokens.offsets[:-1]] != left
        if not is_invalid.any():
            return Ragged(
                tokens.values, tokens.offsets[np.searchsorted(boundaries, data.offsets)]
            )

        # In a periodic word, removing one split invalidates the next, so remove twice as many each time.
        split_indices = np.arange(len(splits))
        last_invalid = np.maximum.accumulate(
            np.where(is_invalid, split_indices, -np.inf)
        )
        splits = splits[split_indices - last_invalid >= 2**attempt]

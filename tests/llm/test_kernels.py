"""Tests for the array kernels against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareword.llm.common.tasks import slice_batches, align_batches_by_key
from fareword.llm.kernels import dac
from fareword.llm.kernels.chunks import TOKEN_LIST_TYPE, TokenCache
from fareword.llm.kernels.fm_index import FMIndex
from fareword.llm.kernels.overlap import jaccard_matrix
from fareword.llm.kernels.ragged import Ragged, lengths_to_offsets
from fareword.llm.kernels.words import Words, shingle_sets
from tests.llm.corpus import words_of

property_test_settings = settings(max_examples=150, deadline=None, derandomize=True)


def make_ragged(rows) -> Ragged:
    values = np.array([value for row in rows for value in row], np.int64)
    return Ragged(values, lengths_to_offsets([len(row) for row in rows]))


def sequences(alphabet_size: int):
    return st.lists(
        st.lists(st.integers(0, alphabet_size - 1), max_size=25), min_size=1, max_size=6
    )


@property_test_settings
@given(st.lists(st.text("aaab\x00é \n\x1c", max_size=60), min_size=1, max_size=6))
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = list(map(words_of, texts))
    flat_words = [word for text in expected for word in text]
    assert words.strings().to_pylist() == flat_words
    hashes = words.hashes().values.tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))
    shingle_counts = [
        max(len(set(zip(text, text[1:], text[2:]))), 1) for text in expected
    ]
    assert shingle_sets(words.hashes(), 3).lengths.tolist() == shingle_counts


@property_test_settings
@given(sequences(3), sequences(5), st.integers(1, 9))
def test_matching_statistics_return_longest_match_and_first_owner(
    texts, queries, depth
):
    owners = 100 - 7 * np.arange(len(texts))
    first_owners = {}
    for owner, text in zip(owners, texts):
        for start in range(len(text)):
            first_owners |= {
                tuple(text[start : start + n]): owner for n in range(1, depth + 1)
            }

    index = FMIndex(make_ragged(texts), owners, depth)
    lengths, bounds = index.matching_statistics(make_ragged(queries))
    suffixes = (query[start:] for query in queries for start in range(len(query)))
    for suffix, length, owner in zip(
        suffixes, lengths, index.first_owner(bounds), strict=True
    ):
        assert length == sum(
            tuple(suffix[: n + 1]) in first_owners for n in range(len(suffix))
        )
        assert length == 0 or owner == first_owners[tuple(suffix[:length])]


@property_test_settings
@given(st.integers(0, 3000), st.integers(0, 32), st.integers(0, 99))
def test_dac_round_trips_any_range(size, bits, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 1 << bits, size) >> rng.integers(0, bits + 1, size)
    encoded = b"junk" + dac.encode(values)
    reader = dac.Reader(lambda length, offset: encoded[offset : offset + length], 4)
    assert reader.read(0, size).tolist() == values.tolist()
    for start, stop in np.sort(rng.integers(0, size + 1, (10, 2))).tolist():
        assert reader.read(start, stop).tolist() == values[start:stop].tolist()


def test_dac_is_compact_and_point_lookup_reads_few_bytes():
    values = np.minimum(np.random.default_rng(0).zipf(1.2, 200_000), 50_000)
    encoded, read_sizes = dac.encode(values), []
    assert len(encoded) < 1.3 * len(values)

    def read_at(size, offset):
        read_sizes.append(size)
        return encoded[offset : offset + size]

    index = int(np.flatnonzero(values == 50_000)[-1])
    assert dac.Reader(read_at).read(index, index + 1).tolist() == [50_000]
    assert sum(read_sizes) < 500


def test_dac_rejects_invalid_header_truncated_data_and_out_of_range_reads():
    encoded = dac.encode(np.arange(1000))
    with pytest.raises(ValueError):
        dac.Reader(lambda size, offset: encoded[offset : offset + size], 1)
    with pytest.raises(EOFError):
        dac.Reader(lambda size, offset: encoded[:-9][offset : offset + size]).read(
            0, 1000
        )
    with pytest.raises(IndexError):
        dac.Reader(lambda size, offset: encoded[offset : offset + size]).read(999, 1001)


@property_test_settings
@given(st.lists(st.sets(st.integers(-9, 9), min_size=1), min_size=2, max_size=7))
def test_jaccard_matrix_is_exact(sets):
    expected = [[len(a & b) / len(a | b) for b in sets[1:]] for a in sets[:2]]
    assert jaccard_matrix(make_ragged(sets), 2, 1).tolist() == expected


def test_token_cache_returns_correct_tokens_when_full():
    cache, cache_misses = TokenCache(capacity=300), []

    def encode(strings):
        cache_misses.extend(strings.to_pylist())
        return pa.array(
            [[int(text)] * 2 for text in strings.to_pylist()], TOKEN_LIST_TYPE
        )

    for numbers in ([0, 1, 1, 0], range(100), range(100)):
        tokens = cache.tokens(pa.array(map(str, numbers)), encode)
        assert tokens.to_pylist() == [[number] * 2 for number in numbers]
    assert (cache_misses.count("0"), cache_misses.count("99")) == (1, 2)


def test_aligned_batches_do_not_split_key_groups():
    batch = pa.record_batch({"key": [1, 1, 1, 2, 3, 3], "text": ["abcd"] * 6})
    groups = align_batches_by_key(slice_batches([batch], 4), "key")
    assert [group["key"].to_pylist() for group in groups] == [[1, 1, 1], [2], [3, 3]]

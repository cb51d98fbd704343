"""Test the SQL implementation of BPE against tiktoken."""

import random

import pytest
import tiktoken

from fareword.llm import bpe
from fareword.llm.queries import MULTILINGUAL_RANKS_FILE, tokenizer_path
from fareword.sources.files import from_rows
from tests.llm.corpus import edge_case_rows, make_documents_df
from tests.support import assert_same_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.mark.parametrize(
    "vocabulary", [MULTILINGUAL_RANKS_FILE, "byte_bpe_50k.tiktoken"]
)
def test_round_trips_edge_cases_multilingual_text_and_long_words(spark, vocabulary):
    rng = random.Random(0)
    alphabets = ["ab", "aaaab", "etaoin", "=-", "01", "你好ですか한글"]
    alphabets += [" \n\xa0 \x85\x1c's.aé1"]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (*range(1, 40), 127, 129, 700)
    ]
    rows = edge_case_rows() + list(enumerate(texts, 100))
    ranks = bpe.read_ranks(tokenizer_path(vocabulary))
    encoder = tiktoken.Encoding(
        "test",
        pat_str=bpe.PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    expected = [
        (n, encoder.encode_ordinary(text or ""), (text or "").encode())
        for n, text in rows
    ]
    assert_same_rows(
        bpe.encode(make_documents_df(spark, rows), ranks, decoded=True), expected
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    ranks = BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    docs_df = make_documents_df(
        spark, [(0, "abc"), (1, "aaa"), (2, "xyz"), (3, "a" * 201)]
    )
    expected = [(0, [97, 256]), (1, [258, 97]), (2, [259]), (3, [258] * 100 + [97])]
    assert_same_rows(bpe.encode(docs_df, ranks), expected)


@pytest.mark.parametrize("seed", range(3))
def test_long_words_merge_across_segment_boundaries(spark, seed):
    # Synthetic two-letter vocabulary with tokens longer than the segments a word is split into.
    rng, tokens = random.Random(seed), [b"a", b"b"]
    while len(tokens) < 80:
        token = rng.choice(tokens) + rng.choice(tokens)
        tokens += [token] if token not in tokens and len(token) < 200 else []
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens[2:], 256)}
    words = [
        b"".join(rng.choices(tokens[:vocab_size], k=300))
        for vocab_size in (2, 5, 20, 80)
    ]
    words += [b"b" + b"a" * 5000, b"ab" * 999, b"aab" * 999, *tokens[-20:]]
    encoder = tiktoken.Encoding(
        "test",
        pat_str=bpe.PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    rows = [(n, f"{word.decode()} ab") for n, word in enumerate(words)]
    expected = [(n, encoder.encode_ordinary(text)) for n, text in rows]
    assert_same_rows(bpe.encode(make_documents_df(spark, rows), ranks), expected)


def test_tokens_unreachable_by_merges_match_only_whole_words(spark):
    ranks = BYTE_RANKS | {b"x" * 32: 256, b"x" * 200: 257}
    docs_df = make_documents_df(spark, [(0, "x" * 32), (1, "x" * 160), (2, "x" * 200)])
    assert_same_rows(
        bpe.encode(docs_df, ranks), [(0, [256]), (1, [120] * 160), (2, [257])]
    )


def test_decode_preserves_partial_characters_and_returns_null_for_unknown_ids(spark):
    rows = [(0, [104, 195]), (1, []), (2, None), (3, [104, 999]), (None, [104, None])]
    decoded_df = bpe.decode(
        from_rows(spark, rows, "doc_id long, token_ids array<int>"), BYTE_RANKS
    )
    assert_same_rows(
        decoded_df, [(0, b"h\xc3"), (1, b""), (2, b""), (3, None), (None, None)]
    )


def test_long_arrays_decode_in_order_and_unknown_id_nulls_only_its_row(spark):
    data = random.Random(0).randbytes(300_000)
    rows = [(0, list(data)), (1, [*data, 999]), (2, [104])]
    encoded_df = from_rows(spark, rows, "doc_id long, token_ids array<int>").coalesce(1)
    assert_same_rows(
        bpe.decode(encoded_df, BYTE_RANKS), [(0, data), (1, None), (2, b"h")]
    )


def test_empty_input(spark):
    assert (
        bpe.encode(make_documents_df(spark, []), BYTE_RANKS, decoded=True).count() == 0
    )


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        bpe.encode(make_documents_df(spark, []), {b"a": 0})

"""Tests for the token store: round trips against the tokenizers library, and random access."""

import pytest
from tokenizers import Tokenizer

from fareword.llm import token_store
from fareword.llm.queries import TOKENIZER_FILE, tokenizer_path
from fareword.sources.files import from_rows
from tests.llm.corpus import edge_case_rows, make_documents_df, id_order
from tests.support import LARGE_SCALE_SETTINGS, assert_same_rows, settings


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_id_order(spark, tmp_path, name):
    rows = edge_case_rows()
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    path = tmp_path / "a störe"
    with settings(spark, LARGE_SCALE_SETTINGS):
        token_store.write_tokens(
            make_documents_df(spark, rows), path, tokenizer_path(name), end_id=7
        )
    # Simulate a partial file left by a task whose executor was lost.
    (path / "tokens" / "part-000000-999999.dac").write_bytes(b"DAC1 cut off")

    stored_rows = sorted(
        token_store.read_tokens(spark, path).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7])
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.token_ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=id_order
    )
    end_offsets = [row.start + len(row.token_ids) for row in stored_rows]
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]


@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast index", "salted index"]
)
def test_looks_up_tokens_by_doc_id_and_position(spark, tmp_path, limits):
    docs = make_documents_df(spark, [(1, "Hello world"), (2, None)])
    token_store.write_tokens(docs, tmp_path, tokenizer_path(TOKENIZER_FILE))
    expected = [(1, 0, 15496), (1, 1, 995), (1, 1, 995), (1, 2, 0), (2, 0, 0)]
    expected += [
        (1, 3, None),
        (1, -1, None),
        (1, None, None),
        (3, 0, None),
        (None, 0, None),
    ]
    requests = from_rows(
        spark, [row[:2] for row in expected], "doc_id long, position int"
    )
    with settings(spark, limits):
        assert_same_rows(token_store.lookup_tokens(requests, tmp_path), expected)


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    token_store.write_tokens(
        make_documents_df(spark, []), tmp_path, tokenizer_path(TOKENIZER_FILE)
    )
    assert token_store.read_tokens(spark, tmp_path).count() == 0
    with pytest.raises(FileExistsError):
        token_store.write_tokens(
            make_documents_df(spark, []), tmp_path, tokenizer_path(TOKENIZER_FILE)
        )

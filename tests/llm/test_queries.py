"""Tests for the named corpus queries on the sample tables."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from fareword.catalog import load_duckdb_sql
from fareword.llm import bpe, queries
from tests.llm import test_decontamination, test_jaccard_join
from tests.support import query_duckdb, assert_same_rows, rows


@pytest.fixture(scope="module")
def docs(small_dir):
    return rows(
        query_duckdb(small_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.exact_copies])
def test_query_matches_duckdb_reference(spark, small_dir, query):
    result = query(spark, small_dir)
    expected = query_duckdb(small_dir, load_duckdb_sql(query))
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def test_stored_tokens(spark, small_dir, docs):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.TOKENIZER_FILE))
    expected, start = [], 0
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_same_rows(queries.stored_tokens(spark, small_dir), expected)


def test_bpe_round_trip(spark, small_dir, docs):
    ranks = bpe.read_ranks(queries.tokenizer_path(queries.MULTILINGUAL_RANKS_FILE))
    reference_encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    expected = []
    for doc_id, text in docs:
        token_ids = reference_encoding.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)


def test_near_duplicates(spark, small_dir, docs):
    expected = list(test_jaccard_join.brute_force(docs))
    assert_same_rows(queries.near_duplicates(spark, small_dir), expected)


def test_benchmark_leaks(spark, small_dir, docs):
    items = rows(query_duckdb(small_dir, "SELECT item_id, text FROM benchmark"))
    expected = list(test_decontamination.brute_force(docs, items))
    assert expected
    assert_same_rows(queries.benchmark_leaks(spark, small_dir), expected)


def test_document_shards(spark, small_dir, docs):
    result = queries.document_shards(spark, small_dir).collect()
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for n, text in docs
    ]
    assert_same_rows([tuple(row[:4]) for row in result], expected)
    assert {row.shard for row in result} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in result)


def test_held_out_quality_scores_are_accurate_and_calibrated(spark, medium_dir):
    labels = dict(rows(query_duckdb(medium_dir, "SELECT doc_id, quality FROM labels")))
    result = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    held_out_rows = [row for row in result if row.held_out and row.doc_id in labels]
    label, score, predicted = np.array(
        [(labels[row.doc_id], *row[2:]) for row in held_out_rows]
    ).T
    assert predicted[label == 1].mean() > 0.995 and predicted[label == 0].mean() < 0.05
    assert (
        np.mean((score - label) ** 2) < 0.02 and abs(score.mean() - label.mean()) < 0.02
    )


def test_text_language_matches_declared_language_on_unseen_pages(spark, small_dir):
    result = queries.page_languages(spark, small_dir).collect()
    text_accuracy = np.mean(
        [row.text_language == row.declared_language for row in result]
    )
    combined_accuracy = np.mean(
        [row.language == row.declared_language for row in result]
    )
    assert 0.95 < text_accuracy <= combined_accuracy

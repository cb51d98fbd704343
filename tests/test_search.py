"""Test that search prunes most books and still matches brute-force BM25 scoring."""

import math
import random
from collections import Counter

import pytest

from fareword.operators.words import StopList
from fareword.plans.books.search import (
    search_books,
    find_candidates,
    read_index,
    write_index,
)
from fareword.sources.files import from_rows
from tests.support import assert_same_rows

VOCABULARY = [f"w{i}" for i in range(60)]


def make_skewed_texts(num_texts, max_words, seed):
    """Generate texts with Zipf-distributed word frequencies to mimic natural language."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
    lengths = (rng.randint(1, max_words) for _ in range(num_texts))
    return [" ".join(rng.choices(VOCABULARY, weights, k=length)) for length in lengths]


def build_index(spark, books, index_dir):
    lines = from_rows(spark, enumerate(books), "book_id long, line string")
    return write_index(lines, StopList(["the"]), str(index_dir))


def make_searches_df(spark, texts):
    return from_rows(spark, enumerate(texts), "search_id long, text string")


def brute_force_search(books, searches, k):
    term_freqs = [Counter(book.split()) for book in books]
    doc_freqs = Counter(word for tf in term_freqs for word in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(books)

    def compute_bm25(word, tf):
        idf = math.log(
            1 + (len(books) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
        )
        return (
            idf * 2.2 * tf[word] / (tf[word] + 0.3 + 0.9 * tf.total() / avg_doc_length)
        )

    hits = []
    for search_id, text in enumerate(searches):
        scores = [
            sum(compute_bm25(word, tf) for word in set(text.split()))
            for tf in term_freqs
        ]
        top_k = sorted(
            (-round(score, 6), book) for book, score in enumerate(scores) if score
        )[:k]
        hits += [
            (search_id, rank, book, scores[book])
            for rank, (_, book) in enumerate(top_k, 1)
        ]
    return hits


@pytest.mark.parametrize("k", [1, 10])
def test_search_matches_brute_force_scoring(spark, tmp_path, k):
    books = make_skewed_texts(200, 30, seed=1) * 3
    searches = [*make_skewed_texts(300, 5, seed=2), " ".join(VOCABULARY)]
    hits = search_books(
        build_index(spark, books, tmp_path), make_searches_df(spark, searches), k
    )
    assert_same_rows(hits, brute_force_search(books, searches, k))


def test_candidate_pruning_limits_join_fanout_for_common_terms(spark, tmp_path):
    index = build_index(spark, make_skewed_texts(3000, 40, seed=3), tmp_path)
    terms = [
        (lead_id, word) for lead_id in range(1, 60) for word in ("w0", f"w{lead_id}")
    ]
    terms_df = from_rows(spark, terms, "lead long, word string")
    assert (
        find_candidates(terms_df, index, 10).count() * 10
        < terms_df.join(index, "word").count()
    )


def test_rerun_overwrites_index_and_empty_searches_return_no_hits(spark, tmp_path):
    build_index(spark, ["an earlier library"], tmp_path)
    build_index(spark, ["The “Whale’s” tale, tale!", "-- the", "whale's"], tmp_path)
    stored = spark.read.parquet(str(tmp_path)).select("word", "book_id", "n")
    assert_same_rows(stored, [("whale’s", 0, 1), ("tale", 0, 2), ("whale's", 2, 1)])

    searches = [None, "", " the ... ", "library", "(WHALE'S)", "whale's whale's"]
    hits = search_books(
        read_index(spark, str(tmp_path)), make_searches_df(spark, searches)
    )
    assert_same_rows(hits.drop("score"), [(4, 1, 2), (5, 1, 2)])

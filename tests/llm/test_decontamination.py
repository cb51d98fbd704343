"""Test the containment search against a brute-force comparison of all item-document pairs."""

import re
import string

import pytest

from fareword.llm.decontamination import decontaminate, find_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_rows,
    make_documents_df,
    replace_words,
    random_text,
    words_of,
)
from tests.support import LARGE_SCALE_SETTINGS, assert_same_rows, settings

ITEM_SCHEMA = "item_id long, text string"


def shingles(text):
    words = words_of(
        re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower())
    )
    return set(zip(*(words[n:] for n in range(5))))


def brute_force(rows, items):
    shingled_items = [
        (item_id, shingles(text)) for item_id, text in set(items) if shingles(text)
    ]
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for item_id, item_shingles in shingled_items:
            if (
                containment := len(item_shingles & doc_shingles) / len(item_shingles)
            ) >= 0.8:
                yield doc_id, item_id, containment


@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_SETTINGS], ids=["one block", "several blocks"]
)
def test_finds_full_edited_and_split_items_of_all_sizes(spark, limits):
    items = [
        (n, random_text(size, 50 + n))
        for n, size in enumerate([*range(5, 45), 70, 150, 900])
    ]
    rows = edge_case_rows() + [
        (50, f"{random_text(30_000, 7)} {items[9][1].upper()}! {random_text(9, 8)}")
    ]
    for n, text in items:
        words = text.split()
        head = " ".join(words[: len(words) // 2])
        tail = " ".join(words[len(words) // 2 :])
        rows += [
            (
                100 + n,
                f"{random_text(n, 200 + n)} ({', '.join(words)}) {random_text(300, 300 + n)}",
            ),
            (200 + n, f"{tail} {random_text(500, 400 + n)} {head}"),
            (300 + n, replace_words(text, 1, n)),
            (400 + n, " ".join(words[:-2])),
        ]
    items += [items[0], (None, random_text(20, 1)), *enumerate(EDGE_CASE_TEXTS, 90)]
    expected = list(brute_force(rows, items))
    assert (50, 9, 1.0) in expected and (409, 9, 0.8) in expected
    with settings(spark, limits):
        leaks_df = find_leaks(
            make_documents_df(spark, rows), make_documents_df(spark, items, ITEM_SCHEMA)
        )
        assert_same_rows(leaks_df, expected)


def test_preserves_uncontaminated_rows(spark):
    clean_rows = [(1, random_text(40, 2)), (1, random_text(40, 2)), (None, None)]
    docs_df = make_documents_df(
        spark, [*clean_rows, (1, random_text(40, 1)), (None, random_text(30, 1))]
    )
    clean_df = decontaminate(
        docs_df, make_documents_df(spark, [(0, random_text(20, 1))], ITEM_SCHEMA)
    )
    assert_same_rows(clean_df, make_documents_df(spark, clean_rows))


@pytest.mark.parametrize(
    "rows, items", [([], [(0, random_text(9, 0))]), ([(0, random_text(9, 0))], [])]
)
def test_empty_documents_or_items(spark, rows, items):
    assert (
        find_leaks(
            make_documents_df(spark, rows), make_documents_df(spark, items, ITEM_SCHEMA)
        ).count()
        == 0
    )

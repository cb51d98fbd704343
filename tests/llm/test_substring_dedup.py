"""Tests for substring deduplication against a brute-force index of all word n-grams."""

from fareword.llm.substring_dedup import remove_duplicate_spans
from tests.llm.corpus import (
    edge_case_rows,
    make_documents_df,
    id_order,
    random_text,
    words_of,
)
from tests.support import assert_same_rows


def brute_force(rows, window):
    def enumerate_ngrams(text):
        words = words_of(text)
        return enumerate(map(" ".join, zip(*(words[n:] for n in range(window)))))

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: -id_order(row[0])):
        first_doc_ids |= {ngram: doc_id for _, ngram in enumerate_ngrams(text)}
    for doc_id, text in rows:
        words = words_of(text)
        for start, ngram in enumerate_ngrams(text):
            if first_doc_ids[ngram] != doc_id:
                words[start : start + window] = [None] * window
        yield doc_id, len(words), words.count(None), " ".join(filter(None, words))


def run_and_verify(spark, rows, window):
    result = remove_duplicate_spans(make_documents_df(spark, rows), window).collect()
    normalized_rows = [(*row[:3], " ".join(words_of(row.text))) for row in result]
    assert_same_rows(normalized_rows, list(brute_force(rows, window)))
    return {row.doc_id: row for row in result}


def test_handles_edge_cases_and_spans_around_window_length(spark):
    passage = random_text(51, 9).split()
    rows = edge_case_rows() + [(100, " ".join(passage))]
    for n in (149, 150, 151):
        rows.append((n, f" Before{n}\n{' '.join(passage[: n - 100])}\tafter{n}\n"))
    rows += [(200, f"{random_text(60, 10)} twice {random_text(60, 10)}")]
    result = run_and_verify(spark, rows, 50)
    assert [result[n].n_removed for n in (100, 149, 150, 151, 200)] == [0, 0, 50, 51, 0]
    assert result[151].text == " Before151\nafter151\n"
    assert [tuple(span) for span in result[151].spans] == [(1, 52, 100)]
    assert result[4].text == dict(rows)[4]


def test_removes_frequent_boilerplate_in_varying_contexts(spark):
    boilerplate = random_text(14, 0)
    rows = [
        (n, f"{random_text(12, n, 3)} {boilerplate} {random_text(12, 1000 + n, 3)}")
        for n in range(700)
    ]
    run_and_verify(spark, rows, 12)


def test_empty_input(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).count() == 0

"""Tests for the compression-based classifier on synthetic high- and low-quality text."""

import pytest

from fareword.llm import quality
from tests.llm.corpus import edge_case_rows, make_documents_df, random_text
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id long, quality int"


def make_example_text(seed: int, n_words: int = 150) -> str:
    """Generate text; every fourth seed gives low-quality text (all caps or one repeated word)."""
    text = random_text(n_words, seed, vocabulary=300)
    return (
        [text.upper().replace(" ", "!! "), f"w{seed} " * n_words][seed // 4 % 2]
        if seed % 4 == 0
        else text
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_example_text(n)) for n in range(100, 400)]
    labels = [(n, int(n % 4 != 0)) for n, _ in rows]
    labels += [labels[0], (None, 1), (0, 1), (1, 0), (3, None), (4, 7), (9999, 0)]
    docs = make_documents_df(spark, rows + rows[:1] + edge_case_rows())
    return quality.fit(
        docs, make_documents_df(spark, labels, LABEL_SCHEMA), examples_per_label=150
    )


def test_filter_preserves_unseen_good_rows_and_drops_low_quality_rows(spark, model):
    rows = [(n, make_example_text(n)) for n in range(1000, 1100)]
    retained_df = quality.filter_by_quality(
        make_documents_df(spark, [*rows, (0, None)]), model
    )
    assert_same_rows(
        retained_df, make_documents_df(spark, [row for row in rows if row[0] % 4])
    )


def test_scoring_handles_edge_cases_and_uses_full_text(spark, model):
    mostly_bad = f"{make_example_text(1, 500)} {make_example_text(8, 30_000)}"
    mostly_good = f"{make_example_text(8, 500)} {make_example_text(1, 30_000)}"
    rows = edge_case_rows() + [(50, mostly_bad), (51, mostly_good), (52, mostly_good)]
    scored = quality.score(make_documents_df(spark, rows), model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    scores = dict(scored)
    assert scores[0] == scores[1] == 0
    assert scores[50] < quality.DEFAULT_THRESHOLD < scores[51] == scores[52]


def test_keeps_short_good_text_with_boilerplate_shared_by_both_classes(spark):
    footers = [random_text(25, 5000 + n, vocabulary=300) for n in range(5)]

    def make_page(n: int) -> str:
        """Build a page; all low-quality pages and some good ones get a boilerplate footer."""
        return f"{make_example_text(n)}\n{footers[n % 5] if n % 4 == 0 or n % 7 == 0 else ''}"

    labels = make_documents_df(
        spark, [(n, int(n % 4 != 0)) for n in range(400)], LABEL_SCHEMA
    )
    fitted_model = quality.fit(
        make_documents_df(spark, [(n, make_page(n)) for n in range(400)]), labels
    )
    assert not [
        footer
        for footer in footers
        if footer[:40].encode() in fitted_model.bad + fitted_model.good
    ]
    rows = [
        (n, f"{make_example_text(n, 40)}\n{footers[n % 5]}")
        for n in range(1001, 1041, 4)
    ]
    short_docs = make_documents_df(spark, rows)
    assert_same_rows(quality.filter_by_quality(short_docs, fitted_model), short_docs)


def test_fit_handles_very_long_lines_and_conflicting_labels(spark):
    rows = [(n, make_example_text(n, 100_000)) for n in range(16)] + [
        (20, "either"),
        (21, "either"),
    ]
    labels = make_documents_df(
        spark, [(n, int(n % 4 != 0)) for n, _ in rows], LABEL_SCHEMA
    )
    fitted_model = quality.fit(
        make_documents_df(spark, rows), labels, dictionary_bytes=1 << 14
    )
    assert 0 < len(fitted_model.good) <= 1 << 14 and len(fitted_model.bad) <= 1 << 14


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_are_constant_when_a_class_has_no_examples(spark, labels, expected):
    docs = make_documents_df(spark, [(1, "some text"), (2, "other text")])
    prior_only_model = quality.fit(docs, make_documents_df(spark, labels, LABEL_SCHEMA))
    assert_same_rows(
        quality.score(docs, prior_only_model), [(1, expected), (2, expected)]
    )


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert (
        quality.score(
            docs, quality.fit(docs, make_documents_df(spark, [], LABEL_SCHEMA))
        ).count()
        == 0
    )

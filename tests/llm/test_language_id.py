"""Tests for each language identification signal, using synthetic languages and URLs."""

import random

import pytest

from fareword.llm import language_id
from tests.llm.corpus import make_documents_df

DOC_SCHEMA = "doc_id long, text string, lang string"
PAGE_SCHEMA = "page_id long, url string, html string"
SYLLABLES = {
    "de": "sch ung ei ü ach",
    "en": "th ing ea wh ly",
    "fr": "eau oi é que ier",
}


def make_language_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


# Each case is (URL, HTML, expected language).
CASES = {
    "text beats a wrong declaration": (
        "http://de.shop.example/",
        f"<html lang=de>{make_language_text('fr', 40)}",
        "fr",
    ),
    "scripts and menus are not text": (
        None,
        f"<script>'</p>{make_language_text('de', 99)}'</script><nav>{make_language_text('fr', 99)}</nav>{make_language_text('en', 9)}",
        "en",
    ),
    "the whole of a long page counts": (
        None,
        f"{make_language_text('de', 900)} {make_language_text('fr', 50_000)}",
        "fr",
    ),
    "a declaration decides without text": (
        "http://new.test/",
        '<HTML LANG="fr-CA"><p>12',
        "fr",
    ),
    "so does a meta element": (
        "::",
        '<meta content="en" http-equiv="Content-Language">',
        "en",
    ),
    "a country suffix decides without text": ("https://made-up.fr/", None, "fr"),
    "the host beats its domain": ("HTTPS://me@EN.Shop.example.:8080/?a=b", "", "en"),
    "a new host follows its domain": ("https://new.blog.example/", "", "fr"),
    "a known host beats its suffix": ("https://made-up.co.uk/", "", "de"),
    "but not at the neighbour's": (
        "https://other.blog.example/",
        "<html lang=xx>",
        "fr",
    ),
    "a tie goes to the first language": (None, None, "de"),
}
SITES = [
    ("de.shop.example", "de", 30),
    ("made-up.co.uk", "de", 10),
    ("en.shop.example", "en", 10),
    ("news.example", "en", 29),
    ("www.blog.example", "fr", 38),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_language_text(language, 80, n), language)
        for n, language in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        rows[0],
        (None, "x", "de"),
        (100, None, "it"),
        (101, "", "en"),
        (102, "words", None),
    ]
    return language_id.fit(
        make_documents_df(spark, rows, DOC_SCHEMA), examples_per_language=15
    )


@pytest.fixture(scope="module")
def identified(spark, model):
    pages = [(n, url, html) for n, (url, html, _) in enumerate(CASES.values())]
    for host, language, n_pages in SITES:
        pages += [
            (None, f"http://{host}/", make_language_text(language, 60, n // 2))
            for n in range(n_pages)
        ]
    result = language_id.identify_languages(
        make_documents_df(spark, pages, PAGE_SCHEMA), model
    ).collect()
    assert len(result) == len(pages)
    return {row.page_id: row for row in result}


@pytest.mark.parametrize("case", CASES)
def test_identifies_expected_language(identified, case):
    row = identified[list(CASES).index(case)]
    assert row.language == CASES[case][2]
    assert 1 / 3 <= row.confidence <= 1


def test_page_is_excluded_from_its_own_prior(spark, model):
    pages = [
        (n, f"http://site.suffix{n}/", make_language_text(language, 50))
        for n, language in enumerate(SYLLABLES)
    ]
    result = language_id.identify_languages(
        make_documents_df(spark, pages, PAGE_SCHEMA), model
    ).collect()
    assert {(row.language, row.prior_language) for row in result} == {
        (language, "de") for language in SYLLABLES
    }


@pytest.mark.parametrize("pages", [[], [(1, "http://a.example/", "some text")]])
def test_handles_empty_training_set_and_empty_input(spark, pages):
    empty_model = language_id.fit(make_documents_df(spark, [], DOC_SCHEMA))
    result = language_id.identify_languages(
        make_documents_df(spark, pages, PAGE_SCHEMA), empty_model
    )
    assert [row.language for row in result.collect()] == ["und"] * len(pages)

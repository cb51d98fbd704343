"""Test chunk-based exact deduplication against grouping by the full text."""

import re
from hashlib import sha256

from fareword.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    with_chunks,
)
from tests.llm.corpus import edge_case_rows, make_documents_df, id_order, random_text
from tests.support import assert_same_rows


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    for text, ids in groups.items():
        ids.sort(key=id_order)
        for i, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), i == 0, sha256(text.encode()).hexdigest()


def test_matches_brute_force_on_edge_cases_and_skewed_group(spark):
    rows = edge_case_rows() + [
        (100 + n, "the same" + " " * (1 + n % 3) + "text") for n in range(300)
    ]
    rows += [(500, " the same text"), (501, "The same text"), (502, "text same the")]
    assert_same_rows(
        find_duplicate_groups(make_documents_df(spark, rows)), list(brute_force(rows))
    )


def test_handles_chunk_hash_collisions(spark):
    rows = [(n, random_text(1 + n % 6, n, vocabulary=3)) for n in range(300)]
    groups_df = find_duplicate_groups(
        make_documents_df(spark, rows), chunk_words=2, digest_bits=1
    )
    assert_same_rows(groups_df, list(brute_force(rows)))


def test_insertion_changes_only_adjacent_chunks(spark):
    text = random_text(3000, 0)
    docs_df = make_documents_df(
        spark, [(0, text), (1, f"new words first {text}")]
    ).select("doc_id", "text")
    before, after = (
        row.chunks for row in with_chunks(docs_df, 32).orderBy("doc_id").collect()
    )
    assert " ".join(before) == text
    assert len(before) > 50 and len(set(before) - set(after)) <= 2


def test_keeps_one_unchanged_row_per_duplicate_group(spark):
    docs_df = make_documents_df(
        spark, [(2, "a b"), (1, "a\nb"), (1, "a\nb"), (None, None), (3, "c")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df, make_documents_df(spark, [(1, "a\nb"), (None, None), (3, "c")])
    )


def test_empty_input(spark):
    assert find_duplicate_groups(make_documents_df(spark, [])).count() == 0

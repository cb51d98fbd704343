"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from fareword.llm import verification
from fareword.llm.common.components import find_component_roots
from fareword.llm.common.workspace import workspace
from fareword.llm.jaccard_join import find_near_duplicate_clusters, find_similar_pairs
from fareword.llm.kernels.ragged import Ragged
from fareword.llm.lsh_forest import LSHForest
from fareword.sources.files import from_rows
from tests.llm.corpus import (
    edge_case_rows,
    make_documents_df,
    replace_words,
    id_order,
    random_text,
    words_of,
)
from tests.support import assert_same_rows


def brute_force_pairs(rows, threshold=0.8, size=5):
    shingle_sets = []
    for _, text in rows:
        words = words_of(text)
        shingle_sets.append(
            set(map(hash, zip(*(words[n:] for n in range(size))))) or {tuple(words)}
        )
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (similarity := overlap / (len(left) + len(right) - overlap)) >= threshold:
            yield a, b, similarity


def brute_force(rows):
    clusters = [{n} for n in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b, _ in brute_force_pairs(rows):
        link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
        if clusters[a] is not clusters[b]:
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    for (doc_id, _), members, n_links in zip(rows, clusters, link_counts):
        yield doc_id, min((rows[n][0] for n in members), key=id_order), n_links


def test_clusters_match_brute_force_on_edge_cases_chains_and_skewed_data(spark):
    base_text = random_text(60, 20)
    boilerplate = random_text(50, 21)
    chain_words = random_text(400, 22).split()
    rows = edge_case_rows()
    rows += [
        (100, random_text(12, 23)),
        (101, random_text(14, 23)),
        (102, random_text(11, 24)),
        (103, random_text(13, 24)),
    ]
    rows += [
        (200 + n * 7 % 30, " ".join(chain_words[8 * n : 8 * n + 100]))
        for n in range(30)
    ]
    rows += [(1000 + n, replace_words(base_text, n % 3, n)) for n in range(1350)]
    rows += [
        (3000 + n, f"{boilerplate} {random_text(5 + n % 8, 100 + n // 2)}")
        for n in range(250)
    ]
    clusters = find_near_duplicate_clusters(make_documents_df(spark, rows)).collect()
    assert_same_rows([tuple(row[:3]) for row in clusters], list(brute_force(rows)))
    by_id = {row.doc_id: row for row in clusters}
    # These pairs have similarities of exactly 8 / 10 (at the threshold) and 7 / 9 (just below).
    assert (by_id[101].class_id, by_id[103].class_id) == (100, 103)
    assert (by_id[10].representative_id, by_id[21].representative_id) == (-11, 21)


def test_clusters_truncated_extended_and_duplicate_texts_around_threshold(spark):
    base_words = random_text(150, 30).split()
    rng = random.Random(0)
    rows = []
    for n in range(900):
        truncated = " ".join(
            base_words[rng.choice([0, 0, 3, 25]) : rng.choice([150, 150, 140, 110])]
        )
        suffix = random_text(rng.choice([0, 0, 4, 18, 30]), rng.choice([31, 32, n]))
        rows += [
            (
                n,
                f"{replace_words(truncated, rng.choice([0, 1, 1, 2, 3, 4, 9, 20]), n)} {suffix}",
            )
        ]
    rows += [(1000 + n, text) for n, text in rows[::7]]
    clusters = find_near_duplicate_clusters(make_documents_df(spark, rows)).drop(
        "representative_id"
    )
    assert_same_rows(clusters, list(brute_force(rows)))


def test_clearly_similar_and_dissimilar_documents_skip_pairwise_comparison(
    spark, monkeypatch
):
    original_tiles = verification._tiles
    tile_row_counts = []

    def spy_tiles(*args, **kwargs):
        tiles_df = original_tiles(*args, **kwargs)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(verification, "_tiles", spy_tiles)
    base_text = random_text(600, 40)
    template = random_text(60, 41)
    similar = [(n, replace_words(base_text, 1 + n % 4, n)) for n in range(1500)]
    dissimilar = [
        (2000 + n, f"{template} {random_text(11, 5000 + n)}") for n in range(1500)
    ]
    clusters = find_near_duplicate_clusters(
        make_documents_df(spark, similar + dissimilar)
    ).drop("representative_id")
    assert_same_rows(
        clusters,
        [(n, 0, 1499) for n, _ in similar] + [(n, n, 0) for n, _ in dissimilar],
    )
    assert tile_row_counts == [0]


def test_finds_all_pairs_in_large_cluster(spark):
    rows = [(n, replace_words(random_text(150, 50), 1 + n % 4, n)) for n in range(200)]
    assert_same_rows(
        find_similar_pairs(make_documents_df(spark, rows)),
        list(brute_force_pairs(rows)),
    )


def test_pairs_have_exact_similarity_with_custom_threshold(spark):
    rows = [
        (n, replace_words(random_text(40, n // 5), 1 + n % 5, n)) for n in range(100)
    ]
    pairs = find_similar_pairs(
        make_documents_df(spark, rows), threshold=0.5, shingle_words=3
    )
    assert_same_rows(pairs, list(brute_force_pairs(rows, 0.5, 3)))


def test_empty_input(spark):
    assert find_near_duplicate_clusters(make_documents_df(spark, [])).count() == 0


def test_prefix_length_decreases_with_near_threshold_pairs_or_higher_target_recall():
    forest = LSHForest(0.8, 0.999999)
    histograms = (
        {32: 10**6},
        {32: 10**6, 13: 10**4},
        {32: 10**6, 13: 10**5},
        {13: 10**6},
        {},
    )
    assert [forest.prefix_length(histogram) for histogram in histograms] == [
        8,
        6,
        5,
        4,
        4,
    ]
    assert LSHForest(0.8, 0.99).prefix_length({13: 10**6}) == 8
    with pytest.raises(ValueError):
        LSHForest(0.8, 1.0)


def test_prefix_collision_rate_matches_recall_model():
    hashes = np.random.default_rng(0).integers(0, 2**64, (1000, 100), np.uint64)
    left, right = (
        LSHForest(0.8, 0.999)
        .labels(Ragged(shingles.ravel(), np.arange(1001) * 90))[0]
        .values.to_numpy()
        for shingles in (hashes[:, :90], hashes[:, 10:])
    )
    collisions = (left == right).reshape(1000, -1)
    assert collisions.mean() == pytest.approx(0.8**4, abs=0.01)
    assert collisions.sum(axis=1).var() == pytest.approx(
        32 * 0.8**4 * (1 - 0.8**4), rel=0.2
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(12), 12)
    edges = [*pairwise(path), *((99, n) for n in range(50, 60)), (70, 70)]
    with workspace(spark, "test") as store:
        roots = dict(
            find_component_roots(
                from_rows(spark, edges, "a int, b int"), store
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
        [*range(51, 60), 99], 50
    )

"""Tests that approximations and samples stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareword.catalog import load_duckdb_sql
from fareword.operators.sampling import sample_per_group
from fareword.operators.sketches import frequent_items
from fareword.plans.books import queries as books
from fareword.plans.trips import queries as trips
from tests.support import SECONDS_SQL, query_duckdb, rows


def test_approx_quantiles_are_within_rank_error_bound(spark, any_dir):
    measures = {
        "trip_distance": "trip_distance",
        "total_amount": "total_amount",
        "minutes": f"{SECONDS_SQL} / 60",
    }
    estimates = {
        row[:3]: row[3:] for row in rows(trips.approx_trip_quantiles(spark, any_dir))
    }
    for period in ("2019", "2025"):
        for measure, sql in measures.items():
            exact = query_duckdb(
                any_dir, f"SELECT {sql} AS v FROM trips_{period} WHERE v NOT NULL"
            )
            values = exact["v"].to_numpy()
            for percentile in (1, 25, 50, 75, 99) if len(values) else ():
                n, estimate = estimates.pop((period, measure, percentile))
                assert n == len(values) and estimate in values
                assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
                assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1
    assert not estimates


def test_approx_daily_and_cumulative_distinct_routes(spark, any_dir):
    exact = query_duckdb(
        any_dir,
        """SELECT tpep_pickup_datetime::DATE AS day, list(PULocationID || '>' || DOLocationID)
           FROM trips_2019 WHERE day NOT NULL AND PULocationID + DOLocationID NOT NULL
           GROUP BY day ORDER BY day""",
    )
    estimates = sorted(rows(trips.approx_routes_by_day(spark, any_dir)))
    seen = set()
    for (day, routes), estimate in zip(rows(exact), estimates, strict=True):
        seen.update(routes)
        assert estimate[:2] == (day, len(routes))
        assert estimate[2:] == pytest.approx(
            (len(set(routes)), len(seen)), rel=0.05, abs=2
        )


def test_approx_vocabulary_sizes(spark, any_dir):
    exact = query_duckdb(
        any_dir,
        """SELECT book_id, count(*) AS tokens, count(DISTINCT word)
           FROM (SELECT book_id, unnest(string_split(lower(line), ' ')) AS word FROM book_lines)
           WHERE word <> '' GROUP BY ROLLUP (book_id) HAVING tokens > 0""",
    )
    estimates = {
        row[0]: row[1:] for row in rows(books.approx_vocabulary_size(spark, any_dir))
    }
    assert len(estimates) == exact.num_rows
    for book, token_count, vocabulary_size in rows(exact):
        assert estimates[book] == (
            token_count,
            pytest.approx(vocabulary_size, rel=0.05, abs=3),
        )


def assert_frequent(reported: list[tuple], counts: dict, support: float) -> None:
    total = sum(counts.values())
    assert len({item for item, *_ in reported}) == len(reported)
    assert {item for item, *_ in reported} >= {
        i for i, n in counts.items() if n >= support * total
    }
    for item, estimate, reported_total in reported:
        assert reported_total == total
        assert counts[item] >= support / 2 * total
        assert abs(estimate - counts[item]) <= support / 4 * total


def test_approx_frequent_words(spark, any_dir):
    exact = rows(query_duckdb(any_dir, load_duckdb_sql(books.word_frequency_coverage)))
    counts = {word: n for word, n, *_ in exact}
    assert_frequent(rows(books.approx_frequent_words(spark, any_dir)), counts, 0.001)


def test_frequent_items_at_support_threshold_with_long_tail(spark):
    n = F.col("id")
    item = F.when(n % 1000 < 20, n % 1000).when(n % 2020 == 21, -1).otherwise(n + 1000)
    items = spark.range(400_000, numPartitions=7).select(
        item.cast("string").alias("item")
    )
    counts = dict(rows(items.groupBy("item").count()))
    assert_frequent(rows(frequent_items(items, "item", 0.001)), counts, 0.001)


def test_stratified_sample_covers_every_zone_uniformly(spark, any_dir):
    population = query_duckdb(
        any_dir,
        """SELECT PULocationID, tpep_pickup_datetime, trip_distance, tip_amount,
               (rank() OVER in_time - 1 + count(*) OVER in_time) / 2 / count(*) OVER in_zone
           FROM trips_2019
           WINDOW in_zone AS (PARTITION BY PULocationID),
               in_time AS (in_zone ORDER BY tpep_pickup_datetime)""",
    )
    percentile_ranks = {row[:4]: row[4] for row in rows(population)}
    sizes = Counter(population["PULocationID"].to_pylist())
    sample = rows(trips.trip_sample_by_zone(spark, any_dir))
    unweighted = [(zone, *values) for zone, _, *values in sample]

    assert Counter(row[0] for row in unweighted) == {
        zone: min(n, 100) for zone, n in sizes.items()
    }
    assert all(
        weight == sizes[zone] / min(sizes[zone], 100) for zone, weight, *_ in sample
    )
    assert Counter(unweighted) <= Counter(row[:4] for row in rows(population))
    if downsampled_ranks := [
        percentile_ranks[row] for row in unweighted if sizes[row[0]] > 100
    ]:
        assert abs(np.mean(downsampled_ranks) - 0.5) <= 2 / math.sqrt(
            len(downsampled_ranks)
        )


def test_undersized_shortlist_returns_the_same_sample(spark):
    df = spark.range(3000, numPartitions=4).withColumn("group", F.col("id") % 3)
    default_sample = sample_per_group(df, "group", 50, seed=1)
    resampled = sample_per_group(df, "group", 50, seed=1, shortlist=5)
    assert sorted(rows(resampled)) == sorted(rows(default_sample))
    ids_by_group = defaultdict(set)
    for row_id, group, _ in rows(default_sample):
        ids_by_group[group].add(row_id)
    assert [len(ids) for ids in ids_by_group.values()] == [50, 50, 50]

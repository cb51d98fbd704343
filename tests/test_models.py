"""Tests for models on held-out data and on synthetic data with known patterns."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from fareword.functions.clock import DateRange
from fareword.operators.clustering import k_means
from fareword.operators.factors import compute_rotated_factors
from fareword.operators.words import StopList
from fareword.plans.books.counts import count_normalized_words
from fareword.plans.books.queries import book_topics
from fareword.plans.books.topics import fit_topic_model
from fareword.plans.trips import anomalies, demand, durations, queries
from fareword.sources.files import from_rows
from fareword.sources.tables import read_table
from tests.support import (
    SECONDS_SQL,
    query_duckdb,
    assert_same_rows,
    rows,
    make_trip,
    make_trip_table,
)

PLAUSIBLE_TRIPS_SQL = f"""(SELECT *, {SECONDS_SQL} / 60 AS minutes FROM trips_2019
    WHERE minutes > 0 AND minutes <= 180 AND trip_distance > 0 AND trip_distance <= 100)"""


def test_duration_model_scores_every_held_out_trip(spark, any_dir):
    scored = rows(queries.trip_duration_model(spark, any_dir))
    held_out = query_duckdb(
        any_dir,
        f"""SELECT tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, minutes
            FROM {PLAUSIBLE_TRIPS_SQL} WHERE tpep_pickup_datetime >= '2019-01-25'""",
    )
    assert_same_rows([row[:5] for row in scored], held_out)
    assert all(0 < row[5] < math.inf for row in scored)
    assert len({row[:4] for row in scored}) == len(
        {(*row[:4], row[5]) for row in scored}
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir"])
def test_duration_model_beats_mean_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"SELECT avg(minutes) FROM {PLAUSIBLE_TRIPS_SQL} WHERE tpep_pickup_datetime < '2019-01-25'"
    [(mean,)] = rows(query_duckdb(data_dir, sql))
    scored = queries.trip_duration_model(spark, data_dir)
    actual, predicted = np.array(
        rows(scored.select("actual_minutes", "predicted_minutes"))
    ).T
    assert np.abs(actual - predicted).mean() <= 0.4 * np.abs(actual - mean).mean()


def test_held_out_durations_do_not_leak_into_training(spark):
    training = [
        make_trip(minutes=3 * miles, trip_distance=miles) for miles in (1, 2, 4, 8)
    ]

    def predict(held_out_minutes):
        held_out = make_trip(
            "2019-01-25", held_out_minutes, trip_distance=5, PULocationID=None
        )
        trips = spark.createDataFrame(make_trip_table([*training, held_out]))
        return [row[-1] for row in rows(durations.backtest(trips, date(2019, 1, 24)))]

    assert predict(1) == pytest.approx([15])
    assert predict(170) == pytest.approx([15])


def test_duration_model_extrapolates_beyond_training_range(spark):
    training = [
        make_trip(minutes=10 * miles, trip_distance=miles) for miles in (1, 2, 4, 8)
    ]
    trips = spark.createDataFrame(
        make_trip_table([*training, make_trip("2019-01-25", trip_distance=90)])
    )
    assert rows(durations.backtest(trips, date(2019, 1, 24)))[0][-1] == pytest.approx(
        900
    )


def test_predictions_are_null_without_training_data(spark):
    trips = spark.createDataFrame(make_trip_table([make_trip("2019-01-30")]))
    assert [row[-1] for row in rows(durations.backtest(trips, date(2019, 1, 24)))] == [
        None
    ]


def count_training_trips(data_dir) -> dict[int, int]:
    sql = """SELECT PULocationID, count(*) FROM trips_2019 WHERE PULocationID NOT NULL
             AND tpep_pickup_datetime::DATE BETWEEN '2019-01-01' AND '2019-01-24' GROUP BY ALL"""
    return dict(rows(query_duckdb(data_dir, sql)))


def test_forecast_covers_every_hour_of_every_training_zone(spark, any_dir):
    sql = "SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime), count(*) FROM trips_2019"
    actual = {
        row[:2]: row[2] for row in rows(query_duckdb(any_dir, f"{sql} GROUP BY ALL"))
    }
    hours = [datetime(2019, 1, 25) + timedelta(hours=n) for n in range(168)]
    expected = [
        (zone, hour, actual.get((zone, hour), 0))
        for zone in count_training_trips(any_dir)
        for hour in hours
    ]
    forecast = rows(queries.hourly_demand_forecast(spark, any_dir))
    assert_same_rows([row[:3] for row in forecast], expected)
    assert all(math.isfinite(row[3]) and row[3] >= 0 for row in forecast)


@pytest.mark.parametrize(
    ("folder", "allowed"), [("tiny_dir", 1.0), ("small_dir", 0.8), ("medium_dir", 0.25)]
)
def test_forecast_beats_constant_rate_baseline(spark, request, folder, allowed):
    data_dir = request.getfixturevalue(folder)
    totals = count_training_trips(data_dir)
    forecast = rows(queries.hourly_demand_forecast(spark, data_dir))
    baseline_error = sum(
        (actual - totals[zone] / 576) ** 2 for zone, _, actual, _ in forecast
    )
    assert (
        sum((actual - pred) ** 2 for *_, actual, pred in forecast)
        <= allowed * baseline_error
    )


def test_forecast_repeats_daily_seasonality_and_ignores_held_out_data(spark):
    training = [make_trip(f"2019-01-{day:02} 08:15") for day in range(1, 25)] * 2
    trips = spark.createDataFrame(
        make_trip_table([*training, *[make_trip("2019-01-25 00:00")] * 50])
    )
    forecast = demand.forecast_pickups(
        trips, DateRange(date(2019, 1, 1), date(2019, 1, 24))
    )
    for _, hour, _, predicted in rows(forecast):
        assert predicted == pytest.approx(2 if hour.hour == 8 else 0)


def assert_stable_clusters(
    points: list, labels: list[int], distances: list[float], k: int
):
    assert set(labels) == set(range(min(k, len(set(map(tuple, points))))))
    if points:
        points, labels = np.array(points), np.array(labels)
        centroids = np.array(
            [points[labels == n].mean(axis=0) for n in range(labels.max() + 1)]
        )
        distance_matrix = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert distances == pytest.approx(
            distance_matrix[np.arange(len(points)), labels], abs=1e-9
        )
        assert distances == pytest.approx(distance_matrix.min(axis=1), abs=1e-6)


def test_demand_clusters_converge(spark, any_dir):
    sql = """SELECT PULocationID, list(hour(tpep_pickup_datetime)) FROM trips_2019
             WHERE PULocationID NOT NULL AND tpep_pickup_datetime NOT NULL GROUP BY ALL"""
    hourly_counts = {
        zone: np.bincount(hours, minlength=24)
        for zone, hours in rows(query_duckdb(any_dir, sql))
    }
    result = rows(queries.zone_demand_clusters(spark, any_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [(zone, n.sum(), n.argmax()) for zone, n in hourly_counts.items()],
    )
    profiles = [hourly_counts[row[0]] / row[1] for row in result]
    assert_stable_clusters(
        profiles, [row[3] for row in result], [row[4] for row in result], 4
    )


@pytest.mark.parametrize("different", [1, 3, 4, 5])
def test_k_means_uses_as_many_clusters_as_distinct_points_allow(spark, different):
    points = [([0.0, 0.0],)] * 200 + [([n / 1000, 0.0],) for n in range(different)]
    result = rows(k_means(from_rows(spark, points, "point array<double>"), "point", 4))
    assert_stable_clusters(*map(list, zip(*result, strict=True)), 4)


def test_every_trip_gets_an_anomaly_score(spark, any_dir):
    scored = queries.trip_anomaly_scores(spark, any_dir).toArrow()
    source_columns = scored.column_names[:7]
    source_trips = query_duckdb(
        any_dir, f"SELECT {', '.join(source_columns)} FROM trips_2019"
    )
    assert_same_rows(scored.select(source_columns), source_trips)
    assert all(
        math.isfinite(score) and score >= 0
        for score in scored["anomaly_score"].to_pylist()
    )


def test_injected_anomalies_score_high_and_report_their_cause(spark, small_dir):
    # Synthetic trips: each value is common on its own, but the combination is anomalous.
    injected = {
        "duration": make_trip(
            minutes=45, trip_distance=0.5, fare_amount=4.5, tip_amount=0
        ),
        "fare": make_trip(minutes=6, trip_distance=1, fare_amount=35, tip_amount=0),
        "tip": make_trip(minutes=6, trip_distance=1, fare_amount=6, tip_amount=11),
    }
    tagged_trips = [
        row | {"store_and_fwd_flag": cause} for cause, row in injected.items()
    ]
    trips = spark.read.parquet(f"{small_dir}/trips_2019.parquet").unionByName(
        spark.createDataFrame(make_trip_table(tagged_trips)), allowMissingColumns=True
    )
    scored = rows(
        anomalies.score_trips(trips).select(
            "store_and_fwd_flag", "strangest", "anomaly_score"
        )
    )
    threshold = np.quantile([score for *_, score in scored], 0.95)
    result = [
        (flag, cause, score > threshold)
        for flag, cause, score in scored
        if flag in injected
    ]
    assert sorted(result) == [(cause, cause, True) for cause in injected]


def test_single_extreme_fare_scores_above_common_large_and_null_fares(spark):
    fares = [130_000] * 20 + [None] * 20 + [13_000_000]
    trips = spark.createDataFrame(
        make_trip_table([make_trip(fare_amount=fare) for fare in fares])
    )
    scores = dict(
        rows(anomalies.score_trips(trips).select("fare_amount", "anomaly_score"))
    )
    assert scores[13_000_000] > scores[130_000] + 5
    assert scores[None] == pytest.approx(scores[130_000])


def test_every_book_with_words_gets_a_topic_distribution(spark, any_dir):
    shares = defaultdict(list)
    labels = defaultdict(set)
    for book, _, topic, share, top_words in rows(book_topics(spark, any_dir)):
        shares[book].append(share)
        labels[topic].add(top_words)
    stop_words = {
        word for (word,) in rows(query_duckdb(any_dir, "SELECT word FROM stop_words"))
    }
    lines = read_table(spark, any_dir, "book_lines")
    word_counts = count_normalized_words(lines, StopList(stop_words), ["book_id"])
    assert set(shares) == {row[0] for row in rows(word_counts)}
    assert not any(
        stop_words.intersection(min(words).split()) for words in labels.values()
    )
    assert len(labels) == min(10, len(shares))
    assert all(
        len(mix) == len(labels) and sum(mix) == pytest.approx(1)
        for mix in shares.values()
    )
    assert all(len(words) == 1 and words != {None} for words in labels.values())


def test_topic_model_recovers_known_topics(spark):
    # A synthetic corpus: each book uses one topic's vocabulary plus shared filler words.
    rng = random.Random(3)
    true_topics = ["sea", "rail", "farm"]
    counts = [
        (book, f"{stem}{n}", rng.randint(1, 6))
        for book in range(60)
        for stem in (true_topics[book % 3], "filler")
        for n in rng.sample(range(30), 20)
    ]
    model = fit_topic_model(
        from_rows(spark, counts, "book_id long, word string, n long"), topics=3
    )
    dominant_topic = {
        book: topic for book, topic, share in rows(model.mixes) if share > 0.5
    }
    stems = defaultdict(set)
    for topic, _, word, _ in rows(model.words):
        stems[topic].add(word.rstrip("0123456789"))
    assert all(
        stems[dominant_topic[book]] == {true_topics[book % 3]} for book in range(60)
    )


def make_mixed_topic_counts() -> np.ndarray:
    """Generate a synthetic document-term matrix mixing six topics with a shared vocabulary."""
    rng = np.random.default_rng(5)
    rates = rng.dirichlet([0.5] * 6, 150) @ rng.dirichlet([1.0] * 300, 6)
    return rng.poisson(200 * rates)


def matrix_to_df(spark, matrix: np.ndarray, schema: str):
    return from_rows(
        spark, zip(*np.nonzero(matrix), matrix[matrix != 0].tolist()), schema
    )


def test_overlapping_topic_distributions_are_stable_across_seeds(spark):
    counts = matrix_to_df(
        spark, make_mixed_topic_counts(), "book_id long, word long, n long"
    )
    first, second = (
        sorted(rows(fit_topic_model(counts, 6, seed=seed).mixes)) for seed in (0, 1)
    )
    assert len(first) == 150 * 6
    assert np.array(first) == pytest.approx(np.array(second), abs=0.01)


def test_factors_span_exact_singular_vectors_or_raise_on_non_convergence(spark):
    matrix = make_mixed_topic_counts().astype(float)
    entries = matrix_to_df(spark, matrix, "row long, column long, value double")
    actual = np.array(
        [loadings for _, loadings in sorted(rows(compute_rotated_factors(entries, 6)))]
    )
    exact = np.linalg.svd(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[0][
        :, :6
    ]
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    assert actual @ actual.T == pytest.approx(exact @ exact.T, abs=0.01)
    with pytest.raises(ArithmeticError, match="did not settle"):
        compute_rotated_factors(entries, 6, max_passes=2)

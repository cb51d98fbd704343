"""Test that missing and invalid values are imputed without dropping any trips."""

from fareword.plans.trips.repair import impute_values, write_imputed_trips
from fareword.sources.files import from_rows
from tests.support import assert_same_rows

SCHEMA = (
    "PULocationID long, DOLocationID long, trip_distance double, passenger_count long"
)

# Synthetic trips paired with the expected distance, passenger count and source of each value.
CASES = [
    ((1, 2, 2.0, 1), (2.0, 1, "own", "own")),
    ((1, 2, 4.0, 7), (4.0, 1, "own", "route")),
    ((1, 2, 0.0, 6), (2.0, 6, "route", "own")),
    ((2, 1, 100.5, None), (4.0, 3, "month", "month")),
    ((None, 2, 100.0, 3), (100.0, 3, "own", "own")),
    ((None, 2, -1.0, 0), (4.0, 3, "month", "month")),
    ((None, 2, -1.0, 0), (4.0, 3, "month", "month")),
]


def test_imputation_falls_back_from_route_to_month_and_is_idempotent(spark, tmp_path):
    trips = from_rows(spark, [raw for raw, _ in CASES], SCHEMA)
    for _ in range(2):
        write_imputed_trips(trips, str(tmp_path))
    expected = [(*raw[:2], *imputed) for raw, imputed in CASES]
    stored = spark.read.parquet(str(tmp_path))
    assert_same_rows(stored, expected)
    assert_same_rows(
        impute_values(stored), [(*row[:4], "own", "own") for row in expected]
    )


def test_column_without_valid_values_becomes_null(spark):
    trips = from_rows(spark, [(1, 2, 0.0, 2), (1, 2, float("nan"), 0)], SCHEMA)
    expected = [(1, 2, None, 2, "none", "own"), (1, 2, None, 2, "none", "route")]
    assert_same_rows(impute_values(trips), expected)

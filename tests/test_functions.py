"""Edge-case tests for column expressions."""

import re
import string
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareword.functions import clock, stats, text
from fareword.functions.labels import validate_bands, label_ranges
from fareword.sources.files import from_rows
from tests.support import rows


def evaluate(spark, column_fn, data_type: str, values: list) -> list:
    df = from_rows(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in rows(df.select(column_fn(F.col("value"))))]


def test_time_periods_are_half_open_intervals(spark):
    hours = [5, 6, 11, 12, 16, 17, 21, 22, None]
    expected = ["Late Night", *["Morning"] * 2, *["Afternoon"] * 2, *["Evening"] * 2]
    assert evaluate(spark, clock.time_period, "int", hours) == [
        *expected,
        *["Late Night"] * 2,
    ]


def test_null_weekday_uses_default_name(spark):
    assert evaluate(spark, clock.day_name, "int", [1, 7, None]) == [
        "Sunday",
        *["Saturday"] * 2,
    ]
    assert evaluate(spark, lambda day: clock.day_name(day, None), "int", [None]) == [
        None
    ]


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2019-01-01 00:00:00.900", "2019-01-01 00:01:00.100", 1),
        ("2019-03-10 01:30:00", "2019-03-10 03:30:00", 120),
        ("1969-12-31 23:59:00.500", "1970-01-01 00:00:00.500", 1),
        ("2019-01-01 00:00:30", "2019-01-01 00:00:00", -0.5),
    ],
)
def test_duration_truncates_wall_clock_timestamps_to_seconds(
    spark, start, end, minutes
):
    timestamps = [(datetime.fromisoformat(start), datetime.fromisoformat(end))]
    df = from_rows(spark, timestamps, "start timestamp_ntz, end timestamp_ntz")
    assert rows(df.select(clock.duration_minutes("start", "end"))) == [(minutes,)]


def test_hour_in_daylight_saving_gap_is_not_shifted(spark):
    def truncate_to_hour(timestamp):
        return clock.epoch_to_timestamp("HOUR", clock.epoch_hours(timestamp))

    in_gap = [datetime(2019, 3, 10, 2, 45)]
    assert evaluate(spark, truncate_to_hour, "timestamp_ntz", in_gap) == [
        datetime(2019, 3, 10, 2)
    ]


def test_month_range_includes_last_day():
    assert clock.DateRange.month(2024, 2).last == date(2024, 2, 29)
    assert len(clock.DateRange.month(2019, 12).days()) == 31


@pytest.mark.parametrize(
    "bands",
    [
        [("a", 0, 2), ("b", 1, 3)],
        [("a", 0, None), ("b", 5, 6)],
        [("a", 0, 1), ("a", 1, 2)],
        [("a", 1, 1)],
    ],
)
def test_invalid_bands_are_rejected(bands):
    with pytest.raises(ValueError):
        validate_bands(bands)


def test_values_between_bands_get_no_label(spark):
    bands = validate_bands([("far", 5, None), ("near", 0, 1)])
    labels = evaluate(
        spark, lambda value: label_ranges(value, bands), "double", [0, 1, 5, 1e9]
    )
    assert labels == ["near", None, "far", "far"]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 2), (2, 4), (3, 6), (None, 0), (9, None)], 1),
        ([(n, 0.1) for n in range(100)], None),
        ([(1, 5), (2, 5), (None, 6)], None),
        ([(1, 2)], None),
        ([], None),
    ],
)
def test_correlation_is_null_when_undefined(spark, pairs, expected):
    df = from_rows(spark, pairs, "x double, y double").repartition(7)
    [(actual,)] = rows(df.agg(stats.correlation(F.col("x"), F.col("y"))))
    assert actual == pytest.approx(expected)


def fit_plane(spark, points: list) -> tuple:
    df = from_rows(spark, points, "y double, a double, b double")
    return rows(df.agg(*stats.fit_two_predictor_ols("y", "a", "b").values()))[0]


def test_ols_matches_numpy_least_squares(spark):
    points = (
        np.random.default_rng(1).normal(size=(50, 3))
        @ [[1, 0, 0], [2, 1, 0], [3, 1, 1]]
        + 40
    )
    y = points[:, 0]
    design = np.c_[np.ones(50), points[:, 1:]]
    solution, (rss,), *_ = np.linalg.lstsq(design, y)
    assert fit_plane(spark, points.tolist()) == pytest.approx(
        (*solution, 1 - rss / 50 / y.var())
    )


def test_ols_handles_collinear_and_constant_columns(spark):
    assert (
        fit_plane(spark, [(n % 3, n * 0.1, n * 0.3 + 1) for n in range(9)])
        == (None,) * 4
    )
    assert fit_plane(spark, [(n, n % 3, 0.1) for n in range(9)]) == (None,) * 4
    assert fit_plane(spark, [(2, n, n % 3) for n in range(9)]) == pytest.approx(
        (2, 0, 0, None)
    )


def test_is_punctuation_matches_only_substrings_of_string_punctuation(spark):
    tokens = ["", ",", "()", string.punctuation, "--", "...", ")(", "end.", "«"]
    assert (
        evaluate(spark, text.is_punctuation, "string", tokens)
        == [True] * 4 + [False] * 5
    )


def test_strip_punctuation_preserves_word_interior(spark):
    accented = "e\N{COMBINING ACUTE ACCENT}"
    tokens = ["“half-way,”", "_1,500_", "don’t!", "...", f"{accented}.", "a\x85b\x85"]
    expected = ["half-way", "1,500", "don't", "", accented, "a\x85b"]
    assert evaluate(spark, text.strip_punctuation, "string", tokens) == expected


def test_regexes_handle_very_long_input(spark):
    token = "a" + "-" * 1_000_000 + "b"
    assert evaluate(
        spark, text.strip_punctuation, "string", [token + "." * 1_000_000]
    ) == [token]
    assert evaluate(spark, text.split_lines, "string", [token + "\n"]) == [[token]]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("aΣİß \t\r\n\x0b\x85", max_size=12), min_size=20, max_size=40))
def test_line_and_token_splitting_match_python(spark, texts):
    lines = [
        [line.decode() for line in content.encode().splitlines()] for content in texts
    ]
    tokens = [re.split(" ", content.lower()) for content in texts]
    assert evaluate(spark, text.split_lines, "string", texts) == lines
    assert (
        evaluate(spark, lambda line: text.split_tokens(F.lower(line)), "string", texts)
        == tokens
    )

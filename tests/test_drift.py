"""Tests for the two-sample Kolmogorov-Smirnov (KS) statistic against hand-computed cases."""

from pyspark.sql import functions as F

from fareword.operators.drift import compute_ks_statistics
from fareword.sources.files import from_rows
from tests.support import assert_same_rows


def compute_gaps(spark, before, after):
    dfs = (
        from_rows(spark, [(x,) for x in values], "x double")
        for values in (before, after)
    )
    return compute_ks_statistics(*dfs, {"x": F.col("x")})


def test_detects_variance_drift_with_equal_means(spark):
    result = compute_gaps(spark, [5, 5, 5, 5, None], [0, 0, 0, 20])
    assert_same_rows(result, [("x", 4, 4, 0.75, 0.0, 0.0, 0.75)])


def test_equal_cdf_gaps_tie_and_duplicating_rows_changes_only_the_count(spark):
    # The CDF gap is 1/3 at 1, 3 and 5, but in floating point 1 - 2/3 is the largest of the three.
    for copies in (1, 2):
        result = compute_gaps(spark, [1, 3, 5] * copies, [2, 4, 6])
        assert_same_rows(result, [("x", 3 * copies, 3, 1 / 3, 1.0, 1 / 3, 0.0)])


def test_negative_and_positive_zero_are_equal(spark):
    assert_same_rows(
        compute_gaps(spark, [-0.0, 1], [0.0, 1]), [("x", 2, 2, 0.0, 0.0, 0.5, 0.5)]
    )


def test_all_null_sample_returns_only_counts(spark):
    assert_same_rows(
        compute_gaps(spark, [None], [1, 2]), [("x", 0, 2, None, None, None, None)]
    )

"""Measure distribution drift with the exact two-sample Kolmogorov-Smirnov (KS) statistic.

Value counts are computed first, then summed cumulatively over range partitions. Each table is read
once, and neither skewed nor high-cardinality values can overload a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareword.operators.ordering import compute_running_totals

_SIDES = ("before", "after")

# The product of two row counts can overflow 64 bits; decimal arithmetic keeps it exact.
_COUNT_TYPE = "decimal(18, 0)"


def compute_ks_statistics(
    before: DataFrame, after: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Return one row per ``measure`` with the KS statistic between the two DataFrames.

    ``n_before`` and ``n_after`` count the non-null values. ``max_gap`` is the largest difference
    between the empirical CDFs, ``gap_at`` is the smallest value where it occurs, and
    ``share_before`` and ``share_after`` are the CDFs at that value. These four columns are null if
    either side has no values. Differences are compared as exact fractions.
    """
    weights = {
        f"{side}_{measure_index}": F.when(
            F.col("place") == measure_index, F.col(side)
        ).otherwise(0)
        for measure_index in range(len(measures))
        for side in _SIDES
    }
    histogram = _build_histogram(before, after, measures)
    cumulative_counts, totals = compute_running_totals(
        histogram, ["place", "value"], weights
    )
    ks_stats = (
        _ks_statistic(name, measure_index, totals)
        for measure_index, name in enumerate(measures)
    )
    return cumulative_counts.agg(F.array(*ks_stats).alias("gaps")).select(
        F.inline("gaps")
    )


def _build_histogram(
    before: DataFrame, after: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Count occurrences on each side, grouped by measure index (``place``) and ``value``."""
    values = F.array(*(value.cast("double") for value in measures.values()))
    before_values, after_values = (
        df.select(
            F.posexplode(values).alias("place", "value"), F.lit(side).alias("side")
        )
        for side, df in zip(_SIDES, (before, after), strict=True)
    )
    counts = (F.count_if(F.col("side") == side).alias(side) for side in _SIDES)
    non_null_values = before_values.union(after_values).where(
        F.col("value").isNotNull()
    )
    return non_null_values.groupBy("place", "value").agg(*counts)


def _ks_statistic(name: str, measure_index: int, totals: Mapping[str, int]) -> Column:
    """Build the aggregate expression that computes one measure's result from cumulative counts."""
    n_before, n_after = (
        F.lit(totals[f"{side}_{measure_index}"]).cast("long") for side in _SIDES
    )
    cum_before, cum_after = (F.col(f"{side}_{measure_index}") for side in _SIDES)
    scaled_gap = F.abs(
        _multiply_as_decimal(cum_before, n_after)
        - _multiply_as_decimal(cum_after, n_before)
    )
    point = F.struct(
        (-scaled_gap).alias("key"),
        "value",
        cum_before.alias("before"),
        cum_after.alias("after"),
    )
    max_gap_point = F.min(
        F.when(
            (F.col("place") == measure_index) & (n_before > 0) & (n_after > 0), point
        )
    )
    denominator = _multiply_as_decimal(n_before, n_after).cast("double")
    return F.struct(
        F.lit(name).alias("measure"),
        n_before.alias("n_before"),
        n_after.alias("n_after"),
        F.try_divide(F.abs(max_gap_point["key"]).cast("double"), denominator).alias(
            "max_gap"
        ),
        max_gap_point["value"].alias("gap_at"),
        F.try_divide(max_gap_point["before"], n_before).alias("share_before"),
        F.try_divide(max_gap_point["after"], n_after).alias("share_after"),
    )


def _multiply_as_decimal(left: Column, right: Column) -> Column:
    return left.cast(_COUNT_TYPE) * right.cast(_COUNT_TYPE)

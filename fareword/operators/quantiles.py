"""Exact per-group quantiles that scale to groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module builds
a histogram first and splits it into evenly sized range slices, so a large group spans several.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareword.operators.joins import null_safe_join
from fareword.operators.ordering import SLICE_COLUMN, with_range_slices


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the non-null count ``n`` and one column per named quantile for each group.

    Quantile ``p`` is at position ``p * (n - 1)`` of the sorted values, linearly interpolated
    between adjacent values.
    """
    histogram = _build_sliced_histogram(df, by, value_col)
    quantile_aggs = (_quantile(p).alias(name) for name, p in quantiles.items())
    return (
        _with_cumulative_counts(histogram, by)
        .groupBy(*by)
        .agg(F.max("_n").alias("n"), *quantile_aggs)
    )


def lower_medians(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``median``, ignoring nulls. Even counts use the lower middle value."""
    median = _value_at(F.floor((F.col("_n") - 1) / 2)).alias("median")
    return (
        _with_cumulative_counts(_build_sliced_histogram(df, by, value_col), by)
        .groupBy(*by)
        .agg(median)
    )


def count_iqr_outliers(
    df: DataFrame, by: Sequence[str], value_col: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Count the values more than ``iqr_multiplier * (q3 - q1)`` outside each group's quartiles.

    Returns ``n``, the quartiles ``q1`` and ``q3``, and the outlier counts ``below`` and ``above``.
    """
    histogram = _build_sliced_histogram(df, by, value_col)
    quartiles = (
        _with_cumulative_counts(histogram, by)
        .groupBy(*by)
        .agg(
            _quantile(0.25).alias("q1"),
            _quantile(0.75).alias("q3"),
            F.sequence(F.min(SLICE_COLUMN), F.max(SLICE_COLUMN)).alias(SLICE_COLUMN),
        )
        .withColumn(SLICE_COLUMN, F.explode(SLICE_COLUMN))
    )
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_count")).otherwise(0))

    return (
        null_safe_join(histogram, quartiles, [*by, SLICE_COLUMN])
        .groupBy(*by)
        .agg(
            F.sum("_count").alias("n"),
            F.max("q1").alias("q1"),
            F.max("q3").alias("q3"),
            count_where(F.col("_value") < F.col("q1") - margin).alias("below"),
            count_where(F.col("_value") > F.col("q3") + margin).alias("above"),
        )
    )


def _build_sliced_histogram(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    histogram = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*by, F.col(value_col).alias("_value"))
        .agg(F.count("*").alias("_count"))
    )
    return with_range_slices(histogram, [*by, "_value"])


def _with_cumulative_counts(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the group size ``_n`` and the inclusive cumulative count ``_end`` within the group.

    Each slice of a group starts with an extra offset row that has a null value and carries the
    group size and the total count of the group's preceding slices.
    """
    group_window = Window.partitionBy(*by)
    slice_offsets = (
        histogram.groupBy(*by, SLICE_COLUMN)
        .agg(F.sum("_count").alias("_size"))
        .select(
            *by,
            SLICE_COLUMN,
            (
                F.sum("_size").over(group_window.orderBy(SLICE_COLUMN)) - F.col("_size")
            ).alias("_count"),
            F.sum("_size").over(group_window).alias("_n"),
        )
    )
    slice_window = Window.partitionBy(*by, SLICE_COLUMN).orderBy(
        F.asc_nulls_first("_value")
    )
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    return histogram.unionByName(slice_offsets, allowMissingColumns=True).withColumns(
        {
            "_n": F.max("_n").over(running_window),
            "_end": F.sum("_count").over(running_window),
        }
    )


def _value_at(position: Column) -> Column:
    return F.min(F.when(F.col("_end") > position, F.col("_value")))


def _quantile(p: float) -> Column:
    position = (F.col("_n") - 1) * p
    lower = _value_at(F.floor(position))
    upper = _value_at(F.ceil(position))
    return (lower + (upper - lower) * F.max(position % 1)).cast("double")

"""Sigma clipping: iteratively remove each group's outliers until none remain."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.limits import GROUP_ROWS
from fareword.operators.joins import lookup_join
from fareword.sources.scratch import checkpoint

_RESULT_SCHEMA = "kept bigint, dropped bigint, passes int, mean double, max double"


def sigma_clip(
    df: DataFrame,
    group_col: str,
    value_col: str,
    sigmas: float = 3.0,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Iteratively drop each group's outliers until a pass drops nothing.

    An outlier is more than ``sigmas`` population standard deviations plus ``tolerance`` from the
    mean of the remaining values. Returns the ``kept`` and ``dropped`` counts, the number of
    ``passes`` that dropped values, and the ``mean`` and ``max`` of the remaining values. Rows with
    a null group or value are ignored.

    Passes operate on value counts. Groups with few enough distinct values are clipped in a single
    task; larger groups use a distributed aggregation for each pass.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping within one standard deviation could drop every value"
        )
    histogram = checkpoint(
        df.dropna(subset=[group_col, value_col])
        .groupBy(group_col, F.col(value_col).cast("double").alias("value"))
        .agg(F.count("*").alias("n"))
    )
    distinct_counts = histogram.groupBy(group_col).count()
    large_keys = distinct_counts.where(
        F.col("count") > GROUP_ROWS.of(df.sparkSession)
    ).select(group_col)
    if large_keys.isEmpty():
        return _clip_within_tasks(histogram, group_col, sigmas, tolerance)

    large_keys = checkpoint(large_keys)
    small_groups = lookup_join(histogram, large_keys, [group_col], "left_anti")
    large_groups = lookup_join(histogram, large_keys, [group_col], "left_semi")
    return _clip_within_tasks(small_groups, group_col, sigmas, tolerance).unionByName(
        _clip_across_tasks(checkpoint(large_groups), group_col, sigmas, tolerance)
    )


def _clip_within_tasks(
    histogram: DataFrame, group_col: str, sigmas: float, tolerance: float
) -> DataFrame:
    # Nested so that it is pickled by value and executors don't need this package installed.
    def clip_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        values = group["value"].to_numpy()
        counts = group["n"].to_numpy()
        total, passes = counts.sum(), 0
        while True:
            mean = np.average(values, weights=counts)
            deviations = np.abs(values - mean)
            is_inlier = (
                deviations
                <= sigmas * np.sqrt(np.average(deviations**2, weights=counts))
                + tolerance
            )
            if is_inlier.all():
                break
            values = values[is_inlier]
            counts = counts[is_inlier]
            passes = passes + 1
        return pa.table(
            {
                group_col: group[group_col][:1],
                "kept": [counts.sum()],
                "dropped": [total - counts.sum()],
                "passes": pa.array([passes], pa.int32()),
                "mean": [mean],
                "max": values[-1:],
            }
        )

    key_type = dict(histogram.dtypes)[group_col]
    return histogram.groupBy(group_col).applyInArrow(
        clip_group, f"`{group_col}` {key_type}, {_RESULT_SCHEMA}"
    )


def _clip_across_tasks(
    histogram: DataFrame, group_col: str, sigmas: float, tolerance: float
) -> DataFrame:
    value, n = F.col("value"), F.col("n")

    def weighted_mean(expr):
        return F.sum(expr * n) / F.sum(n)

    def compute_stats(df: DataFrame, *extra_aggs) -> DataFrame:
        aggs = (F.sum(n).alias("kept"), weighted_mean(value).alias("mean"))
        return checkpoint(
            df.groupBy(group_col).agg(*aggs, F.max(value).alias("max"), *extra_aggs)
        )

    stats = compute_stats(histogram, F.sum(n).alias("total"), F.lit(0).alias("passes"))
    deviation = F.abs(value - F.col("mean"))
    passes = 0
    while not stats.where(F.col("passes") == passes).isEmpty():
        max_deviation = (
            F.sqrt(weighted_mean(deviation * deviation)) * sigmas + tolerance
        ).alias("reach")
        thresholds = checkpoint(
            lookup_join(histogram, stats, [group_col])
            .groupBy(*stats.columns)
            .agg(max_deviation)
        )
        inliers = checkpoint(
            lookup_join(histogram, thresholds, [group_col]).where(
                deviation <= F.col("reach")
            )
        )
        dropped_any = (F.sum(n) < F.max("kept")).cast("int")
        stats = compute_stats(
            inliers,
            F.max("total").alias("total"),
            (F.max("passes") + dropped_any).alias("passes"),
        )
        histogram = inliers.select(group_col, value, n)
        passes = passes + 1

    dropped = (F.col("total") - F.col("kept")).alias("dropped")
    return stats.select(group_col, "kept", dropped, "passes", "mean", "max")

"""Approximate aggregates from mergeable sketches, for when exact results need a large shuffle."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**15 HyperLogLog registers give a standard error of 0.6%. Small sets use far less memory.
_REGISTER_BITS = 15

# Sketches from this many adjacent tasks are merged before the final merge.
_TASKS_PER_MERGE = 512

# A quantile sketch of size k has a rank error of about 1 / k. Allow for this multiple of it.
_QUANTILE_SAFETY_FACTOR = 10

# A frequent-items sketch tracking m items has a count error of at most this factor * total / m.
_TRACKING_ERROR = 3.5


def with_merge_group(df: DataFrame) -> DataFrame:
    """Add ``merge_group`` for two-stage aggregation, so no single task merges every sketch."""
    return df.withColumn(
        "merge_group", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    )


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate an integer or string column into a HyperLogLog sketch of its distinct values."""
    return F.hll_sketch_agg(column, _REGISTER_BITS)


def approximate_quantiles(
    df: DataFrame,
    measures: Mapping[str, Column],
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return the non-null count ``n`` and a quantile ``estimate`` per ``measure`` and ``percent``.

    The estimate is an input value within ``rank_error * n`` ranks of the true quantile. All
    measures are computed in one pass; a measure with no non-null values produces no rows.
    """
    sketch_size = math.ceil(_QUANTILE_SAFETY_FACTOR / rank_error)
    sketches = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n"),
            F.kll_sketch_agg_double(name, sketch_size).alias("sketch"),
        )
        for name in measures
    )
    values = df.select(
        *(value.cast("double").alias(name) for name, value in measures.items())
    )
    merged = (
        with_merge_group(values)
        .groupBy("merge_group")
        .agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .where(F.col("n") > 0)
        .groupBy("measure")
        .agg(
            F.sum("n").alias("n"),
            F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
    )
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.posexplode(F.kll_sketch_get_quantile_double("sketch", probabilities))
    return merged.select("measure", "n", estimates.alias("place", "estimate")).select(
        "measure",
        F.lit(list(percentiles))[F.col("place")].alias("percent"),
        "n",
        "estimate",
    )


def frequent_items(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find values with relative frequency at least ``min_support``, in one pass and bounded memory.

    Returns the value, the ``estimate`` of its count and the exact ``total`` of non-null values.
    There are no false negatives, and no value below ``min_support / 2`` is reported. Estimates are
    within ``total * min_support / 4`` of the true count.
    """
    max_error = min_support / 4
    max_tracked = math.ceil(_TRACKING_ERROR / max_error)
    max_reported = math.ceil(2 / min_support)
    partial_sketches = (
        with_merge_group(df.select(F.col(column).alias("item")).dropna())
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("summary"),
            F.count("*").alias("total"),
        )
    )
    # The grouping key is always true. Without one, Spark's merge fails on an empty partition.
    merged = partial_sketches.groupBy(F.col("total") > 0).agg(
        F.expr(f"approx_top_k_combine(summary, {max_tracked})").alias("summary"),
        F.sum("total").alias("total"),
    )
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(summary, {max_reported})")), "total"
        )
        .where(F.col("count") >= (min_support - max_error) * F.col("total"))
        .toDF(column, "estimate", "total")
    )

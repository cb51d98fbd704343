"""Count the intervals that cover each point."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compute_interval_coverage(
    df: DataFrame, start: Column, end: Column, loads: Mapping[str, Column], block: int
) -> DataFrame:
    """Count the ``intervals`` covering each integer ``point`` and sum each of their ``loads``.

    Each row covers the half-open interval ``[start, end)``. A sweep line avoids exploding rows into
    points: each row emits a positive delta at its start and a negative delta at its end, and the
    running sum of the deltas gives the coverage. Intervals are split at multiples of ``block`` so
    that blocks can be summed independently. Choose a ``block`` longer than a typical interval.
    """
    loads = {"intervals": F.lit(1), **loads}
    intervals = df.select(
        start.alias("_start"),
        end.alias("_end"),
        *(load.alias(name) for name, load in loads.items()),
    ).where(F.col("_start") < F.col("_end"))

    block_ids = F.sequence(
        F.floor(F.col("_start") / block), F.floor((F.col("_end") - 1) / block)
    )
    block_start = F.col("_block") * block

    def make_delta(point: Column, sign: int) -> Column:
        return F.struct(
            point.alias("point"), *((F.col(name) * sign).alias(name) for name in loads)
        )

    endpoint_deltas = F.array(
        make_delta(F.greatest("_start", block_start), 1),
        make_delta(F.least("_end", block_start + block), -1),
    )
    deltas = (
        intervals.withColumn("_block", F.explode(block_ids))
        .select("_block", F.inline(endpoint_deltas))
        .groupBy("_block", "point")
        .agg(*(F.sum(name).alias(name) for name in loads))
    )

    block_window = Window.partitionBy("_block").orderBy("point")
    running_totals = deltas.select(
        "point",
        F.lead("point").over(block_window).alias("_next"),
        *(F.sum(name).over(block_window).alias(name) for name in loads),
    )
    points = F.explode(F.sequence("point", F.col("_next") - 1)).alias("point")
    return running_totals.where(F.col("intervals") > 0).select(points, *loads)

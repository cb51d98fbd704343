"""Row numbers, running totals and adjacent pairs over ordered data too large for one task.

A window function sends each window partition through a single task, however large. These operators
split the data into range slices, process each independently, then fix up the slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareword.limits import GROUP_ROWS
from fareword.sources.scratch import stage

SLICE_COLUMN = "_slice"

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def with_row_id(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique row ID. Needs no shuffle, but IDs may change between runs."""
    return df.withColumn(output_col, F.monotonically_increasing_id())


def with_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` into roughly equal slices and add their index as ``_slice``.

    The result is materialized because Spark resamples the range boundaries on every evaluation.
    """
    return stage(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, F.spark_partition_id())
    )


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    store: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Add consecutive, one-based row numbers sorted by ``order``, using a single shuffle.

    Pass ``checkpoint`` as ``store`` to also preserve the sort order in the result.
    """
    # Break ties by input partition ID so that a large run of equal rows can span several slices.
    ordered = df.withColumn("_source", F.spark_partition_id()).orderBy(
        *order, "_source"
    )
    local_row_number = (
        F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK) + 1
    )
    sliced = store(
        ordered.withColumns(
            {SLICE_COLUMN: F.spark_partition_id(), output_col: local_row_number}
        ).drop("_source")
    )
    offsets = _collect_slice_offsets(sliced, {output_col: F.lit(1)})[output_col]
    return sliced.withColumn(
        output_col, F.col(output_col) + _lookup_by_slice(offsets)
    ).drop(SLICE_COLUMN)


def compute_running_totals(
    df: DataFrame, order: Sequence[Column | str], weights: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add the running sum of each integer weight, sorted by ``order``, which must have no ties.

    Also returns the grand total of each weight.
    """
    sliced = with_range_slices(df, order)
    offsets = _collect_slice_offsets(sliced, weights)
    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(weight).over(running_window) + _lookup_by_slice(offsets[name])
        for name, weight in weights.items()
    }
    return sliced.withColumns(running_sums).drop(SLICE_COLUMN), {
        name: offsets[name][-1] for name in weights
    }


def pair_adjacent_runs(runs: DataFrame, group_col: str, span: int) -> DataFrame:
    """Pair the ``tail`` of each run with the ``head`` of the next run in its group.

    ``runs`` has the columns ``group_col``, ``place``, ``head`` and ``tail``. ``place`` holds integer
    positions that are unique within a group and at most ``span`` apart. Runs are paired within
    blocks of adjacent positions, then each block is merged into one run, recursively, until a group
    fits in one task.
    """
    block_bits = max(GROUP_ROWS.of(runs.sparkSession).bit_length() - 1, 2)

    def pair_within_groups(df: DataFrame, *keys: str) -> DataFrame:
        previous_tail = F.lag("tail").over(Window.partitionBy(*keys).orderBy("place"))
        return df.select(previous_tail.alias("tail"), "head").where(
            F.col("tail").isNotNull()
        )

    if span < 1 << block_bits:
        return pair_within_groups(runs, group_col)

    blocks = runs.withColumn("block", F.shiftright("place", block_bits)).repartition(
        group_col, "block"
    )
    merged = (
        blocks.groupBy(group_col, "block")
        .agg(
            F.min_by("head", "place").alias("head"),
            F.max_by("tail", "place").alias("tail"),
        )
        .withColumnRenamed("block", "place")
    )
    return pair_within_groups(blocks, group_col, "block").union(
        pair_adjacent_runs(merged, group_col, (span >> block_bits) + 1)
    )


def _collect_slice_offsets(
    sliced: DataFrame, weights: Mapping[str, Column]
) -> dict[str, list[int]]:
    """Return each weight's exclusive prefix sums by slice, followed by its grand total.

    Collects one row per slice to the driver.
    """
    sums = (F.sum(weight).alias(name) for name, weight in weights.items())
    slice_totals = {
        row[SLICE_COLUMN]: row
        for row in sliced.groupBy(SLICE_COLUMN).agg(*sums).collect()
    }
    slice_ids = range(max(slice_totals, default=0) + 1)
    return {
        name: list(
            accumulate(
                (slice_totals[i][name] if i in slice_totals else 0 for i in slice_ids),
                initial=0,
            )
        )
        for name in weights
    }


def _lookup_by_slice(values: list[int]) -> Column:
    return F.lit(np.array(values, dtype=np.int64))[F.col(SLICE_COLUMN)]

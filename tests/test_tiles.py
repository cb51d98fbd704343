"""Test that tiled matrix products are exact and shuffle far less data than the full matrix."""

from contextlib import ExitStack

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareword.limits import TILE_ENTRIES
from fareword.operators.factors import compute_rotated_factors
from fareword.operators.tiles import TiledMatrix
from fareword.sources.files import from_rows
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    logged_events,
    rows,
    settings,
)

ENTRY_SCHEMA = "row long, column string, value double"


def gram_times(spark, entries: list[tuple], vectors: list[tuple]) -> list[tuple]:
    vectors_df = from_rows(spark, vectors, "row long, x double, y double")
    with ExitStack() as stack:
        matrix = TiledMatrix(from_rows(spark, entries, ENTRY_SCHEMA), stack)
        return rows(matrix.gram_times(vectors_df, ["x", "y"]))


@pytest.mark.parametrize("tile_entries", [100, TILE_ENTRIES.default])
def test_gram_product_is_exact_regardless_of_tile_size(spark, tile_entries):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 50)) * (rng.random((30, 50)) < 0.3)
    vectors = rng.normal(size=(30, 2))
    entries = [
        (row, str(column), float(x)) for (row, column), x in np.ndenumerate(matrix) if x
    ]
    with settings(spark, {TILE_ENTRIES.key: str(tile_entries)}):
        actual = gram_times(
            spark, entries, [(n, *xy) for n, xy in enumerate(vectors.tolist())]
        )
    expected = matrix @ matrix.T @ vectors
    assert_same_rows(actual, [(n, *xy) for n, xy in enumerate(expected.tolist())])


def test_gram_product_sums_duplicate_entries_and_ignores_nulls(spark):
    entries = [(1, "a", 1.0), (1, "a", 1.0), (2, "a", 3.0), (2, "b", None)]
    entries += [(None, "a", 5.0), (1, None, 7.0), (3, None, 9.0)]
    vectors = [(1, 1.0, None), (2, 10.0, 1.0), (3, 1.0, 1.0), (None, 1.0, 1.0)]
    assert_same_rows(
        gram_times(spark, entries, vectors), [(1, 64.0, 6.0), (2, 96.0, 9.0)]
    )


def test_dense_row_and_column_are_split_across_partitions(spark):
    entries = [
        entry for n in range(3000) for entry in ((0, str(n), 1.0), (n, "0", 1.0))
    ]
    with settings(spark, {TILE_ENTRIES.key: "1500"}), ExitStack() as stack:
        tiled_df = TiledMatrix(from_rows(spark, entries, ENTRY_SCHEMA), stack).entries
        partition_sizes = [
            size for _, size in rows(tiled_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 2000


def test_factorization_pass_shuffles_far_fewer_records_than_matrix_entries(
    spark, tmp_path
):
    dim = 400
    entries = spark.range(dim * dim).selectExpr(
        f"id div {dim} AS row", f"id % {dim} AS `column`", "hash(id) / 1e9 AS value"
    )

    def count_shuffle_records(num_passes: int) -> int:
        (log_dir := tmp_path / str(num_passes)).mkdir()
        with logged_events(spark, log_dir) as events, pytest.raises(ArithmeticError):
            compute_rotated_factors(entries, 2, max_passes=num_passes)
        tasks = (event["Task Metrics"] for event in events if "Task Metrics" in event)
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )

    with settings(spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "64"}):
        assert 0 < count_shuffle_records(2) - count_shuffle_records(1) < dim * dim / 8

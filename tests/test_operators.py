"""Test operators against reference implementations and on skewed data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareword.limits import BROADCAST_BYTES, GROUP_ROWS
from fareword.operators.clipping import sigma_clip
from fareword.operators.factors import compute_rotated_factors
from fareword.operators.intervals import compute_interval_coverage
from fareword.operators.joins import fits_broadcast, join_roles, lookup_join
from fareword.operators.ordering import (
    number_rows,
    compute_running_totals,
    pair_adjacent_runs,
)
from fareword.operators.quantiles import exact_quantiles, lower_medians
from fareword.operators.schemas import SchemaError, merge_schemas
from fareword.operators.words import StopList, count_words
from fareword.plans.people.ages import mean_ages
from fareword.sources.files import from_rows
from tests.support import LARGE_SCALE_SETTINGS, assert_same_rows, rows, settings


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    """Return 16,000 rows: half with key 0, a quarter with a null key, the rest over 100 keys."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 4 == 1, row_id % 400)
    return spark.range(16_000, numPartitions=16).withColumn("key", key)


def max_partition_size(df, partition_expr) -> int:
    return max(
        n
        for _, n in rows(
            df.select(partition_expr.alias("part")).groupBy("part").count()
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, skewed, how):
    lookup = from_rows(
        spark, [(0, "a"), (0, "b"), (5, "c"), (None, "d")], "key int, name string"
    )
    assert_same_rows(
        lookup_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_salted_join_splits_hot_keys(spark, as_if_huge, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        lookup = spark.range(400).select(
            F.col("id").alias("key"), F.col("id").alias("value")
        )
        joined = lookup_join(skewed, lookup, ["key"], "left")
        assert max_partition_size(joined, F.spark_partition_id()) < 16_000 / 6


def test_broadcast_threshold_is_measured_in_bytes(spark):
    with settings(spark, {BROADCAST_BYTES.key: "1000"}):
        assert fits_broadcast(from_rows(spark, [("x" * 900,), (None,)], "text string"))
        assert not fits_broadcast(from_rows(spark, [("x" * 1001,)], "text string"))
        assert not fits_broadcast(spark.range(100))


def test_join_roles_preserves_fact_columns_without_duplicate_names(spark):
    fact_df = from_rows(spark, [(9.5, 1, 2)], "fare double, start long, end long")
    dim_df = from_rows(
        spark, [(1, "Quay", "spare")], "id long, Name string, note string"
    )
    joined = join_roles(fact_df, dim_df, "id", ["Name"], {"from": "start", "to": "end"})
    assert joined.columns == ["fare", "start", "end", "from_name", "to_name"]
    assert rows(joined) == [(9.5, 1, 2, "Quay", None)]


def test_number_rows_splits_duplicate_keys_across_partitions(as_if_huge, skewed):
    numbered = number_rows(skewed.select("key"), [F.asc_nulls_last("key")], "place")
    keys, row_numbers = zip(
        *sorted(rows(numbered), key=lambda row: row[1]), strict=True
    )
    assert row_numbers == tuple(range(1, 16_001))
    assert keys == (*sorted(keys[:12_000]), *[None] * 4_000)
    assert max_partition_size(numbered, F.input_file_name()) < 16_000 / 4


def test_running_totals_accumulate_across_partitions(spark, as_if_huge):
    result, totals = compute_running_totals(
        spark.range(1000), [F.desc("id")], {"sum": F.col("id")}
    )
    assert sorted(rows(result)) == [(n, sum(range(n, 1000))) for n in range(1000)]
    assert totals == {"sum": sum(range(1000))}


def test_adjacent_runs_are_paired_across_blocks_but_not_groups(spark):
    positions = [-70, -1, 0, 3, 4, 15, 16, 300]
    runs = [
        (group, n, f"{group}<{n}", f"{group}>{n}") for group in "ab" for n in positions
    ]
    df = from_rows(spark, runs, "group string, place long, head string, tail string")
    expected = [
        (a[3], b[2]) for a, b in zip(runs, runs[1:], strict=False) if a[0] == b[0]
    ]
    with settings(spark, {GROUP_ROWS.key: "4"}):
        assert_same_rows(pair_adjacent_runs(df, "group", span=370), expected)


def test_quantiles_are_exact_for_groups_spanning_partitions(as_if_huge, skewed):
    df = skewed.select("key", (F.col("id") * F.col("id") % 9973).alias("value"))
    groups = {
        key: sorted(v)
        for key, v in rows(df.groupBy("key").agg(F.collect_list("value")))
    }
    quantiles = {"least": 0.0, "third": 1 / 3, "most": 1.0}
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", quantiles),
        [
            (key, len(v), *np.quantile(v, list(quantiles.values())))
            for key, v in groups.items()
        ],
    )
    assert_same_rows(
        lower_medians(df, ["key"], "value"),
        [(key, v[(len(v) - 1) // 2]) for key, v in groups.items()],
    )


@pytest.mark.parametrize("group_rows", ["1000", "10", "0"])
def test_sigma_clip_removes_outliers_iteratively(spark, group_rows):
    values = [("steps", v) for v in [*range(30), 1e3, 1e6, 1e12]] + [("flat", 0.1)] * 7
    df = from_rows(
        spark, [*values, ("flat", None), (None, 1)], "group string, value double"
    )
    with settings(spark, {GROUP_ROWS.key: group_rows}):
        clipped = sigma_clip(df, "group", "value")
    assert_same_rows(
        clipped, [("steps", 30, 3, 3, 14.5, 29), ("flat", 7, 0, 0, 0.1, 0.1)]
    )


def test_interval_coverage_handles_intervals_longer_than_a_block(spark):
    spans = [(-12, 9, 2), (0, 5, 1), (5, 6, 4), (7, 7, 8), (30, 20, 16), (20, 25, 32)]
    df = from_rows(spark, spans, "start long, end long, load long")
    loads = {
        n: [load for start, end, load in spans if start <= n < end]
        for n in range(-20, 40)
    }
    assert_same_rows(
        compute_interval_coverage(
            df, F.col("start"), F.col("end"), {"load": F.col("load")}, block=5
        ),
        [
            (point, len(active), sum(active))
            for point, active in loads.items()
            if active
        ],
    )


def test_factor_count_is_limited_by_matrix_rank(spark):
    entries = [(row, f"{row % 2}-{n}", 1.0 + row) for row in range(6) for n in range(5)]
    factors = compute_rotated_factors(
        from_rows(spark, entries, "row long, column string, value double"), 5
    )
    loadings = np.array([row[1] for row in sorted(rows(factors))])
    assert sorted(loadings[0]) == pytest.approx([0, 1], abs=1e-6)
    assert loadings == pytest.approx(
        np.array([loadings[0], loadings[0][::-1]] * 3), abs=1e-6
    )


def test_merge_schemas_widens_numeric_types_and_rejects_incompatible_types(spark):
    old = StructType.fromDDL("a int, Fee void, n long")
    new = StructType.fromDDL("N float, A long, fee double, z date")
    assert merge_schemas([old, new]) == StructType.fromDDL(
        "a long, Fee double, n double, z date"
    )
    with pytest.raises(SchemaError, match="a:int and a:string"):
        merge_schemas([old, StructType.fromDDL("a string")])


def test_default_stop_list_matches_whole_tokens(spark):
    lines = [
        "The cat  sat",
        "",
        "the Cat, the cat .",
        "() -- ... don't don’t",
        "a\tb will",
    ]
    counts = count_words(from_rows(spark, [(line,) for line in lines], "line string"))
    singletons = ["sat", "cat,", "--", "...", "don’t", "a\tb", "will"]
    assert dict(rows(StopList().clean(counts))) == {
        "cat": 2,
        **dict.fromkeys(singletons, 1),
    }


def test_mean_ages_accepts_in_memory_rows(spark):
    pairs = [("a", 20), ("b", 31), ("a", 25), ("c", None)]
    assert_same_rows(
        mean_ages(spark, pairs), [("a", 2, 22.5), ("b", 1, 31), ("c", 0, None)]
    )

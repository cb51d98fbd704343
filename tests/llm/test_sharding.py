"""Tests for rendezvous hashing: row distribution, rebalancing and slot assignment."""

import math

import pyarrow.parquet as pq
import pytest
import xxhash

from fareword.limits import DIRECT_SHARDS, GROUP_ROWS
from fareword.llm.sharding import (
    assign_shards,
    find_shard_moves,
    shard_for_key,
    write_shards,
)
from fareword.sources.scratch import stage
from tests.llm.corpus import edge_case_rows, make_documents_df, random_text
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    logged_events,
    settings,
    shuffled_bytes,
)

KEYS = 90_000


def expected_shard(key, weights):
    def score_shard(shard):
        hash_value = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), 42)
        if key is not None:
            hash_value = xxhash.xxh64_intdigest(str(key).encode(), hash_value)
        return -math.log(((hash_value >> 12) + 0.5) / 2**52) / weights[shard]

    return min(weights, key=score_shard)


def test_edge_case_rows_are_written_unchanged_with_contiguous_slots(spark, tmp_path):
    weights = {0: 1, 3: 2.5, 7: 1}
    docs = make_documents_df(
        spark, edge_case_rows() + [(99, "one key in most rows")] * 100
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        sharded_df = write_shards(docs, str(tmp_path / "shards"), weights)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs.drop("shard", "slot"))
    rows = (
        sharded_df.select("doc_id", "shard", "slot").orderBy("doc_id", "slot").collect()
    )
    assert all(row.shard == expected_shard(row.doc_id, weights) for row in rows)
    for shard in weights:
        slots = [row.slot for row in rows if row.shard == shard]
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {DIRECT_SHARDS.key: "0"},
        {GROUP_ROWS.key: "1"},
        {"spark.sql.sources.bucketing.maxBuckets": "2"},
    ],
    ids=["in place", "many shards", "large buckets", "shared buckets"],
)
def test_slots_are_ordered_by_key_then_input_order(spark, tmp_path, limits):
    weights = {0: 1, 3: 2.5, 7: 1}
    rows = (
        edge_case_rows()
        + [(99, random_text(3, seed)) for seed in range(100)]
        + edge_case_rows()
    )
    sorted_rows = sorted(rows, key=lambda row: -math.inf if row[0] is None else row[0])
    expected = [
        (*row, shard, slot)
        for shard in weights
        for slot, row in enumerate(
            row for row in sorted_rows if expected_shard(row[0], weights) == shard
        )
    ]
    with settings(spark, limits):
        sharded_df = write_shards(
            make_documents_df(spark, rows), str(tmp_path / "shards"), weights
        )
    assert_same_rows(sharded_df.select("doc_id", "text", "shard", "slot"), expected)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_text_is_not_shuffled_even_with_hot_key(spark, tmp_path):
    rows = [(n if n % 5 else 0, random_text(1000, n)) for n in range(500)]
    docs = stage(make_documents_df(spark, rows))
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast), logged_events(spark, tmp_path) as events:
        write_shards(docs, str(tmp_path / "shards"), 8)
    assert max(shuffled_bytes(events)) < sum(len(text) for _, text in rows) / 20


def test_writing_many_shards_avoids_small_files(spark, tmp_path):
    write_shards(
        spark.range(10_000, numPartitions=10), str(tmp_path / "shards"), 40, "id"
    )
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) < 2 * 40


def test_shard_sizes_are_proportional_to_weights(spark):
    shard = shard_for_key("id", {0: 1, 1: 2, 2: 6, 3: 0})
    counts = dict(spark.range(KEYS).groupBy(shard).count().collect())
    assert counts == pytest.approx({0: 10_000, 1: 20_000, 2: 60_000}, rel=0.03)


def test_adding_shard_moves_only_its_share_of_rows(spark):
    move_counts = dict(
        find_shard_moves(spark.range(KEYS), 8, 9, "id")
        .groupBy("to_shard")
        .count()
        .collect()
    )
    assert move_counts == pytest.approx({8: KEYS / 9}, rel=0.03)


def test_reducing_weight_moves_rows_only_from_that_shard(spark):
    moves_df = find_shard_moves(spark.range(KEYS), 3, {0: 1, 1: 0.5, 2: 1}, "id")
    assert [
        row.from_shard for row in moves_df.select("from_shard").distinct().collect()
    ] == [1]


def test_empty_input(spark, tmp_path):
    assert (
        write_shards(make_documents_df(spark, []), str(tmp_path / "shards"), 8).count()
        == 0
    )


@pytest.mark.parametrize("shards", [0, {0: 0}, {0: 1, 1: -1}, {0: math.nan}])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), shards)

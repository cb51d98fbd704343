"""Assign records to weighted shards by rendezvous hashing (Thaler and Ravishankar, 1998).

Each (shard, key) pair gets a hash score scaled by the shard's weight, and the key goes to the shard
with the lowest score. A score depends only on the key and that shard, so adding, removing or
reweighting a shard only moves records to or from that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareword.limits import DIRECT_SHARDS, GROUP_ROWS
from fareword.llm.common.workspace import dropping_shuffle_files
from fareword.operators.ordering import number_rows, with_row_id
from fareword.sources.buckets import BUCKET, bucketed_joins, stage_in_buckets

ShardSpec = int | Mapping[int, float]

# A task sorts one bucket while holding its slots, so together they should be much smaller than a
# partition.
_BUCKETS_PER_PARTITION = 4


def shard_for_key(key: Column | str, shards: ShardSpec) -> Column:
    """Return the shard for ``key``, which is cast to string so that its type doesn't matter.

    ``shards`` is either a count of equally weighted shards, numbered from 0, or a mapping from
    shard id to weight. A shard's expected share of the keys is proportional to its weight.
    """
    weights = _resolve_shard_weights(shards)
    shard_ids = list(weights)
    key_str = (F.col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(shard: Column, weight: Column) -> Column:
        # Scores are exponential with rate ``weight``, so a shard's probability of having the
        # lowest score is proportional to its weight.
        uniform = (F.shiftrightunsigned(F.xxhash64(shard, key_str), 12) + 0.5) / 2.0**52
        return F.struct((-F.log(uniform) / weight).alias("wait"), shard.alias("shard"))

    scores = F.zip_with(
        F.lit(shard_ids), F.lit([float(weights[i]) for i in shard_ids]), score_shard
    )
    return F.array_min(scores)["shard"]


def assign_shards(
    records: DataFrame, shards: ShardSpec, key: str = "doc_id", in_place: bool = False
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position in its shard ordered by ``key``.

    Assignment depends only on the key; other columns pass through, including nulls and text of any
    length. Existing ``shard`` or ``slot`` columns are overwritten. Rows with the same key,
    including duplicate rows, get consecutive slots in one shard. Null is a valid key and sorts
    first. Empty input returns an empty result.

    With ``in_place``, only the keys are sorted and their slots are joined back. This avoids
    shuffling the records, provided that the result is evaluated inside ``bucketed_joins``.
    """
    sharded = records.select(
        shard_for_key(key, shards).alias("shard"),
        F.col(key).alias("key"),
        F.struct("*").alias("record"),
    )
    slotted = (
        _with_slots_in_place(sharded, shards) if in_place else _with_slots(sharded)
    )
    record = (
        F.col("record")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot"))
    )
    return slotted.select(F.inline(F.array(record)))


def write_shards(
    records: DataFrame, path: str, shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Write ``assign_shards`` output to new ``shard=N`` Parquet partitions and read it back.

    Each file is sorted by slot. With up to ``DIRECT_SHARDS`` shards, each input partition writes
    one file per shard and only keys are shuffled. With more shards, those files would be too small.
    Materialize ``records`` first if it depends on expensive shuffles, because counting its
    partitions runs them again.
    """
    spark = records.sparkSession
    in_place = len(_resolve_shard_weights(shards)) <= DIRECT_SHARDS.of(spark)
    assigned = assign_shards(records, shards, key, in_place)
    with bucketed_joins(spark):
        assigned.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)
    return spark.read.schema(assigned.schema).parquet(path)


def find_shard_moves(
    records: DataFrame,
    old_shards: ShardSpec,
    new_shards: ShardSpec,
    key: str = "doc_id",
) -> DataFrame:
    """Return ``key``, ``from_shard`` and ``to_shard`` for the rows that resharding would move."""
    return records.select(
        key,
        shard_for_key(key, old_shards).alias("from_shard"),
        shard_for_key(key, new_shards).alias("to_shard"),
    ).where(F.col("from_shard") != F.col("to_shard"))


def _resolve_shard_weights(shards: ShardSpec) -> dict[int, float]:
    """Validate ``shards`` and return the positive weights by shard id."""
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not any(weights.values()) or not all(
        0 <= w < math.inf for w in weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one of them positive"
        )
    return {shard_id: weight for shard_id, weight in weights.items() if weight}


def _with_slots(sharded: DataFrame, *tiebreakers: str) -> DataFrame:
    # Number the whole table in slices rather than one shard per task, so shards can be any size.
    with dropping_shuffle_files(sharded.sparkSession):
        numbered = number_rows(sharded, ["shard", "key", *tiebreakers], "place")
    shard_offsets = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    slot = F.col("place") - F.col("first")
    return numbered.join(F.broadcast(shard_offsets), "shard").withColumn("slot", slot)


def _with_slots_in_place(sharded: DataFrame, shards: ShardSpec) -> DataFrame:
    """Stage each partition as a few buckets, number the keys, and join the slots back by bucket."""
    shard_ids = list(_resolve_shard_weights(shards))
    n_partitions = max(sharded.rdd.getNumPartitions(), 1)
    n_splits = min(len(shard_ids), _BUCKETS_PER_PARTITION)
    bucket = (
        F.spark_partition_id() * n_splits
        + F.array_position(F.lit(shard_ids), sharded.shard) % n_splits
    )
    # Materialized row ids are stable across task retries and keep equal keys in input order.
    staged = stage_in_buckets(
        with_row_id(sharded, "row"), bucket, n_partitions * n_splits
    )

    # A task holds the slots of its bucket in a hash table, which can't spill.
    max_bucket_rows = staged.groupBy(BUCKET).count().agg(F.max("count")).first()[0] or 0
    if max_bucket_rows > GROUP_ROWS.of(sharded.sparkSession):
        return _with_slots(staged, "row")

    # Keys compress so well that partitions sized by shuffle bytes would hold too many rows.
    keys = staged.drop("record").repartitionByRange(n_partitions, "shard", "key", "row")
    slots = _with_slots(keys, "row").select(BUCKET, "row", "slot")
    return staged.join(slots.hint("shuffle_hash"), [BUCKET, "row"])

"""Join a large, skewed fact table to a lookup table of any size.

A lookup is broadcast only if its estimated size is within the limit. Otherwise the join shuffles,
and each hot key is salted in proportion to its share of the rows. Detecting hot keys takes one
extra pass over the fact table's join keys.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fareword.limits import BROADCAST_BYTES
from fareword.sources.scratch import checkpoint

Joiner = Callable[[DataFrame, str], DataFrame]

_KEY_HASH = "_key_hash"
_PARTS = "_parts"
_SALT = "_salt"

# Approximate hash table overhead per row and per field, excluding string data.
_BYTES_PER_ROW, _BYTES_PER_FIELD = 32, 16

# Streaming keys can't be counted up front, so every key is salted into this many buckets.
_STREAM_SALT_BUCKETS = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast limit. Checkpoint it first if costly to compute."""
    row_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += F.coalesce(
                F.octet_length(df[field.name].cast("string")), F.lit(0)
            )
    total_bytes = df.agg(F.sum(row_bytes)).collect()[0][0] or 0
    return total_bytes <= BROADCAST_BYTES.of(df.sparkSession)


def find_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash of each key that has more rows than an average shuffle partition.

    ``_parts`` is the number of such partitions the key would fill. There are fewer hot keys than
    partitions, so the result is bounded regardless of the size of ``facts``.
    """
    return _select_oversized_keys(
        facts.groupBy(F.xxhash64(*on).alias(_KEY_HASH)).count()
    )


def _select_oversized_keys(key_counts: DataFrame) -> DataFrame:
    n_partitions = int(key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = F.ceil(
        F.col("count") / key_counts.agg(F.sum("count")).scalar() * n_partitions
    )
    return key_counts.select(_KEY_HASH, n_buckets.cast("int").alias(_PARTS)).where(
        F.col(_PARTS) > 1
    )


def make_joiner(
    facts: DataFrame, on: Sequence[str], broadcast: bool, keys: DataFrame | None = None
) -> Joiner:
    """Return a function that takes a lookup and a join type and joins ``facts`` to that lookup.

    Reusing the joiner saves work in iterative jobs, where the lookup's values change but its size
    doesn't. ``keys`` is an optional DataFrame with the same hot keys that is cheaper to scan.
    """
    on = list(on)
    if broadcast:
        return lambda lookup, how: facts.join(F.broadcast(lookup), on, how)
    if facts.isStreaming:
        return _make_salted_joiner(facts, on, F.lit(_STREAM_SALT_BUCKETS))
    keys = facts if keys is None else keys
    return _make_salted_joiner(
        facts, on, _salt_bucket_count(find_hot_keys(keys, on), keys, on)
    )


def make_cached_joiner(
    facts: DataFrame, on: Sequence[str], broadcast: bool, exit_stack: ExitStack
) -> Joiner:
    """Like ``make_joiner``, but shuffle ``facts`` at most once.

    The shuffled rows stay cached until ``exit_stack`` closes.
    """
    if broadcast:
        return make_joiner(facts, on, broadcast)

    def repartition_and_cache(df: DataFrame, keys: list[str]) -> DataFrame:
        df = df.repartition(*keys).sortWithinPartitions(*keys).persist()
        exit_stack.callback(df.unpersist)
        return df

    return _make_salted_joiner(
        facts,
        on,
        _salt_bucket_count(find_hot_keys(facts, on), facts, on),
        repartition_and_cache,
    )


def summary_join(
    facts: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join a materialized ``summary``, with one row per key, back to ``facts``.

    ``size`` names the column holding each group's row count, so hot keys can be salted without
    another pass over ``facts``.
    """
    hot_keys = _select_oversized_keys(
        summary.select(F.xxhash64(*on).alias(_KEY_HASH), F.col(size).alias("count"))
    )
    return _make_salted_joiner(facts, on, _salt_bucket_count(hot_keys, summary, on))(
        summary, how
    )


def _make_salted_joiner(
    facts: DataFrame,
    on: Sequence[str],
    n_buckets: Column,
    prepare_facts: Callable[[DataFrame, list[str]], DataFrame] = lambda df, keys: df,
) -> Joiner:
    # Salting by input partition ID spreads even exact duplicates and is stable across task retries.
    salted = prepare_facts(
        facts.withColumn(_SALT, F.spark_partition_id() % n_buckets), [*on, _SALT]
    )

    def join(lookup: DataFrame, how: str) -> DataFrame:
        replicated_lookup = lookup.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        return salted.join(replicated_lookup, [*on, _SALT], how).drop(_SALT)

    return join


def _salt_bucket_count(
    hot_keys: DataFrame, source_df: DataFrame, on: Sequence[str]
) -> Column:
    """Return the number of salt buckets for a row's key, usable on either side of the join."""
    bucket_counts = dict(hot_keys.collect())
    if not bucket_counts:
        return F.lit(1)
    # Equal numbers of different types hash differently, so cast both sides to source_df's key types.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(dtype) for key, dtype in source_df.select(*on).dtypes)
    )
    hashes = np.array(list(bucket_counts), np.int64)
    counts = np.array(list(bucket_counts.values()), np.int32)
    count_by_hash = F.map_from_arrays(F.lit(hashes), F.lit(counts))
    return F.when(
        key_hash.isin(list(bucket_counts)), count_by_hash[key_hash]
    ).otherwise(1)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup``, broadcasting the lookup if it fits and salting otherwise.

    Supports ``inner``, ``left``, ``left_semi`` and ``left_anti`` joins.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join can't be {how!r}")
    return make_joiner(facts, on, fits_broadcast(lookup))(lookup, how)


def prefilter(df: DataFrame, filter_keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop rows whose key is definitely not in ``filter_keys``, using a broadcast semi-join.

    This is a best-effort optimization to shrink a later shuffle: non-matching rows may remain, and
    nothing is filtered if there are too many keys to broadcast. Key types must be the same on both
    sides, and null keys match each other.

    ``filter_keys`` is scanned at most once, and the scan stops early if it proves too large.
    """
    max_keys = max(BROADCAST_BYTES.of(df.sparkSession), 0) // (
        _BYTES_PER_ROW + _BYTES_PER_FIELD
    )
    hashes = filter_keys.select(F.xxhash64(*on).alias(_KEY_HASH)).persist()
    try:
        if hashes.offset(max_keys).take(1):
            return df
        broadcast_hashes = F.broadcast(checkpoint(hashes))
    finally:
        hashes.unpersist()
    return df.join(broadcast_hashes, F.xxhash64(*on) == F.col(_KEY_HASH), "left_semi")


def alias_lookup_for_role(
    lookup: DataFrame, key: str, attributes: Sequence[str], role: str, role_key: str
) -> DataFrame:
    """Select ``key`` as ``role_key`` and each lowercased attribute as ``<role>_<attribute>``."""
    aliased_cols = (F.col(name).alias(f"{role}_{name.lower()}") for name in attributes)
    return lookup.select(F.col(key).alias(role_key), *aliased_cols)


def join_roles(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    attributes: Sequence[str],
    roles: Mapping[str, str],
) -> DataFrame:
    """Left-join a role-playing dimension once per role; ``roles`` maps each to its foreign key.

    Preserves all columns of ``facts`` in order. Duplicate lookup keys produce duplicate fact rows.
    """
    broadcast = fits_broadcast(lookup.select(key, *attributes))
    joined = facts
    for role, role_key in roles.items():
        role_lookup = alias_lookup_for_role(lookup, key, attributes, role, role_key)
        join = make_joiner(joined, [role_key], broadcast, keys=facts)
        joined = join(role_lookup, "left").select(
            *joined.columns, *role_lookup.columns[1:]
        )
    return joined


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join with null-safe equality, so null keys match as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in on}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition).drop(
        *right_aliases.values()
    )

"""Exact verification of Jaccard join candidates, with skew handling for hot trie nodes.

Shingle sets that tend to share nodes are assigned to *groups*, and groups are split into blocks of
bounded size. Two blocks whose groups share a node form a *tile*, whose similarities are computed in
a single task. Two sets are *linked* if their similarity meets the threshold.

Sets in a hot node are flagged ``crowded``, and most of their pairs are resolved without being
enumerated:

- Prefix filtering: linked sets share one of their rarest shingles (Bayardo, Ma and Srikant, 2007).
  These replace the trie nodes, separating documents that only share a frequent passage.
- Each set is compared with its cluster's center, the most typical set. By the triangle inequality,
  all *core* sets (those close to the center) are linked, so one sum gives their link counts.
- *Loose* sets have so many unique shingles that no two of them can be linked.

These rules are exact, and every pair they leave unresolved is verified in a tile.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareword.llm.common.documents import DOC_KEY, DOC_KEY_SCHEMA
from fareword.llm.common.tasks import (
    Batches,
    Columns,
    slice_batches,
    align_batches_by_key,
    map_partitions,
)
from fareword.llm.common.workspace import Materializer
from fareword.llm.kernels.overlap import jaccard_matrix, label_connected_components
from fareword.llm.kernels.ragged import Ragged, run_offsets
from fareword.operators.joins import summary_join

PLACEMENT_SCHEMA = f"{DOC_KEY_SCHEMA}, crowded boolean, home long, nodes array<long>"

# A trie node with more sets than this is considered hot.
_HOT_NODE_THRESHOLD = 64

_CORE, _OPEN, _LOOSE = "core", "open", "loose"

# Target shingles per block. Each set adds a fixed overhead, which also bounds the sets per block.
_BLOCK_SHINGLES, _SHINGLES_PER_SET = 1 << 18, 256

# Pre-aggregate in buckets of about this size, so a frequent shingle is shuffled once per bucket.
_SHINGLES_PER_BUCKET = 1 << 16


def places(leaves: DataFrame, store: Materializer) -> DataFrame:
    """Return a ``PLACEMENT_SCHEMA`` row for each set that shares a leaf node with another set.

    ``leaves`` has ``(DOC_KEY, node)`` rows. In the result, ``nodes`` lists the shared nodes with at
    least one set that is not ``crowded``, and ``home`` is the largest of them.
    """
    node_sizes = leaves.groupBy("node").agg(F.count("*").alias("members"))
    n_members = F.col("members")
    is_hot = F.col("crowded")
    shared_leaves = summary_join(
        leaves, store(node_sizes.where(n_members > 1)), ["node"], "members"
    )
    shared_leaves = shared_leaves.withColumn(
        "crowded",
        F.max(n_members).over(Window.partitionBy(DOC_KEY)) > _HOT_NODE_THRESHOLD,
    )
    # Salt hot nodes: all their sets are already flagged, so they don't need to be co-located.
    node_window = Window.partitionBy(
        "node", F.when(n_members > _HOT_NODE_THRESHOLD, F.xxhash64(*DOC_KEY))
    )
    node = F.when(~F.min(is_hot).over(node_window), F.col("node"))
    return (
        shared_leaves.withColumn("node", node)
        .groupBy(*DOC_KEY, is_hot)
        .agg(
            F.max_by(
                "node", F.struct(F.col("node").isNotNull(), n_members, "node")
            ).alias("home"),
            F.collect_list("node").alias("nodes"),
        )
    )


def count_links(
    candidates: DataFrame, threshold: float, store: Materializer
) -> DataFrame:
    """Count links among ``places`` rows enriched with ``copies``, ``size`` and ``shingles``.

    Returns a spanning forest of ``vertex`` to ``root`` edges (both key structs) instead of all
    pairs. A vertex's ``links`` values sum to the total ``copies`` of its neighbors.
    """
    sets, groups = _group_candidates(candidates, threshold, store)
    tile_links = map_partitions(
        _tiles(sets, groups, store, within_cores=False),
        partial(_count_links_in_tiles, threshold=threshold),
        f"vertex struct<{DOC_KEY_SCHEMA}>, root struct<{DOC_KEY_SCHEMA}>, links long",
    )
    core_sets = sets.where(F.col("kind") == _CORE)
    return tile_links.union(
        core_sets.select(F.struct(*DOC_KEY), "first", F.col("rows") - F.col("copies"))
    )


def list_links(
    candidates: DataFrame, threshold: float, store: Materializer
) -> DataFrame:
    """List the links ``count_links`` counts: ``left``, ``right`` (larger id) and ``jaccard``."""
    return map_partitions(
        _tiles(
            *_group_candidates(candidates, threshold, store), store, within_cores=True
        ),
        partial(_list_links_in_tiles, threshold=threshold),
        "left long, right long, jaccard double",
    )


def _group_candidates(
    candidates: DataFrame, threshold: float, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the sets joined with their ``group`` statistics, and the statistics themselves.

    A set in a hot node may appear twice. The row for its small nodes is still flagged ``crowded``,
    and pairs of such rows are skipped during verification.
    """
    sets = candidates.dropna(subset="home").withColumn("kind", F.lit(_OPEN))
    hot_sets = candidates.where("crowded")
    if n_buckets := hot_sets.agg(F.ceil(F.sum("size") / _SHINGLES_PER_BUCKET)).first()[
        0
    ]:
        pruned = _prune_unshared_shingles(hot_sets, n_buckets, threshold, store)
        sets = sets.unionByName(_group_by_centers(pruned, threshold, store))
    sets = sets.withColumn("group", F.xxhash64("home", "kind"))

    size, n_shared = F.col("size"), F.size("shingles")
    groups = store(
        sets.groupBy("group", "kind").agg(
            F.count("*").alias("sets"),
            F.sum("copies").alias("rows"),
            F.min(F.struct(*DOC_KEY)).alias("first"),
            F.ceil(F.sum(n_shared + _SHINGLES_PER_SET) / _BLOCK_SHINGLES).alias(
                "blocks"
            ),
            F.min(size).alias("smallest"),
            F.max(F.ceil(n_shared / threshold) - (size - n_shared)).alias(
                "largest_partner"
            ),
        )
    )
    return summary_join(sets, groups.drop("kind"), ["group"], "sets"), groups


def _prune_unshared_shingles(
    sets: DataFrame, n_buckets: int, threshold: float, store: Materializer
) -> DataFrame:
    """Drop ``shingles`` that occur in only one set, then drop sets with too few left to match.

    A set shares at least ``threshold * size`` shingles with any linked set, so their rarest common
    shingle must be in its prefix, ``rarest``.
    """
    bucket = F.pmod(F.xxhash64(*DOC_KEY), F.lit(n_buckets)).alias("lot")
    buckets = sets.select(bucket, *DOC_KEY, "copies", "size", "shingles").groupBy("lot")
    partial_counts = store(
        buckets.applyInArrow(_count_shingles, "lot long, node long, sets long")
    )
    doc_freqs = partial_counts.groupBy("node").agg(
        F.sum("sets").alias("holders"), F.count("*").alias("lots")
    )
    shared_counts = summary_join(
        partial_counts, store(doc_freqs.where("holders > 1")), ["node"], "lots"
    )
    schema = f"""{DOC_KEY_SCHEMA}, copies long, size int,
        shared array<struct<holders: long, node: long>>, typicality double"""
    prefix_length = (
        F.size("shared") - F.floor(F.col("size") * threshold).cast("int") + 1
    )
    return store(
        buckets.cogroup(shared_counts.select("lot", "node", "holders").groupBy("lot"))
        .applyInArrow(_rank_shingles, schema)
        .where(prefix_length > 0)
        .withColumns(
            {
                "shingles": F.col("shared.node"),
                "rarest": F.slice("shared", 1, prefix_length),
            }
        )
        .drop("shared")
    )


def _count_shingles(lot: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        lot["shingles"].combine_chunks().flatten(), return_counts=True
    )
    return pa.table(
        {
            "lot": pa.repeat(lot["lot"][0], len(shingles)),
            "node": shingles,
            "sets": counts,
        }
    )


def _rank_shingles(lot: pa.Table, counted: pa.Table) -> pa.Table:
    """Sort each set's ``shared`` shingles rarest first and score its similarity to the centroid."""
    sets = Ragged.of_lists(lot["shingles"].combine_chunks())
    indices = pc.index_in(sets.values, counted["node"].combine_chunks())
    doc_freqs = counted["holders"].take(indices).fill_null(0).to_numpy()
    shared = sets.where(doc_freqs > 0)
    doc_freqs = doc_freqs[doc_freqs > 0]
    order = np.lexsort((shared.values, doc_freqs, shared.row_numbers()))
    ranked = pa.StructArray.from_arrays(
        [doc_freqs[order], shared.values[order]], ["holders", "node"]
    )
    typicality = np.bincount(shared.row_numbers(), doc_freqs, len(sets)) / np.sqrt(
        sets.lengths
    )
    return (
        lot.drop_columns(["lot", "shingles"])
        .append_column(
            "shared", pa.ListArray.from_arrays(shared.offsets.astype(np.int32), ranked)
        )
        .append_column("typicality", pa.array(typicality))
    )


def _group_by_centers(
    pruned: DataFrame, threshold: float, store: Materializer
) -> DataFrame:
    """Assign each set its prefix shingles (``nodes``), ``kind`` and grouping key (``home``)."""

    def shingle_priority(shingle: Column) -> Column:
        """Prefer the rarest shingle in the top frequency band, which most near-duplicates share."""
        doc_freq = shingle["holders"]
        node = shingle["node"].alias("node")
        return F.struct(F.floor(F.log2(doc_freq)), -doc_freq, node)

    # Propagate ``home`` through shared nodes to include near-duplicates that lack that shingle.
    labeled = pruned.withColumn(
        "home", F.array_max(F.transform("rarest", shingle_priority))
    )
    leaves = labeled.select(*DOC_KEY, "home", F.explode("rarest.node").alias("node"))
    nodes = leaves.groupBy("node").agg(
        F.max("home").alias("crowd"), F.count("*").alias("members")
    )
    cluster_assignments = (
        summary_join(
            leaves.drop("home"), store(nodes.where("members > 1")), ["node"], "members"
        )
        .groupBy(DOC_KEY)
        .agg(
            F.max("crowd")["node"].alias("crowd"), F.collect_list("node").alias("nodes")
        )
    )
    members = store(labeled.drop("rarest").join(cluster_assignments, DOC_KEY))
    center = F.max_by("shingles", F.struct("typicality", *DOC_KEY)).alias("centre")
    centers = store(members.groupBy("crowd").agg(center, F.count("*").alias("members")))

    size, n_shared = F.col("size"), F.size("shingles")

    def meets_threshold(distance: Column) -> Column:
        """Check whether two sets are linked if each contributes this proportion of differences."""
        return (size - distance) / (size + distance) >= threshold

    center_distance = (
        size + F.size("centre") - 2 * F.size(F.array_intersect("shingles", "centre"))
    )
    kind = F.when(meets_threshold(center_distance), _CORE).when(
        meets_threshold(size - n_shared), _OPEN
    )
    group_key = F.when(F.col("kind") == _CORE, F.col("crowd")).otherwise(
        F.col("home.node")
    )
    return store(
        summary_join(members, centers, ["crowd"], "members")
        .withColumns({"kind": kind.otherwise(_LOOSE), "crowded": F.lit(False)})
        .select(
            *DOC_KEY,
            "copies",
            "size",
            "shingles",
            "crowded",
            "nodes",
            "kind",
            group_key.alias("home"),
        )
    )


def _tiles(
    sets: DataFrame, groups: DataFrame, store: Materializer, within_cores: bool
) -> DataFrame:
    """Assign sets to tiles, sorted by ``tile`` and ``side``. Each pair is compared at most once."""
    group_nodes = sets.select("group", F.explode("nodes").alias("node")).distinct()
    pairs = (
        group_nodes.toDF("left_group", "node")
        .join(group_nodes.toDF("right_group", "node"), "node")
        .where(F.col("left_group") <= F.col("right_group"))
        .drop("node")
        .distinct()
    )
    for side in ("left", "right"):
        group_stats = groups.select("group", F.struct("*")).toDF(f"{side}_group", side)
        pairs = pairs.join(group_stats, f"{side}_group")

    left, right = F.col("left"), F.col("right")
    pairs = pairs.where(
        (left.largest_partner >= right.smallest)
        & (right.largest_partner >= left.smallest)
        & ((left.kind != _LOOSE) | (right.kind != _LOOSE))
        & ((left.kind != _CORE) | (left.group != right.group) | within_cores)
    )
    for side in ("left", "right"):
        block_indices = F.sequence(F.lit(0), F.col(side).blocks - 1)
        pairs = pairs.withColumn(f"{side}_block", F.explode(block_indices))
    block_keys = (
        F.xxhash64(f"{side}_group", f"{side}_block") for side in ("left", "right")
    )
    tiles = store(
        pairs.where(
            (left.group != right.group) | (F.col("left_block") <= F.col("right_block"))
        )
        .select(F.array_distinct(F.array(*block_keys)).alias("sides"))
        .withColumn("tile", F.monotonically_increasing_id())
    )

    # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
    n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        sets.withColumn(
            "block", F.xxhash64("group", F.pmod(F.xxhash64(*DOC_KEY), F.col("blocks")))
        )
        .join(
            tiles.select("tile", F.posexplode("sides").alias("side", "block")), "block"
        )
        .select("tile", "side", *DOC_KEY, "copies", "crowded", "size", "shingles")
        .repartition(n_partitions, "tile")
        .sortWithinPartitions("tile", "side", *DOC_KEY)
    )


def _verify_candidate_pairs(
    batches: Batches, threshold: float
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of complete tiles, with the two row indices and similarity of each link."""
    for batch in align_batches_by_key(
        slice_batches(batches, _BLOCK_SHINGLES // 4, "shingles"), "tile"
    ):
        sets = Ragged.of_lists(batch["shingles"])
        side, size, is_hot = (
            batch[name].to_numpy(False) for name in ("side", "size", "crowded")
        )
        links = []
        for start, stop in pairwise(run_offsets(batch["tile"].to_numpy())):
            n_left = np.searchsorted(side[start:stop], 1)
            right_offset = n_left if start + n_left < stop else 0
            tile_rows = np.arange(start, stop)
            similarity = jaccard_matrix(
                sets.take(tile_rows), n_left, right_offset, size[tile_rows]
            )
            left, right = np.nonzero(np.triu(similarity >= threshold, 1 - right_offset))
            links.append(
                (start + left, start + right_offset + right, similarity[left, right])
            )
        left, right, similarity = map(np.concatenate, zip(*links))
        keep_mask = ~(is_hot[left] & is_hot[right])
        yield batch, left[keep_mask], right[keep_mask], similarity[keep_mask]


def _count_links_in_tiles(batches: Batches, threshold: float) -> Iterator[Columns]:
    for batch, left, right, _ in _verify_candidate_pairs(batches, threshold):
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        linked_rows = np.flatnonzero(link_counts)
        roots = label_connected_components(len(batch), left, right)[linked_rows]
        keys = batch.select(DOC_KEY).to_struct_array()
        yield [keys.take(linked_rows), keys.take(roots), link_counts[linked_rows]]


def _list_links_in_tiles(batches: Batches, threshold: float) -> Iterator[Columns]:
    for batch, left, right, similarity in _verify_candidate_pairs(batches, threshold):
        yield [*np.sort(batch["doc"].to_numpy()[[left, right]], axis=0), similarity]

"""Candidate generation for the Jaccard join using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a set with eight MinHash values, and two sets with similarity ``s`` agree on the
first ``k`` values with probability ``s ** k``. Sorting the labels forms an implicit prefix trie in
which the sets under each node are contiguous. The search starts at the leaves and shortens the
required prefix until the expected recall on this corpus reaches the target.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.llm.common.documents import DOC_KEY, DOC_KEY_SCHEMA
from fareword.llm.common.tasks import Columns, map_partitions
from fareword.llm.common.workspace import Materializer
from fareword.llm.kernels.ragged import Ragged
from fareword.llm.kernels.words import minhash_factors, minhash_keys

# A label is two 64-bit integers of four 16-bit values each: a prefix ("stem") and suffix ("twig").
_STEM_DEPTH, _DEPTH, _VALUE_BITS = 4, 8, 16

_MIN_TREES = 32


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest tuned to reach ``target_recall`` on pairs with similarity >= ``threshold``."""

    threshold: float
    target_recall: float

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.target_recall < 1):
            raise ValueError(
                "the threshold must be in (0, 1] and the target recall in (0, 1)"
            )

    @property
    def trees(self) -> int:
        """The number of trees.

        Chosen so that matching on ``stem`` reaches the target recall even if every pair is exactly
        at the threshold.
        """
        miss_prob = max(1 - self.threshold**_STEM_DEPTH, 0.5)
        return max(math.ceil(math.log(1 - self.target_recall, miss_prob)), _MIN_TREES)

    def labels(self, sets: Ragged) -> list[pa.ListArray]:
        """Compute per-tree MinHash labels (``stems`` and ``twigs``) for non-empty hash sets."""
        keys = minhash_keys(sets.values)
        starts = sets.offsets[:-1]
        minhashes = [
            np.minimum.reduceat(keys * factor, starts)
            for factor in minhash_factors(self.trees * _DEPTH)
        ]
        packed = (
            (np.stack(minhashes, axis=1) >> 1)
            .astype(">u2")
            .view(">i8")
            .astype(np.int64)
        )
        offsets = np.arange(len(sets) + 1) * self.trees
        return [
            Ragged(packed[:, half::2].ravel(), offsets).to_lists() for half in (0, 1)
        ]

    def nodes(self, sets_df: DataFrame, materialize: Materializer) -> DataFrame:
        """Return ``DOC_KEY`` and ``node`` for trie nodes where a labelled set may match another."""
        leaves_df = sets_df.select(
            *DOC_KEY, F.posexplode(F.arrays_zip("stems", "twigs"))
        ).select(
            *DOC_KEY,
            F.col("pos").alias("tree"),
            F.col("col.stems").alias("stem"),
            F.col("col.twigs").alias("twig"),
        )
        # Sort by the document key last so that a skewed leaf can span multiple partitions.
        matched_df = materialize(
            map_partitions(
                leaves_df.orderBy("stem", "tree", "twig", *DOC_KEY),
                lambda batches: map(_find_leaves_with_shared_prefix, batches),
                f"{DOC_KEY_SCHEMA}, tree int, stem long, twig long, depth int",
            )
        )
        tree_counts_df = matched_df.groupBy(DOC_KEY).agg(F.count("*").alias("trees"))
        depth = self.prefix_length(
            dict(tree_counts_df.groupBy("trees").count().collect())
        )
        prefix_cols = [F.col("tree"), F.col("stem")]
        if depth > _STEM_DEPTH:
            prefix_cols.append(F.shiftright("twig", (_DEPTH - depth) * _VALUE_BITS))
        node = F.xxhash64(*prefix_cols).alias("node")
        return matched_df.where(F.col("depth") >= depth).select(*DOC_KEY, node)

    def prefix_length(self, collision_histogram: Mapping[int, int]) -> int:
        """Return the longest prefix length that reaches the target recall.

        ``collision_histogram`` maps a tree count to the number of sets whose ``stem`` collides in
        that many trees, which estimates their similarity to their neighbours. A set that could have
        a match at the threshold is assumed to have one, and one such pair is always included.
        """
        similarities, weights = [self.threshold], [1]
        for n_trees, n_sets in collision_histogram.items():
            if (
                collision_rate := n_trees / self.trees
            ) >= self.threshold**_STEM_DEPTH / 2:
                similarities.append(
                    max(collision_rate ** (1 / _STEM_DEPTH), self.threshold)
                )
                weights.append(n_sets)

        for depth in range(_DEPTH, _STEM_DEPTH, -1):
            recall = 1 - (1 - np.power(similarities, depth)) ** self.trees
            if np.average(recall, weights=weights) >= self.target_recall:
                return depth
        return _STEM_DEPTH


def _find_leaves_with_shared_prefix(leaves: pa.RecordBatch) -> Columns:
    """Filter sorted leaves to those sharing a ``stem``, adding their longest common prefix length.

    The first and last leaves may have neighbours in other batches, so they count as full matches.
    """
    tree, stem, twig = (leaves[name].to_numpy() for name in ("tree", "stem", "twig"))
    diff_bits = twig[1:] ^ twig[:-1]
    twig_lcp = sum(diff_bits >> shift == 0 for shift in range(0, 64, _VALUE_BITS))
    lcp = ((stem[1:] == stem[:-1]) & (tree[1:] == tree[:-1])) * (_STEM_DEPTH + twig_lcp)
    lcp = np.pad(lcp, 1, constant_values=_DEPTH)
    depth = np.maximum(lcp[:-1], lcp[1:])
    return [*leaves.filter(depth > 0).columns, depth[depth > 0]]

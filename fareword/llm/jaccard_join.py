"""Near-duplicate detection and clustering by Jaccard similarity of word shingle sets.

1. Identical shingle sets are deduplicated, so each is processed once regardless of its copy count.
2. An LSH forest generates candidates by assigning potentially similar sets to the same nodes.
3. Candidates are verified exactly. This yields link counts and a spanning forest instead of pairs,
   so the row count does not grow quadratically for large groups of near-duplicates.
4. The connected components of the spanning forest are the clusters.

Words are delimited by ASCII whitespace, and shingles are compared by their 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.llm import verification
from fareword.llm.common.components import find_component_roots
from fareword.llm.common.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_id_from_key,
    keep_documents,
    select_key_and_text,
)
from fareword.llm.common.tasks import Columns, map_texts
from fareword.llm.common.workspace import Materializer, workspace
from fareword.llm.kernels.ragged import Ragged
from fareword.llm.kernels.words import Words, shingle_sets
from fareword.llm.lsh_forest import LSHForest
from fareword.operators.joins import prefilter, summary_join
from fareword.operators.partitioning import ensure_parallelism
from fareword.sources.scratch import stage

THRESHOLD = 0.8
SHINGLE_WORDS = 5
TARGET_RECALL = 0.999999


def find_near_duplicate_clusters(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Link rows with Jaccard similarity of at least ``threshold`` and cluster them transitively.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id in its cluster),
    ``n_links`` (its number of links to other rows) and ``representative_id`` (the smallest id with
    an identical shingle set). Every link is verified, and the expected recall of true links is at
    least ``target_recall``.

    A text shorter than one shingle is treated as a single shingle, so null, empty and
    whitespace-only texts form one cluster. Texts are never truncated. The threshold is inclusive,
    and duplicate rows are linked. Null ids sort last. Other columns are ignored, and empty input
    produces an empty result.
    """
    return _cluster_documents(
        docs, LSHForest(threshold, target_recall), shingle_words
    ).select(
        doc_id_from_key().alias("doc_id"),
        doc_id_from_key("root.doc").alias("class_id"),
        "n_links",
        doc_id_from_key("vertex.doc").alias("representative_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Keep one full row, with the smallest id, per ``find_near_duplicate_clusters`` cluster."""
    clusters = _cluster_documents(
        docs, LSHForest(threshold, target_recall), shingle_words
    )
    return keep_documents(
        docs, clusters.withColumn("kept", F.struct(*DOC_KEY) == F.col("root"))
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return the linked pairs of ``find_near_duplicate_clusters`` representatives, for inspection.

    The output columns are ``left_id``, ``right_id`` (the larger id) and ``jaccard``. The row count
    is quadratic in the size of a group of distinct near-duplicates.
    """
    forest = LSHForest(threshold, target_recall)
    with workspace(docs.sparkSession, "pairs") as materialize:
        _, unique_sets = _sketch(docs, forest, shingle_words, materialize)
        candidates = _find_candidates(
            docs, unique_sets, forest, shingle_words, materialize
        )
        pairs = verification.list_links(candidates, threshold, materialize)
        id_columns = doc_id_from_key("left").alias("left_id"), doc_id_from_key(
            "right"
        ).alias("right_id")
        return stage(pairs.select(*id_columns, "jaccard"))


def _cluster_documents(
    docs: DataFrame, forest: LSHForest, shingle_words: int
) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``n_links``, set key (``vertex``) and cluster key (``root``)."""
    vertex = F.struct(*DOC_KEY).alias("vertex")
    with workspace(docs.sparkSession, "classes") as materialize:
        doc_digests, unique_sets = _sketch(docs, forest, shingle_words, materialize)
        candidates = _find_candidates(
            docs, unique_sets, forest, shingle_words, materialize
        )
        verified = materialize(
            verification.count_links(candidates, forest.threshold, materialize)
        )
        roots = find_component_roots(verified.select("vertex", "root"), materialize)
        link_counts = verified.groupBy("vertex").agg(F.sum("links").alias("links"))
        clusters = (
            unique_sets.select("digest", "copies", vertex)
            .join(link_counts, "vertex", "left")
            .join(roots, "vertex", "left")
            .withColumn("root", F.coalesce("root", "vertex"))
            .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        )
        members = summary_join(doc_digests, materialize(clusters), ["digest"], "copies")
        return stage(members.select(*DOC_KEY, "vertex", "root", "n_links"))


def _sketch(
    docs: DataFrame, forest: LSHForest, shingle_words: int, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set ``digest``, and each set's LSH labels and smallest document key."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles = shingle_sets(Words(batch["text"]).hashes(), shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles[row]) for row in range(len(shingles))
        ]
        return [*batch.select(DOC_KEY).columns, digests, *forest.labels(shingles)]

    schema = f"{DOC_KEY_SCHEMA}, digest binary, stems array<long>, twigs array<long>"
    sketches = materialize(
        map_texts(
            ensure_parallelism(select_key_and_text(docs), *DOC_KEY),
            sketch_batch,
            schema,
        )
    )
    unique_sets = sketches.groupBy("digest").agg(
        F.min(F.struct(*DOC_KEY, "stems", "twigs")).alias("first"),
        F.count("*").alias("copies"),
    )
    return sketches.select(*DOC_KEY, "digest"), materialize(
        unique_sets.select("digest", "copies", "first.*")
    )


def _find_candidates(
    docs: DataFrame,
    unique_sets: DataFrame,
    forest: LSHForest,
    shingle_words: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the sets that share an LSH forest node, with their shingles and forest placement."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles = shingle_sets(Words(batch["text"]).hashes(), shingle_words)
        signed_shingles = Ragged(shingles.values.view(np.int64), shingles.offsets)
        return [
            *batch.drop_columns("text").columns,
            shingles.lengths,
            signed_shingles.to_lists(),
        ]

    placements = verification.places(
        forest.nodes(unique_sets, materialize), materialize
    )
    candidates = materialize(
        placements.join(unique_sets.select(*DOC_KEY, "copies"), DOC_KEY)
    )
    texts = (
        prefilter(select_key_and_text(docs), candidates, ["doc"])
        .join(candidates, DOC_KEY)
        .dropDuplicates(DOC_KEY)
    )
    schema = (
        f"{verification.PLACEMENT_SCHEMA}, copies long, size int, shingles array<long>"
    )
    return materialize(map_texts(texts, shingle_batch, schema))

"""Named queries that run the corpus operators on a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
When an operator returns text or tokens, its query returns their digests instead, which are easy to
compare across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareword.llm import (
    bpe,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    quality,
    sharding,
    substring_dedup,
    token_store,
)
from fareword.llm.common.documents import text_or_empty
from fareword.sources.scratch import create_scratch_dir
from fareword.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

NUM_SHARDS = 8


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text digest."""
    deduplicated = substring_dedup.remove_duplicate_spans(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = F.trim(exact_dedup.collapse_whitespace("text"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip all documents through a token store; return offsets, counts and checksums."""
    path = create_scratch_dir(spark, "token-store")
    docs = read_table(spark, data_dir, "documents")
    token_store.write_tokens(docs, path, tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return token_store.read_tokens(spark, path, packed=True).select(
        "doc_id",
        "start",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, up to whitespace."""
    return exact_dedup.find_duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    clusters = jaccard_join.find_near_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )
    return clusters.select("doc_id", "class_id", "n_links")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the multilingual vocabulary, and decode it again."""
    ranks = bpe.read_ranks(tokenizer_path(MULTILINGUAL_RANKS_FILE, tokenizer_dir))
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), ranks, decoded=True)
    return encoded.select("doc_id", *token_digests())


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page using a model trained on the documents."""
    model = language_id.fit(read_table(spark, data_dir, "documents"))
    return language_id.identify_languages(read_table(spark, data_dir, "pages"), model)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to eight shards; return their assignments for eight and nine shards."""
    path = f"{create_scratch_dir(spark, 'shards')}/documents"
    sharded = sharding.write_shards(
        read_table(spark, data_dir, "documents"), path, NUM_SHARDS
    )
    text_bytes = text_or_empty().cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key("doc_id", NUM_SHARDS + 1).alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with 20% of the labels held out."""
    scores = quality.score(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= quality.DEFAULT_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the held-out split."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return quality.fit(read_table(spark, data_dir, "documents"), train_labels)


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def token_digests() -> list[Column]:
    """Build ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for round-tripped documents."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0

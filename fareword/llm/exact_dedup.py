"""Exact text deduplication by chunk fingerprints, using only built-in Spark functions.

Texts are split by content-defined chunking on the hash of two adjacent words, so equal texts produce
equal chunks. A chunk id is the chunk's digest plus a variant number that resolves hash collisions.
Collisions are detected by comparing chunks byte by byte, so equal fingerprints (the ordered lists of
chunk ids in the ``recipe`` column) guarantee equal texts. Text is shuffled only for that comparison,
in small chunks and after map-side deduplication.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareword.llm.common.documents import (
    DOC_KEY,
    doc_id_from_key,
    keep_documents,
    select_key_and_text,
)
from fareword.llm.common.workspace import Materializer, workspace
from fareword.operators.joins import lookup_join, summary_join
from fareword.sources.scratch import stage


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace in ``text`` with a single space, without trimming."""
    return F.regexp_replace(text, r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))", " ")


def find_duplicate_groups(
    docs: DataFrame, chunk_words: int = 128, digest_bits: int = 64
) -> DataFrame:
    """Group documents whose texts are equal after ``collapse_whitespace``.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id in the group),
    ``group_size``, ``kept`` (whether this row is retained) and ``text_sha256`` (the hash of the
    normalized text). ``chunk_words`` is the target chunk length; neither it nor ``digest_bits``
    affects the result.

    Null and empty texts are equal to each other but not to whitespace-only text. Texts are never
    truncated. Duplicate rows are all counted, and exactly one row per group is kept. Null ids sort
    last. Other columns are ignored, and empty input produces an empty result.
    """
    return _group_duplicates(docs, chunk_words, digest_bits).select(
        doc_id_from_key().alias("doc_id"),
        doc_id_from_key("keep_doc").alias("keep_id"),
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, chunk_words: int = 128) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks as kept, with all columns unchanged."""
    return keep_documents(docs, _group_duplicates(docs, chunk_words, 64))


def with_chunks(texts: DataFrame, chunk_words: int) -> DataFrame:
    """Add a ``chunks`` array that, joined by spaces, equals the whitespace-normalized ``text``."""
    words = F.col("words")
    candidates = F.col("marks")
    starts = F.col("starts")

    def is_candidate_boundary(pos: Column) -> Column:
        return (F.hash(F.get(words, pos - 1), words[pos]) % chunk_words == 0) | (
            pos == 0
        )

    def is_chunk_start(candidate: Column, index: Column) -> Column:
        return (index == 0) | (
            candidate - F.get(candidates, index - 1) > chunk_words // 8
        )

    def extract_chunk(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(starts, index + 1), F.size(words))
        return F.array_join(F.slice(words, start + 1, end - start), " ")

    return (
        texts.withColumn("words", F.split("text", " "))
        .withColumn(
            "marks",
            F.filter(F.sequence(F.lit(0), F.size(words) - 1), is_candidate_boundary),
        )
        .withColumn("starts", F.filter(candidates, is_chunk_start))
        .select(*texts.columns, F.transform(starts, extract_chunk).alias("chunks"))
    )


def _group_duplicates(docs: DataFrame, chunk_words: int, digest_bits: int) -> DataFrame:
    chunked = with_chunks(
        select_key_and_text(docs).withColumn("text", collapse_whitespace("text")),
        chunk_words,
    )
    with workspace(docs.sparkSession, "copies") as materialize:
        fingerprints = _build_fingerprints(chunked, digest_bits, materialize)
        groups = fingerprints.groupBy("recipe").agg(
            F.min(F.struct(*DOC_KEY, "row")).alias("keep"),
            F.count("*").alias("group_size"),
        )
        duplicate_groups = materialize(groups.where(F.col("group_size") > 1))
        return stage(
            summary_join(
                fingerprints, duplicate_groups, ["recipe"], "group_size", "left"
            ).select(
                *DOC_KEY,
                F.coalesce("keep.doc", "doc").alias("keep_doc"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                (F.coalesce("keep.row", "row") == F.col("row")).alias("kept"),
                "text_sha256",
            )
        )


def _build_fingerprints(
    chunked: DataFrame, digest_bits: int, materialize: Materializer
) -> DataFrame:
    """Return each row's ``DOC_KEY``, unique ``row`` id, ``text_sha256`` and fingerprint (``recipe``)."""

    def hash_chunk(chunk: Column) -> Column:
        return F.shiftright(F.xxhash64(chunk), 64 - digest_bits)

    doc_digests, collisions = _hash_chunks(chunked, hash_chunk, materialize)
    if collisions.isEmpty():
        doc_digests = doc_digests.withColumn(
            "variants", F.lit(None).cast("map<int, int>")
        )
    else:
        occurrences = chunked.select(
            *DOC_KEY, F.posexplode_outer("chunks").alias("place", "chunk")
        )
        occurrences = occurrences.withColumn("digest", hash_chunk(F.col("chunk")))
        doc_digests = doc_digests.join(
            _resolve_hash_collisions(occurrences, collisions, materialize),
            DOC_KEY,
            "left",
        )

    def build_chunk_id(digest: Column, pos: Column) -> Column:
        variant = F.coalesce(F.try_element_at("variants", pos), F.lit(0))
        return F.struct(digest.alias("digest"), variant.alias("variant"))

    return doc_digests.select(
        *DOC_KEY,
        "row",
        "text_sha256",
        F.transform("digests", build_chunk_id).alias("recipe"),
    )


def _hash_chunks(
    chunked: DataFrame,
    hash_chunk: Callable[[Column], Column],
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their chunk ``digests``, and the digests that have hash collisions.

    Chunking is the most expensive step, so each document's metadata (``draft``) goes through the
    same shuffle as its chunks to avoid recomputing them.
    """
    chunk = F.col("chunk")
    digests = F.transform("chunks", hash_chunk).alias("digests")
    metadata = F.struct(*DOC_KEY, F.sha2("text", 256).alias("text_sha256"), digests)
    # With a plain explode, Spark would infer a filter that chunks every text a second time.
    exploded_chunk = F.explode_outer(
        F.array_prepend("chunks", F.lit(None).cast("string"))
    )
    chunk_rows = chunked.select(metadata.alias("draft"), "chunks").select(
        "draft", exploded_chunk.alias("chunk")
    )
    # Duplicate rows are aggregated only within their input partition, which bounds their count.
    partition_metadata = F.col("draft").withField("source", F.spark_partition_id())
    repeat_indices = F.sequence(
        F.lit(1), F.when(chunk.isNull(), F.col("count")).otherwise(1)
    )
    hashed = materialize(
        chunk_rows.select(
            chunk, F.when(chunk.isNull(), partition_metadata).alias("draft")
        )
        .groupBy("chunk", "draft")
        .count()
        .select("draft", hash_chunk(chunk).alias("digest"), F.explode(repeat_indices))
        .select("draft", "digest", F.monotonically_increasing_id().alias("row"))
    )
    chunks_per_digest = hashed.where(F.col("draft").isNull()).groupBy("digest").count()
    collisions = materialize(
        chunks_per_digest.where(F.col("count") > 1).select("digest")
    )
    return hashed.dropna(subset="draft").select("draft.*", "row"), collisions


def _resolve_hash_collisions(
    occurrences: DataFrame, collisions: DataFrame, materialize: Materializer
) -> DataFrame:
    """Build a per-document map from chunk position to variant number for colliding digests."""
    occurrences = materialize(
        lookup_join(materialize(occurrences), collisions, ["digest"], "left_semi")
    )
    variant = F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    chunk_variants = materialize(
        occurrences.select("digest", "chunk").distinct().withColumn("variant", variant)
    )
    return materialize(
        lookup_join(occurrences, chunk_variants, ["digest", "chunk"])
        .groupBy(DOC_KEY)
        .agg(
            F.map_from_entries(F.collect_set(F.struct("place", "variant"))).alias(
                "variants"
            )
        )
    )

"""Benchmark decontamination: detect short benchmark items contained in long documents.

An item is a tiny fraction of a document that contains it, so their MinHash values would rarely
match. Following LSH Ensemble (Zhu et al., 2016), items are partitioned by size and each partition
is searched with its own segment length: the document is sketched in segments no longer than the
partition's items. If a document contains a fraction ``t`` of an item's shingles, at any positions,
each hash function then finds the item with probability above ``t / 2``. Every candidate is verified
by computing exact containment against the whole document.

The benchmark is broadcast in size-bounded blocks, so the search does not shuffle any text.
"""

import math
import string
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.limits import BROADCAST_BYTES
from fareword.llm.common.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_id_from_key,
    drop_documents,
    select_key_and_text,
    text_or_empty,
)
from fareword.llm.common.tasks import Columns, map_texts
from fareword.llm.kernels.containment import ContainmentIndex
from fareword.llm.kernels.ragged import Ragged
from fareword.llm.kernels.words import WHITESPACE, Words, distinct, hash_ngrams
from fareword.operators.ordering import compute_running_totals
from fareword.operators.partitioning import ensure_parallelism
from fareword.sources.scratch import stage

THRESHOLD, SHINGLE_WORDS = 0.8, 5

_SEPARATORS = WHITESPACE + string.punctuation.encode()

# Probability that the sketches miss a pair whose containment equals the threshold.
_FALSE_NEGATIVE_RATE = 1e-9

# Upper bounds on index size per byte of item text and per MinHash value.
_INDEX_BYTES_PER_BYTE = 4
_INDEX_BYTES_PER_HASH = 48

_MIN_BLOCK_BYTES = 1 << 16


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the (document, item) pairs whose containment is at least ``threshold``.

    Containment is the fraction of the item's shingles that occur in the document. ``benchmark``
    must have ``item_id`` and ``text`` columns. Matching ignores case, whitespace and ASCII
    punctuation. The output columns are ``doc_id``, ``item_id`` and the exact ``containment``.

    Texts that are null, empty or shorter than one shingle never match. Texts are never truncated,
    and the threshold is inclusive. Duplicate document rows produce duplicate pairs, while duplicate
    item rows count once. Null ids are preserved and other columns are ignored. If either input is
    empty, the result is empty.
    """
    leaks = _find_leaks_by_key(docs, benchmark, threshold, shingle_words)
    return leaks.select(doc_id_from_key().alias("doc_id"), "item_id", "containment")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks``, preserving all columns."""
    return drop_documents(
        docs, _find_leaks_by_key(docs, benchmark, threshold, shingle_words)
    )


def _find_leaks_by_key(
    docs: DataFrame, benchmark: DataFrame, threshold: float, size: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    n_hashes = math.ceil(math.log(_FALSE_NEGATIVE_RATE, 1 - threshold / 2))
    texts = ensure_parallelism(select_key_and_text(docs), *DOC_KEY).withColumn(
        "text", F.make_valid_utf8("text")
    )

    def search_block(block: DataFrame) -> DataFrame:
        items = block.toArrow()
        item_shingles = distinct(_hash_shingles(items["text"].combine_chunks(), size))
        index_and_ids = (
            ContainmentIndex(item_shingles, n_hashes),
            items["item_id"].combine_chunks(),
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index_and_ids)
        search_batch = partial(
            _search_index, shared=broadcast_index, threshold=threshold, size=size
        )
        matches = stage(
            map_texts(
                texts,
                search_batch,
                f"{DOC_KEY_SCHEMA}, item_id long, containment double",
            )
        )
        broadcast_index.unpersist()
        return matches

    return reduce(
        DataFrame.union, map(search_block, _split_benchmark(benchmark, n_hashes))
    )


def _split_benchmark(benchmark: DataFrame, n_hashes: int) -> list[DataFrame]:
    """Split the items, ordered by size, into blocks whose indexes fit the broadcast limit."""
    max_bytes = max(BROADCAST_BYTES.of(benchmark.sparkSession), _MIN_BLOCK_BYTES)
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    ).distinct()
    text_bytes = F.octet_length("text").cast("long")
    index_bytes = text_bytes * _INDEX_BYTES_PER_BYTE + n_hashes * _INDEX_BYTES_PER_HASH
    if (items.agg(F.sum(index_bytes)).first()[0] or 0) <= max_bytes:
        return [items]
    cumulative, totals = compute_running_totals(
        items, [text_bytes, "item_id", "text"], {"filled": index_bytes}
    )
    block_id = F.floor(F.col("filled") / max_bytes)
    return [
        cumulative.where(block_id == i)
        for i in range(totals["filled"] // max_bytes + 1)
    ]


def _hash_shingles(texts: pa.Array, size: int) -> Ragged:
    return hash_ngrams(Words(pc.utf8_lower(texts), _SEPARATORS).hashes(), size)


def _search_index(
    docs: pa.RecordBatch, shared: Broadcast, threshold: float, size: int
) -> Columns:
    index, item_ids = shared.value
    doc_indices, item_indices, containment = index.search(
        _hash_shingles(docs["text"], size), threshold
    )
    return [
        *docs.select(DOC_KEY).take(doc_indices).columns,
        item_ids.take(item_indices),
        containment,
    ]

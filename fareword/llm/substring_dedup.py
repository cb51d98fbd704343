"""Remove passages that already appear in an earlier document, using one FM-index per shard.

Searching every shard for every document would be quadratic in corpus size, so the text is sharded
by content. A window's *anchor* (minimizer) is its smallest word n-gram hash, where n is a third of
the window size. Identical windows have the same anchor, and adjacent windows usually do too, which
splits a text into overlapping *passages*. Passages whose anchor occurs in at least two documents
are shuffled to that anchor's shard; no other passage can contain a duplicate. Each shard indexes
its passages and streams them through the index. Wherever the matching statistic reaches the window
size, the index returns the earliest document containing that window.

Hashes are only used for partitioning. Windows are compared on the actual words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.llm.common.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_id_from_key,
    select_key_and_text,
)
from fareword.llm.common.tasks import (
    Batches,
    Columns,
    slice_batches,
    align_batches_by_key,
    map_partitions,
    map_texts,
)
from fareword.llm.common.workspace import Materializer, workspace
from fareword.llm.kernels.fm_index import FMIndex
from fareword.llm.kernels.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from fareword.llm.kernels.words import Words, hash_ngrams
from fareword.operators.joins import summary_join
from fareword.operators.partitioning import ensure_parallelism
from fareword.sources.scratch import stage

# A text is a whole document or a fragment of one, starting at word offset ``base``.
_TEXT_KEY = [*DOC_KEY, "base"]
_TEXT_KEY_SCHEMA = f"{DOC_KEY_SCHEMA}, base int"
_SPANS_TYPE = "array<struct<start: int, end: int, source_id: long>>"

# Bytes of text per FM-index.
_SHARD_BYTES = 1 << 21

# An anchor with more passages than this, many of them distinct, is split into individual windows.
_HOT_ANCHOR_THRESHOLD = 256


def remove_duplicate_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. All windows are matched against the
    original input, and repeats within a document are ignored. Returns one row per input row:

    - ``doc_id``, ``n_words`` and ``n_removed``;
    - ``text``, without the removed words and their trailing whitespace;
    - ``spans``: sorted, possibly overlapping word ranges (``start`` zero-based, ``end``
      exclusive), each with the earliest document, ``source_id``, that contains its windows.

    Null text is treated as empty, and text shorter than a window is unchanged. Texts of any length
    are searched in full. Rows with the same id, including duplicate rows, are never deduplicated
    against each other; null ids sort last. Other columns are ignored. Empty input returns an empty
    result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = ensure_parallelism(select_key_and_text(docs), *DOC_KEY)
    with workspace(docs.sparkSession, "repeats") as store:
        passages = _find_shared_passages(
            texts.withColumn("base", F.lit(0)), window, max(window // 3, 1), store
        )
        # Anchoring on the whole window leaves one distinct passage per anchor, even for hot keys.
        windows = _find_shared_passages(
            passages.where("crowded"), window, window, store
        )
        spans = stage(
            _find_duplicate_spans(
                passages.where("NOT crowded").union(windows), window, store
            )
        )

    docs_with_spans = texts.join(spans, DOC_KEY, "left").select(
        doc_id_from_key().alias("doc_id"),
        "text",
        F.coalesce("spans", F.array()).alias("spans"),
    )
    schema = (
        f"doc_id long, n_words long, n_removed long, text string, spans {_SPANS_TYPE}"
    )
    return map_texts(docs_with_spans, _remove_spans, schema)


def _find_shared_passages(
    texts: DataFrame, window: int, anchor_words: int, store: Materializer
) -> DataFrame:
    """Return the passages whose anchor occurs in more than one document, each as its own text."""
    texts = texts.select(*_TEXT_KEY, "text")
    anchors = store(
        map_texts(
            texts,
            partial(_find_anchors, window=window, anchor_words=anchor_words),
            f"{_TEXT_KEY_SCHEMA}, anchor long, start int, n_words int, wording byte",
        )
    )
    # Approximate the distinct passage count: each fingerprint (``wording``) sets one of 64 bits.
    n_fingerprints = F.bit_count(F.bit_or(F.expr("shiftleft(1L, wording)")))
    shared_anchors = store(
        anchors.groupBy("anchor")
        .agg(
            F.count("*").alias("uses"),
            (F.min("doc") < F.max("doc")).alias("shared"),
            ((F.count("*") > _HOT_ANCHOR_THRESHOLD) & (n_fingerprints > 48)).alias(
                "crowded"
            ),
        )
        .where("shared")
    )
    passage_ranges = (
        summary_join(anchors, shared_anchors, ["anchor"], "uses")
        .groupBy(_TEXT_KEY)
        .agg(
            F.collect_set(F.struct("start", "n_words", "anchor", "crowded")).alias(
                "wanted"
            )
        )
    )
    passages = map_texts(
        texts.join(passage_ranges, _TEXT_KEY),
        _extract_passages,
        f"{_TEXT_KEY_SCHEMA}, anchor long, crowded boolean, text string",
    )
    return store(passages.withColumn("digest", F.xxhash64("text")))


def _find_duplicate_spans(
    passages: DataFrame, window: int, store: Materializer
) -> DataFrame:
    """Return the duplicate ``spans`` per ``DOC_KEY``, searching identical passages only once."""
    passage_key = ["anchor", "digest"]
    distinct_passages = passages.groupBy(*passage_key, "text").agg(
        F.min("doc").alias("first_doc"),
        F.max("doc").alias("last_doc"),
        F.count("*").alias("uses"),
    )

    def search_partition(batches: Batches):
        for shard in align_batches_by_key(
            slice_batches(batches, _SHARD_BYTES), "anchor"
        ):
            yield _search_shard(shard, window)

    matches = map_partitions(
        distinct_passages.repartition("anchor").sortWithinPartitions("anchor"),
        search_partition,
        f"anchor long, digest long, uses long, spans {_SPANS_TYPE}",
    )
    span = F.struct(
        (F.col("base") + F.col("start")).alias("start"),
        (F.col("base") + F.col("end")).alias("end"),
        "source_id",
    )
    return (
        summary_join(
            passages, store(matches.where(F.size("spans") > 0)), passage_key, "uses"
        )
        .select(*_TEXT_KEY, F.inline("spans"))
        .where(F.col("source_id") < F.col("doc"))
        .groupBy(DOC_KEY)
        .agg(F.sort_array(F.collect_set(span)).alias("spans"))
    )


def _find_anchors(texts: pa.RecordBatch, window: int, anchor_words: int) -> Columns:
    """Split texts into passages: runs of consecutive windows with the same anchor."""
    ngrams = hash_ngrams(Words(texts["text"]).hashes(), anchor_words)
    ngrams_per_window = window - anchor_words + 1
    min_hashes, width = ngrams.values, 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    n_windows = np.maximum(ngrams.lengths - ngrams_per_window + 1, 0)
    row = np.repeat(np.arange(len(texts)), n_windows)
    start = concat_ranges(0, n_windows)
    anchor = min_hashes[ngrams.offsets[row] + start]
    # Periodic text keeps the same anchor indefinitely, so cap passages at the usual length.
    chunk_idx = concat_ranges(0, np.diff(run_offsets(row, anchor))) // ngrams_per_window
    offsets = run_offsets(row, anchor, chunk_idx)
    row = row[offsets[:-1]]
    start = start[offsets[:-1]]
    anchor = anchor[offsets[:-1]]
    n_words = np.diff(offsets) + window - 1

    prefix_sums = np.pad(np.cumsum(ngrams.values), (1, 0))
    first_ngram = ngrams.offsets[row] + start
    fingerprint = (
        prefix_sums[first_ngram + n_words - anchor_words + 1] - prefix_sums[first_ngram]
    ) >> 58
    keys = texts.select(_TEXT_KEY).take(row).columns
    return [*keys, anchor.view(np.int64), start, n_words, fingerprint]


def _extract_passages(texts: pa.RecordBatch) -> Columns:
    words = Words(texts["text"])
    row = np.repeat(np.arange(len(texts)), texts["wanted"].value_lengths())
    start, n_words, anchor, is_hot = texts["wanted"].flatten().flatten()
    passages = words.joined(words.offsets[row] + start.to_numpy(), n_words.to_numpy())
    base = texts["base"].to_numpy()[row] + start.to_numpy()
    return [*texts.select(DOC_KEY).take(row).columns, base, anchor, is_hot, passages]


def _search_shard(shard: pa.RecordBatch, window: int) -> Columns:
    """Find the spans of each passage that occur in a document earlier than its ``last_doc``."""
    words = Words(shard["text"])
    passages = Ragged(
        words.strings().dictionary_encode().indices.to_numpy(), words.offsets
    )
    index = FMIndex(passages, shard["first_doc"].to_numpy(), window)
    match_lengths, bounds = index.matching_statistics(passages)

    positions = np.flatnonzero(match_lengths >= window)
    row = passages.row_numbers()[positions]
    source = index.first_owner(bounds[:, positions])
    is_duplicate = source < shard["last_doc"].to_numpy()[row]
    row, source, start = (
        row[is_duplicate],
        source[is_duplicate],
        (positions - words.offsets[row])[is_duplicate],
    )
    spans = _merge_adjacent_spans(len(shard), row, start, start + window, source)
    return [shard["anchor"], shard["digest"], shard["uses"], spans]


def _merge_adjacent_spans(
    n_rows: int, row: np.ndarray, start: np.ndarray, end: np.ndarray, source: np.ndarray
) -> pa.ListArray:
    """Merge sorted spans that touch or overlap and have the same source; return a list per row."""
    gaps = np.cumsum(start > np.roll(end, 1))
    offsets = run_offsets(row, source, gaps)
    first, last = offsets[:-1], offsets[1:] - 1
    spans = pa.StructArray.from_arrays(
        [start[first], end[last], source[first]], ["start", "end", "source_id"]
    )
    list_offsets = lengths_to_offsets(np.bincount(row[first], minlength=n_rows)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(list_offsets, spans)


def _remove_spans(docs: pa.RecordBatch) -> Columns:
    words = Words(docs["text"])
    row = np.repeat(np.arange(len(docs)), docs["spans"].value_lengths())
    start, end, source = (
        field.to_numpy() for field in docs["spans"].flatten().flatten()
    )
    count = partial(np.bincount, minlength=len(words.starts) + 1)
    coverage = np.cumsum(
        count(words.offsets[row] + start) - count(words.offsets[row] + end)
    )
    removed = np.flatnonzero(coverage)
    n_removed = np.diff(np.searchsorted(removed, words.offsets))

    # Remove each word with its trailing whitespace, up to the next word or the text's final space.
    final_space = words.data.offsets[1:] - 1
    next_starts = np.append(words.starts, len(words.data.values))[removed + 1]
    n_bytes = (
        np.minimum(next_starts, np.repeat(final_space, n_removed))
        - words.starts[removed]
    )
    keep_mask = np.ones(len(words.data.values), bool)
    keep_mask[concat_ranges(words.starts[removed], n_bytes)] = keep_mask[
        final_space
    ] = False

    spans = _merge_adjacent_spans(len(docs), row, start, end, source)
    text = words.data.where(keep_mask).to_strings()
    return [docs["doc_id"], np.diff(words.offsets), n_removed, text, spans]

"""Binary storage for a tokenized corpus, with random access to individual tokens.

A store is a directory::

    tokens/part-*.dac   segments of a few million ids each, as directly addressable codes
    index/              Parquet, one row per document: doc_id, start, n_tokens, file, segment, first

Sorted by name, the files contain the documents in ascending id order. ``start`` is the document's
global token offset, ``segment`` is a byte offset in ``file``, and ``first`` is the document's token
offset within that segment.

Each task attempt writes its own file. The index is written last and references only files from the
attempts that Spark committed, so a lost executor can leave an orphaned file but can't corrupt the
store. Tasks open the files through Arrow, which supports mounted disks, HDFS, S3 and GCS.
"""

import json
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareword.llm.common.documents import DOC_KEY, doc_id_from_key, select_key_and_text
from fareword.llm.common.tasks import (
    Batches,
    Columns,
    create_file,
    slice_batches,
    map_partitions,
    open_file,
)
from fareword.llm.common.workspace import workspace
from fareword.llm.kernels import dac
from fareword.llm.kernels.chunks import TOKEN_LIST_TYPE, TokenCache, encode_by_chunks
from fareword.llm.kernels.ragged import Ragged, lengths_to_offsets, run_offsets
from fareword.operators.joins import lookup_join
from fareword.sources.folder import Folder

_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, file string, segment long, first long"
)

# Bytes of input text per segment.
_SEGMENT_BYTES = 1 << 22


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to a new store.

    ``tokenizer_file`` is a local JSON file in the ``tokenizers`` format. The tokenizer adds no
    special tokens.

    Null or empty text produces only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Text is
    never truncated. Duplicate rows are kept, rows with the same id are ordered deterministically,
    and null ids sort last. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokens_dir = Folder(spark, path).create_child("tokens").uri
    broadcast_encoder = spark.sparkContext.broadcast(
        _Encoder(Path(tokenizer_file).read_text("utf-8"))
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        task = TaskContext.get()
        filename = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.dac"
        tokens_written = 0
        with create_file(f"{tokens_dir}/{filename}") as file:
            for batch in slice_batches(batches, _SEGMENT_BYTES):
                ids = broadcast_encoder.value.encode(batch["text"]).ending_in(end_id)
                doc_offsets, n_rows = ids.offsets[:-1], len(batch)
                location_cols = (
                    [filename] * n_rows,
                    [file.tell()] * n_rows,
                    doc_offsets,
                    [task.partitionId()] * n_rows,
                )
                file.write(dac.encode(ids.values))
                yield [
                    batch["doc_id"],
                    tokens_written + doc_offsets,
                    ids.lengths,
                    *location_cols,
                ]
                tokens_written += len(ids.values)

    sorted_docs = select_key_and_text(docs).orderBy(DOC_KEY)
    texts = sorted_docs.select(
        doc_id_from_key().alias("doc_id"), F.make_valid_utf8("text").alias("text")
    )
    with workspace(spark, "tokens") as store:
        index = store(
            map_partitions(texts, write_partition, f"{_INDEX_SCHEMA}, part int")
        )
        token_counts = dict(index.groupBy("part").sum("n_tokens").collect())
        partition_offsets = accumulate(
            (token_counts.get(n, 0) for n in range(max(token_counts, default=0))),
            initial=0,
        )
        start = (
            F.col("start")
            + F.lit(np.fromiter(partition_offsets, np.int64))[F.col("part")]
        )
        index.withColumn("start", start).drop("part").write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index that records each document's location in the store."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_tokens(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Decode the store and return ``doc_id``, ``start`` and ``token_ids`` for every document.

    With ``packed``, ids are little-endian 32-bit integers in a binary column instead of an array.
    """
    tokens_dir = Folder(spark, f"{path}/tokens").uri

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            start, doc_offsets, n_tokens = (
                batch[name].to_numpy() for name in ("start", "first", "n_tokens")
            )
            for low, high in pairwise(run_offsets(start - doc_offsets).tolist()):
                rows = batch[low:high]
                offsets = lengths_to_offsets(n_tokens[low:high])
                with open_file(f"{tokens_dir}/{rows['file'][0]}") as file:
                    reader = dac.Reader(file.read_at, rows["segment"][0].as_py())
                    ids = reader.read(
                        int(doc_offsets[low]), int(doc_offsets[low] + offsets[-1])
                    )
                token_lists = Ragged(ids.astype("<i4"), offsets)
                column = token_lists.to_strings() if packed else token_lists.to_lists()
                yield [rows["doc_id"], rows["start"], column]

    schema = (
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
    )
    return map_partitions(
        _repartition_by_segment(read_index(spark, path)), read_partition, schema
    )


def lookup_tokens(requests: DataFrame, path: str) -> DataFrame:
    """Return ``doc_id``, ``position`` and the matching ``token_id`` for each row of ``requests``.

    Positions are zero-based within a document. Each lookup reads only a few bytes, and positions
    missing from the store return null. Requests for a hot document are split across tasks.
    """
    spark = requests.sparkSession
    tokens_dir = Folder(spark, f"{path}/tokens").uri

    def fetch_tokens(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            token_ids = []
            for (filename, offset), rows in groupby(
                batch.to_pylist(), itemgetter("file", "segment")
            ):
                with open_file(f"{tokens_dir}/{filename}") as file:
                    reader = dac.Reader(file.read_at, offset)
                    positions = (row["first"] + row["position"] for row in rows)
                    token_ids += [
                        int(reader.read(pos, pos + 1)[0]) for pos in positions
                    ]
            yield [batch["doc_id"], batch["position"], token_ids]

    lookup_keys = requests.select(
        F.col("doc_id").cast("long"), F.col("position").cast("long")
    )
    locations = lookup_join(lookup_keys, read_index(spark, path), ["doc_id"], "left")
    in_bounds = F.coalesce(
        F.col("position").between(0, F.col("n_tokens") - 1), F.lit(False)
    )
    sorted_locations = locations.where(in_bounds).sortWithinPartitions(
        "start", "position"
    )
    matched = map_partitions(
        sorted_locations, fetch_tokens, "doc_id long, position long, token_id int"
    )
    return matched.union(
        locations.where(~in_bounds).select("doc_id", "position", F.lit(None))
    )


def _repartition_by_segment(index: DataFrame) -> DataFrame:
    """Repartition by segment with an explicit count, as small index rows expand when decoded."""
    n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartition(n_partitions, "file", "segment").sortWithinPartitions(
        "start"
    )


class _Encoder:
    """Tokenizer wrapper with a per-worker encoding cache."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._memo = TokenCache()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._special = [token["content"].encode() for token in added_tokens]
        self._works_by_chunks = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(
                token["content"].split() == [token["content"]] for token in added_tokens
            )
            and not any(token["rstrip"] for token in added_tokens)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text."""
        if self._works_by_chunks:
            return encode_by_chunks(texts, self._memo, self._encode_each, self._special)
        return Ragged.of_lists(self._encode_each(texts))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        ids = [
            encode(text, add_special_tokens=False).ids for text in texts.to_numpy(False)
        ]
        return pa.array(ids, TOKEN_LIST_TYPE)

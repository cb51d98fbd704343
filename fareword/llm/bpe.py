"""Byte-level BPE encoding and decoding in SQL, using one DuckDB instance per partition.

Each word starts as one row per byte. A recursive query joins adjacent tokens to the merge table
and merges the word's leftmost lowest-rank pair until no pair matches. Decoding joins token ids to
the vocabulary and concatenates their bytes in order. No shuffle is needed, and each worker caches
the words it has encoded. Very long words are encoded in segments with verified boundaries, so a
merge step does not have to rewrite all of the word's rows.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.llm.common.documents import text_or_empty
from fareword.llm.common.tasks import Batches, Columns, slice_batches, map_partitions
from fareword.llm.kernels.chunks import TokenCache, encode_by_chunks, encode_by_pieces
from fareword.llm.kernels.ragged import Ragged, lengths_to_offsets, concat_ranges
from fareword.operators.partitioning import ensure_parallelism

# Pre-tokenization pattern that splits text into independently encoded words.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row stores the next token in ``follower``. A merge drops the pair's left row and assigns the
# merged token, whose id is its rank, to the right row. A word with no mergeable pair is emitted
# once more, marked as done.
MERGE_LEFTMOST_PAIR_SQL = """
    SELECT word,
           place - coalesce(place > pair, false)::INTEGER,
           CASE WHEN place = pair + 1 THEN merged ELSE token END,
           CASE WHEN place = pair - 1 THEN merged ELSE follower END,
           pair IS NULL
    FROM state
    LEFT JOIN (
        SELECT word,
               min(merged) AS merged,
               (min(merged::BIGINT << 32 | place) & 4294967295)::INTEGER AS pair
        FROM state JOIN merges USING (token, follower)
        WHERE NOT done
        GROUP BY word
    ) USING (word)
    WHERE NOT done AND place IS DISTINCT FROM pair
"""

# For long segments, merge the leftmost lowest-rank pair and its later occurrences in one step.
# Where occurrences overlap, every other one is merged. This needs at most one step per rank.
MERGE_LEFTMOST_PAIR_AND_REPEATS_SQL = """
    WITH ranked AS (
        SELECT word, place, token, merged, min(merged) OVER (PARTITION BY word) AS best
        FROM state LEFT JOIN merges USING (token, follower)
        WHERE NOT done
    ), marked AS (
        SELECT *, merged = best AND (place - coalesce(
                   max(CASE WHEN merged IS DISTINCT FROM best THEN place END)
                   OVER (PARTITION BY word ORDER BY place ROWS UNBOUNDED PRECEDING), -1)) % 2 = 1
               AS contracts
        FROM ranked
    ), contracted AS (
        SELECT word, place, best, CASE WHEN contracts THEN merged ELSE token END AS token
        FROM marked
        QUALIFY lag(contracts) OVER (PARTITION BY word ORDER BY place) IS NOT TRUE
    )
    SELECT word, (row_number() OVER along - 1)::INTEGER, token, lead(token, 1, -1) OVER along,
           best IS NULL
    FROM contracted
    WINDOW along AS (PARTITION BY word ORDER BY place)
"""

# Entries of ``words`` found in the vocabulary map directly to that token, bypassing the merges.
ENCODE_WORDS_SQL = """
    WITH RECURSIVE whole AS (
        SELECT word, token FROM words JOIN vocabulary USING (bytes)
    ), state(word, place, token, follower, done) AS (
        SELECT word, place, token, follower, false FROM symbols ANTI JOIN whole USING (word)
        UNION ALL ({step})
    )
    SELECT word, place, token FROM state WHERE done
    UNION ALL SELECT word, 0, token FROM whole
    ORDER BY word, place
"""

# Concatenate bytes as hex strings because a token may contain a partial character. A list with an
# unknown id decodes to null.
DECODE_TOKENS_SQL = """
    SELECT list, CASE WHEN count(hex) = count(*) THEN unhex(string_agg(hex, '' ORDER BY place)) END
    FROM ids LEFT JOIN vocabulary USING (token)
    GROUP BY list
"""

_LONG_WORD_BYTES = 128
_ENCODE_BYTES, _DECODE_IDS = 1 << 20, 1 << 17


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a local ``.tiktoken`` file (one base64 token and rank per line)."""
    lines = map(bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` and optionally ``decoded`` bytes.

    ``ranks`` must come from BPE training: it contains all 256 bytes, and each merged token ranks
    after its two parts. Special tokens are not supported.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Texts and
    words are never truncated. Rank ties are broken by merging the leftmost pair. Duplicate rows and
    null ids are passed through. Other columns are ignored, and empty input produces empty output.
    """
    codec_broadcast = docs.sparkSession.sparkContext.broadcast(_Codec(ranks))

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        codec = codec_broadcast.value
        with codec.connect() as conn:
            for batch in slice_batches(batches, _ENCODE_BYTES):
                ids = codec.encode(conn, batch["text"])
                yield [
                    batch["doc_id"],
                    ids,
                    *([codec.decode(conn, ids)] if decoded else []),
                ]

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if decoded else ""
    )
    return map_partitions(ensure_parallelism(texts, "doc_id"), encode_partition, schema)


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes.

    A null or empty list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    codec_broadcast = encoded.sparkSession.sparkContext.broadcast(_Codec(ranks))

    def decode_partition(batches: Batches) -> Iterator[Columns]:
        with codec_broadcast.value.connect() as conn:
            for batch in batches:
                yield [
                    batch["doc_id"],
                    codec_broadcast.value.decode(conn, batch["token_ids"]),
                ]

    ids = F.coalesce(F.col("token_ids").try_cast("array<int>"), F.array()).alias(
        "token_ids"
    )
    token_lists = encoded.select(F.col("doc_id").cast("long"), ids)
    return map_partitions(token_lists, decode_partition, "doc_id long, decoded binary")


class _Codec:
    """BPE codec backed by vocabulary and merge tables, with per-worker token caches."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._vocabulary = pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        self._merges = pa.table(list(columns), names=["token", "follower", "merged"])
        self._chunks = TokenCache()
        self._words = TokenCache()

    def connect(self) -> duckdb.DuckDBPyConnection:
        """Open a private in-memory database with the ``vocabulary`` and ``merges`` tables."""
        conn = duckdb.connect(config={"threads": 1})
        conn.execute("SET enable_progress_bar = false")
        conn.from_arrow(self._vocabulary).select("*, hex(bytes) AS hex").create(
            "vocabulary"
        )
        conn.from_arrow(self._merges).create("merges")
        return conn

    def encode(self, conn: duckdb.DuckDBPyConnection, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        encode_chunks = partial(self._encode_chunks, conn)
        return encode_by_chunks(texts, self._chunks, encode_chunks).to_lists()

    def decode(
        self, conn: duckdb.DuckDBPyConnection, token_lists: pa.ListArray
    ) -> pa.Array:
        """Decode each list of token ids to bytes. Long lists are split across several queries."""
        row_ids = np.repeat(
            np.arange(len(token_lists), dtype=np.int32),
            token_lists.value_lengths().to_numpy(),
        )
        positions = np.arange(len(row_ids), dtype=np.int32)
        ids = pa.table(
            {"list": row_ids, "place": positions, "token": token_lists.flatten()}
        )
        parts = [[] for _ in range(len(token_lists))]
        for start in range(0, len(ids), _DECODE_IDS):
            conn.register("ids", ids[start : start + _DECODE_IDS])
            for row, part in conn.execute(DECODE_TOKENS_SQL).fetchall():
                parts[row].append(part)
        return pa.array(
            [None if None in row else b"".join(row) for row in parts], pa.binary()
        )

    def _encode_chunks(
        self, conn: duckdb.DuckDBPyConnection, chunks: pa.Array
    ) -> pa.ListArray:
        chunk_words = list(
            map(regex.compile(PRETOKENIZE_PATTERN).findall, chunks.to_numpy(False))
        )
        words = pa.array(list(chain.from_iterable(chunk_words)), pa.string())
        tokens = Ragged.of_lists(
            self._words.tokens(words, partial(self._encode_words, conn))
        )
        return Ragged(
            tokens.values,
            tokens.offsets[lengths_to_offsets(list(map(len, chunk_words)))],
        ).to_lists()

    def _encode_words(
        self, conn: duckdb.DuckDBPyConnection, words: pa.Array
    ) -> pa.ListArray:
        needs_split = pc.binary_length(words).to_numpy() > max(
            _LONG_WORD_BYTES, self._token_bytes.max()
        )
        if not needs_split.any():
            return self._contract(conn, words, whole_words=True)
        merge = partial(self._contract, conn, whole_words=False)
        tokens = [
            encode_by_pieces(
                words.filter(needs_split), merge, self._token_bytes
            ).to_lists()
        ]
        if not needs_split.all():
            tokens.append(
                self._contract(conn, words.filter(~needs_split), whole_words=True)
            )
        return pa.concat_arrays(tokens).take(
            np.argsort(np.argsort(~needs_split, stable=True))
        )

    def _contract(
        self, conn: duckdb.DuckDBPyConnection, words: pa.Array, whole_words: bool
    ) -> pa.ListArray:
        """Run the recursive merge query, trying a vocabulary lookup first if ``whole_words``."""
        word_bytes = Ragged.of_bytes(words)
        is_long = word_bytes.lengths > _LONG_WORD_BYTES
        results = []
        for mask, step_sql in (
            (~is_long, MERGE_LEFTMOST_PAIR_SQL),
            (is_long, MERGE_LEFTMOST_PAIR_AND_REPEATS_SQL),
        ):
            if len(indices := np.flatnonzero(mask).astype(np.int32)):
                word_table = pa.table(
                    {"word": indices, "bytes": words.take(indices).cast("binary")}
                )
                conn.register("words", word_table if whole_words else word_table[:0])
                conn.register(
                    "symbols", self._symbols(indices, word_bytes.take(indices))
                )
                results.append(
                    pa.table(conn.sql(ENCODE_WORDS_SQL.format(step=step_sql)))
                )
        rows = pa.concat_tables(results).sort_by("word")
        offsets = lengths_to_offsets(np.bincount(rows["word"].to_numpy()))
        return Ragged(rows["token"].to_numpy(), offsets).to_lists()

    def _symbols(self, indices: np.ndarray, words: Ragged) -> pa.Table:
        """Build the initial symbol table, with one row per byte of each word."""
        token = self._byte_tokens[words.values]
        next_token = np.roll(token, -1)
        next_token[words.offsets[1:] - 1] = -1
        word_id = np.repeat(indices, words.lengths)
        position = concat_ranges(0, words.lengths).astype(np.int32)
        return pa.table(
            {"word": word_id, "place": position, "token": token, "follower": next_token}
        )

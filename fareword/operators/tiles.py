"""A sparse matrix partitioned into cached tiles, so that multiplication shuffles only vectors.

A tile is the intersection of a row band and a column band. The vector of a row or column is
replicated only to the tiles in its band. The shuffle size of a multiplication therefore scales with
the number of bands, regardless of the entries per tile or the session's shuffle partition count.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fareword.limits import TILE_ENTRIES
from fareword.operators.summaries import count_by

# Approximate task memory used by one vector, measured in matrix entries.
_ENTRIES_PER_VECTOR = 8

# Candidate band counts: 1, 2, 3, 4, 6, 8, 12 and so on.
_BAND_COUNTS = sorted(base << shift for base in (1, 3) for shift in range(24))


class TiledMatrix:
    """A ``(row, column, value)`` matrix, shuffled once and cached until ``exit_stack`` closes.

    Keys are scalars, such as numbers or strings. ``entries`` has one ``tile`` per partition.
    """

    def __init__(self, entries: DataFrame, exit_stack: ExitStack):
        entries.persist()
        try:
            self._row_bands, self._column_bands = _choose_grid_shape(entries)
            tile = self._first_tile() + _hash_to_band("column", self._column_bands)
            partitioned = self._deal(
                entries.select(tile.alias("tile"), "row", "column", "value")
            )
            self.entries = partitioned.sortWithinPartitions("tile").persist()
            exit_stack.callback(self.entries.unpersist)
            # Spark only uses a cache's partitioning and sort order once it is materialised.
            self.entries.count()
        finally:
            entries.unpersist()

    def gram_times(self, vectors: DataFrame, vector_cols: Sequence[str]) -> DataFrame:
        """Compute ``A @ A.T @ v`` for each column ``v`` in ``vector_cols``, keyed by ``row``.

        Null values are treated as 0. Entries with a null key are ignored.
        """
        first_tile = self._first_tile()
        tile = F.explode(
            F.sequence(first_tile, first_tile + self._column_bands - 1)
        ).alias("tile")
        partial_sums = self._tile_products(
            vectors.select(tile, "row", *vector_cols), "row", "column", vector_cols
        )
        # Replace each partial sum with its column total, so totals go only to tiles that need them.
        totals = (
            f"sum({name}) OVER (PARTITION BY `column`) AS {name}"
            for name in vector_cols
        )
        column_totals = partial_sums.selectExpr("tile", "`column`", *totals)
        partial_sums = self._tile_products(column_totals, "column", "row", vector_cols)
        return partial_sums.groupBy("row").agg(
            *(F.expr(f"sum({name}) AS {name}") for name in vector_cols)
        )

    def _tile_products(
        self, vectors: DataFrame, source: str, target: str, vector_cols: Sequence[str]
    ) -> DataFrame:
        """Multiply each entry by its ``source`` key's vector and sum by tile and ``target`` key."""

        # Nested so that it is pickled by value and executors don't need this package installed.
        def multiply(entries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
            keys = pc.unique(entries[target])
            target_idx = pc.index_in(entries[target], keys).to_numpy().astype(np.intp)
            source_idx = (
                pc.index_in(entries[source], tile_vectors[source])
                .to_numpy()
                .astype(np.intp)
            )
            values = entries["value"].fill_null(0).to_numpy()
            sums = {"tile": entries["tile"][: len(keys)], target: keys}
            for name in vector_cols:
                terms = values * tile_vectors[name].fill_null(0).to_numpy()[source_idx]
                sums[name] = pa.array(np.bincount(target_idx, terms), pa.float64())
            return pa.table(sums)

        entries = self.entries.where(
            F.col("row").isNotNull() & F.col("column").isNotNull()
        )
        entries = entries.withColumn("value", F.col("value").cast("double"))
        fields = [entries.schema["tile"], entries.schema[target]]
        fields += [StructField(name, DoubleType()) for name in vector_cols]
        tiles = entries.groupBy("tile").cogroup(self._deal(vectors).groupBy("tile"))
        return tiles.applyInArrow(multiply, StructType(fields))

    def _first_tile(self) -> Column:
        return _hash_to_band("row", self._row_bands) * self._column_bands

    def _deal(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._row_bands * self._column_bands, "tile")


def _hash_to_band(key: str, num_bands: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(key), key), F.lit(num_bands)).cast("int")


def _choose_grid_shape(entries: DataFrame) -> tuple[int, int]:
    """Choose the row and column band counts that minimise the expected number of shuffled vectors.

    The grid needs at least one tile per core. Neither the mean tile size, including vectors, nor a
    tile's share of the largest row or column may exceed ``TILE_ENTRIES``.
    """
    spark = entries.sparkSession
    max_entries = TILE_ENTRIES.of(spark)
    cores = spark.sparkContext.defaultParallelism
    row_counts, row_sizes, max_row_sizes = _key_size_histogram(entries, "row")
    column_counts, column_sizes, max_column_sizes = _key_size_histogram(
        entries, "column"
    )

    def estimate_cost(grid: tuple[int, int]) -> tuple[bool, float]:
        row_bands, column_bands = grid
        num_tiles = row_bands * column_bands
        bands_per_column = row_bands * (1 - (1 - 1 / row_bands) ** column_sizes)
        num_vectors = row_counts.sum() * column_bands + column_counts @ bands_per_column
        tile_load = max(
            (row_counts @ row_sizes + _ENTRIES_PER_VECTOR * num_vectors) / num_tiles,
            max_row_sizes.max(initial=0) / column_bands,
            max_column_sizes.max(initial=0) / row_bands,
        )
        return tile_load > max_entries or num_tiles < cores, num_vectors + num_tiles

    return min(product(_BAND_COUNTS, repeat=2), key=estimate_cost)


def _key_size_histogram(entries: DataFrame, key: str) -> np.ndarray:
    """Bucket keys by log2 of their entry count; return each bucket's count, mean and max size."""
    buckets = count_by(entries, [key], "size").groupBy(F.floor(F.log2("size")))
    bucket_stats = buckets.agg(F.count("*"), F.avg("size"), F.max("size")).collect()
    return np.array(sorted(bucket_stats), dtype=float).reshape(-1, 4).T[1:]

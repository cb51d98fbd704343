"""Factor analysis of a sparse matrix that is large in both dimensions.

The top singular vectors are computed by subspace iteration with momentum (Xu et al., 2018), then
rotated to make each row's loadings sparse (Rohe and Zeng, 2023). Matrix products are computed tile
by tile, and the driver only collects aggregates whose size is independent of the matrix size. Both
steps run to convergence, so the result doesn't depend on the random initialization.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fareword.operators.summaries import compute_gram_matrix
from fareword.operators.tiles import TiledMatrix
from fareword.sources.scratch import checkpoint

# Extra dimensions beyond those requested, to speed up convergence of the top components.
_OVERSAMPLING_DIMS = 6

# Components with less than this fraction of the largest variance are treated as zero.
_EPSILON = 1e-9

_ROTATION_TOLERANCE = 1e-12
_MAX_ROTATION_STEPS = 100_000


def compute_rotated_factors(
    entries: DataFrame,
    k: int,
    tolerance: float = 1e-4,
    max_passes: int = 300,
    seed: int = 0,
) -> DataFrame:
    """Compute ``loadings`` on ``k`` factors for each ``row`` of a ``(row, column, value)`` matrix.

    Rows are L2-normalized so they have equal weight, and each loadings array has unit norm. Returns
    fewer factors if the matrix rank is below ``k``. Iteration stops when no factor's residual
    exceeds ``tolerance`` times the largest variance. Raises ``ArithmeticError`` on non-convergence.
    """
    with ExitStack() as exit_stack:
        vectors = _compute_top_singular_vectors(
            _RowNormalizedMatrix(entries, exit_stack), k, tolerance, max_passes, seed
        )
    factors = _factors(vectors)
    if not factors:
        return vectors.select("row", F.array().cast("array<double>").alias("loadings"))
    norm = F.sqrt(sum(factor * factor for factor in factors))
    vectors = checkpoint(
        _with_factors(
            vectors, [F.coalesce(F.try_divide(f, norm), F.lit(0.0)) for f in factors]
        )
    )
    rotated = _multiply_factors(vectors, _fit_quartimax_rotation(vectors))
    return rotated.select("row", F.array(*_factors(rotated)).alias("loadings"))


class _RowNormalizedMatrix:
    """A matrix ``A`` with L2-normalized rows, tiled once for repeated multiplication."""

    def __init__(self, entries: DataFrame, exit_stack: ExitStack):
        self._tiles = TiledMatrix(entries, exit_stack)

    def times_noise(self, n_components: int, seed: int) -> DataFrame:
        """Return each row's original norm (``length``) and its random projections as factors."""
        value = F.col("value")
        norm = F.sqrt(F.sum(value * value))
        random_weights = (
            F.hash("column", F.lit(seed), F.lit(i)) / 2**31 for i in range(n_components)
        )
        projections = (
            F.try_divide(F.sum(value * weight), norm) for weight in random_weights
        )
        by_row = self._tiles.entries.groupBy("row")
        return checkpoint(
            by_row.agg(norm.alias("length"), *_alias_factors(projections))
        )

    def with_images(self, df: DataFrame) -> DataFrame:
        """Add an ``image`` column for each factor, computed as ``A @ A.T @ factor``."""
        factors = (
            F.expr(f"try_divide({name}, length)") for name in _columns_with_prefix(df)
        )
        scaled = df.select("row", *_alias_factors(factors, "image"))
        products = self._tiles.gram_times(scaled, _columns_with_prefix(scaled, "image"))
        images = {
            name: F.try_divide(name, "length")
            for name in _columns_with_prefix(products, "image")
        }
        return checkpoint(df.join(products, "row").withColumns(images))


def _compute_top_singular_vectors(
    matrix: _RowNormalizedMatrix, k: int, tolerance: float, max_passes: int, seed: int
) -> DataFrame:
    """Return the top ``k`` left singular vectors as factors, signed to have positive skewness."""
    df = matrix.times_noise(k + _OVERSAMPLING_DIMS, seed)
    for _ in range(max_passes):
        df = matrix.with_images(df)
        variances, coefficients, residuals = _rayleigh_ritz(df)
        if (residuals[:k] <= tolerance * variances.max(initial=0)).all():
            vectors = _multiply_factors(
                df.select("row", *_columns_with_prefix(df)), coefficients[:, :k]
            )
            third_moments = vectors.agg(
                F.array(*(F.sum(f**3) for f in _factors(vectors)))
            ).first()[0]
            return _multiply_factors(
                vectors, np.diag(np.where(np.less(third_moments, 0), -1.0, 1.0))
            )

        # This Chebyshev-style recurrence damps components below the smallest tracked variance.
        min_variance = variances[-1]
        recurrence = [[1, 0], [-min_variance / 2, 1], [-((min_variance / 4) ** 2), 0]]
        input_cols = [
            name
            for prefix in ("image", "factor", "earlier")
            for name in _columns_with_prefix(df, prefix)
        ]
        df = _multiply_terms(
            df,
            input_cols,
            np.kron(recurrence, coefficients)[: len(input_cols)],
            ["factor", "earlier"],
        )
    raise ArithmeticError(f"the factors did not settle in {max_passes} passes")


def _rayleigh_ritz(df: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the linear combinations of the factors that best approximate singular vectors.

    Returns their variances, coefficients (one column each) and residual norms, ordered by
    descending variance.
    """
    gram = compute_gram_matrix(
        df, [*map(F.col, _columns_with_prefix(df) + _columns_with_prefix(df, "image"))]
    )
    (factor_gram, cross_gram), (_, image_gram) = (
        np.hsplit(half, 2) for half in np.vsplit(gram, 2)
    )
    scale = 1 / np.sqrt(np.where(np.diag(factor_gram) > 0, np.diag(factor_gram), 1))
    eigenvalues, eigenvectors = np.linalg.eigh(factor_gram * np.outer(scale, scale))
    is_nonzero = eigenvalues > _EPSILON * eigenvalues.max(initial=0)
    orthonormal_basis = (
        scale[:, None] * eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    )

    variances, rotation = np.linalg.eigh(
        orthonormal_basis.T @ cross_gram @ orthonormal_basis
    )
    top_indices = np.flatnonzero(variances > _EPSILON * variances.max(initial=0))[::-1]
    variances = variances[top_indices]
    coefficients = orthonormal_basis @ rotation[:, top_indices]
    squared_residuals = (
        np.diag(coefficients.T @ image_gram @ coefficients) - variances**2
    )
    return variances, coefficients, np.sqrt(np.maximum(squared_residuals, 0))


def _fit_quartimax_rotation(vectors: DataFrame) -> np.ndarray:
    """Find the rotation that maximizes the sum of the loadings' fourth powers.

    Signs are chosen so that large loadings are positive. The objective depends only on moments up
    to fourth order, which are computed in a single pass.
    """
    terms = [*_factors(vectors), F.lit(1.0)]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    pair_index = np.zeros((len(terms), len(terms)), dtype=int)
    for i, (a, b) in enumerate(pairs):
        pair_index[a, b] = pair_index[b, a] = i
    moments = compute_gram_matrix(vectors, [terms[a] * terms[b] for a, b in pairs])[
        pair_index
    ][..., pair_index]

    def sum_cubed_loadings(rotation: np.ndarray) -> np.ndarray:
        """Return ``sum(term * loading**3)`` for each term and rotated factor."""
        return (
            (moments[:, :-1, :-1, :-1] @ rotation * rotation).sum(2) * rotation
        ).sum(1)

    # Start from a random rotation: the identity can be a minimum where the iteration gets stuck.
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(terms) - 1,) * 2)
    )[0]
    previous_objective = 0.0
    for _ in range(_MAX_ROTATION_STEPS):
        u, singular_values, vt = np.linalg.svd(sum_cubed_loadings(rotation)[:-1])
        rotation = u @ vt
        if singular_values.sum() <= previous_objective * (1 + _ROTATION_TOLERANCE):
            return rotation * np.where(sum_cubed_loadings(rotation)[-1] < 0, -1, 1)
        previous_objective = singular_values.sum()
    raise ArithmeticError(f"the rotation did not settle in {_MAX_ROTATION_STEPS} steps")


def _multiply_factors(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Multiply each row's factors by a small matrix."""
    return _multiply_terms(vectors, _columns_with_prefix(vectors), matrix, ["factor"])


def _multiply_terms(
    df: DataFrame, input_cols: list[str], matrix: np.ndarray, prefixes: list[str]
) -> DataFrame:
    """Replace ``input_cols`` with their product with ``matrix``, naming outputs by ``prefixes``."""
    output_cols = [
        f"{prefix}_{i}"
        for prefix in prefixes
        for i in range(matrix.shape[1] // len(prefixes))
    ]
    passthrough_df = df.drop(*input_cols)
    if not output_cols:
        return passthrough_df

    # Nested so that it is pickled by value and executors don't need this package installed.
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack(
                [batch[name].fill_null(0).to_numpy() for name in input_cols]
            )
            passthrough = batch.drop_columns(input_cols)
            yield pa.record_batch(
                [*passthrough.columns, *(matrix.T @ values)],
                passthrough.schema.names + output_cols,
            )

    fields = [
        *passthrough_df.schema,
        *(StructField(name, DoubleType()) for name in output_cols),
    ]
    return df.mapInArrow(multiply, StructType(fields))


def _columns_with_prefix(vectors: DataFrame, prefix: str = "factor") -> list[str]:
    return [name for name in vectors.columns if name.startswith(f"{prefix}_")]


def _factors(vectors: DataFrame) -> list[Column]:
    return [F.col(name) for name in _columns_with_prefix(vectors)]


def _alias_factors(factors: Iterable[Column], prefix: str = "factor") -> list[Column]:
    return [factor.alias(f"{prefix}_{i}") for i, factor in enumerate(factors)]


def _with_factors(vectors: DataFrame, factors: Sequence[Column]) -> DataFrame:
    passthrough_cols = (
        name for name in vectors.columns if not name.startswith("factor_")
    )
    return vectors.select(*passthrough_cols, *_alias_factors(factors))

"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good text and one on bad. Each text is compressed with both,
in chunks so that the dictionary has the same effect throughout a long text. The difference in
compressed size per input byte is the *gain*, which a logistic regression maps to the probability of
good quality. The regression is fitted on examples held out from dictionary training.

Training lines are deduplicated, and lines that occur under both labels are dropped. Otherwise
common boilerplate could end up in only one dictionary and dominate the score of every short text
that contains it.

Highly repetitive text compresses to almost nothing with either dictionary and so has no gain, just
like a very short good text. To distinguish them, the smaller compressed size is also a feature.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareword.llm.common.documents import text_or_empty
from fareword.llm.common.examples import sample_examples
from fareword.llm.common.tasks import prepare_workers
from fareword.llm.common.workspace import workspace
from fareword.operators.partitioning import ensure_parallelism
from fareword.operators.ranking import top_k

DEFAULT_THRESHOLD = 0.3

_BAD, _GOOD = 0, 1
_PIECE_BYTES, _FRAME_BYTES, _LEVEL = 512, 9, 3

# Training uses at most one line per _BYTES_PER_LINE bytes of dictionary size, and the dictionary is
# capped at a quarter of the training data size. Long lines are split into multiple samples.
_BYTES_PER_LINE, _LINE_CHARACTERS = 8, 256
_MIN_TRAINING_BYTES = 1 << 11

_RIDGE = 0.03
_NEWTON_STEPS = 200
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class QualityModel:
    """The two Zstandard dictionaries and the regression coefficients (intercept, gain, size)."""

    bad: bytes
    good: bytes
    curve: tuple[float, float, float]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 4000,
    dictionary_bytes: int = 1 << 18,
) -> QualityModel:
    """Train on the documents that ``labels`` (``doc_id``, ``quality``) marks 1 (good) or 0 (bad).

    Samples at most ``examples_per_label`` documents per class: half for its dictionary and half for
    the logistic regression, which is corrected to the true class proportions. Each dictionary is
    trained on at most ``dictionary_bytes / 8`` lines. Other labels, nulls and empty texts are
    ignored. With too few examples to separate the classes, scores are close to the fraction of good
    labels, or 0.5 if there are no examples.
    """
    prepare_workers(docs.sparkSession)
    valid_labels_df = labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    valid_labels_df = valid_labels_df.where(F.col("label").isin(_BAD, _GOOD)).distinct()
    examples = sample_examples(
        docs, valid_labels_df.join(docs.select("doc_id"), "doc_id"), examples_per_label
    )
    with workspace(docs.sparkSession, "quality") as materialize:
        texts = materialize(examples.texts)
        # Split by text hash so that duplicates can't leak from dictionary training to calibration.
        is_calibration = F.pmod(F.xxhash64("text"), F.lit(2)) == 1
        lines = materialize(_select_discriminative_lines(texts.where(~is_calibration)))
        bad_dict, good_dict = (
            _train_dictionary(lines.where(F.col("label") == label), dictionary_bytes)
            for label in (_BAD, _GOOD)
        )
        features_df = texts.where(is_calibration).select(
            "label", _compression_features(bad_dict, good_dict).alias("measures")
        )
        feature_table = features_df.select("label", "measures.*").toArrow()
    columns = [
        column.to_numpy()
        for column in feature_table.sort_by(_ascending_sort_keys(feature_table)).columns
    ]
    return QualityModel(
        bad_dict,
        good_dict,
        _fit_logistic_regression(columns[0], np.stack(columns[1:], 1), examples.totals),
    )


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is good quality.

    Null or empty texts score 0. Texts are never truncated, and identical texts get the same score.
    Duplicate rows and null IDs are passed through, and other columns are ignored. Empty input
    produces an empty result.
    """
    prepare_workers(docs.sparkSession)
    texts = ensure_parallelism(docs.select("doc_id", "text"), "doc_id")
    return texts.select("doc_id", _predict_probability(model).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep rows whose ``score`` is at least ``threshold``, preserving all columns."""
    prepare_workers(docs.sparkSession)
    return ensure_parallelism(docs, "doc_id").where(
        _predict_probability(model) >= threshold
    )


def _predict_probability(model: QualityModel) -> Column:
    features = _compression_features(model.bad, model.good)
    intercept, gain_coef, size_coef = model.curve
    log_odds = intercept + gain_coef * features["gain"] + size_coef * features["size"]
    return F.when(text_or_empty() == "", 0.0).otherwise(1 / (1 + F.exp(-log_odds)))


def _compression_features(bad_dict: bytes, good_dict: bytes) -> Column:
    """Compute the ``gain`` and the smaller compressed ``size`` of ``text``, both per input byte."""

    @F.arrow_udf("gain double, size double")
    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            _build_compressor(bad_dict).compress,
            _build_compressor(good_dict).compress,
        ]
        for texts in batches:
            ratios = np.zeros((len(texts), 2))
            for row_idx, text in enumerate(texts):
                data = text.as_py()
                chunks = [
                    data[i : i + _PIECE_BYTES]
                    for i in range(0, len(data), _PIECE_BYTES)
                ]
                raw_size = max(len(data) + _FRAME_BYTES * len(chunks), 1)
                ratios[row_idx] = [
                    sum(map(len, map(compress, chunks))) / raw_size
                    for compress in compressors
                ]
            gain = ratios[:, _BAD] - ratios[:, _GOOD]
            yield pa.StructArray.from_arrays(
                [gain, ratios.min(axis=1)], ["gain", "size"]
            )

    return compute_features(text_or_empty().cast("binary"))


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _select_discriminative_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct ``line`` that occurs under exactly one ``label``."""
    pattern = F.lit(rf"[^\n]{{1,{_LINE_CHARACTERS}}}")
    line = F.explode(F.regexp_extract_all(F.make_valid_utf8("text"), pattern, 0))
    return (
        texts.select("label", line.alias("line"))
        .groupBy("line")
        .agg(F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
        .dropna()
    )


def _train_dictionary(lines: DataFrame, size: int) -> bytes:
    """Train a Zstandard dictionary on a hash-based sample of ``lines``.

    If the sample is too small to train on, return it as a raw content dictionary.
    """
    sampled_df = top_k(
        lines.select("line"), size // _BYTES_PER_LINE, [F.xxhash64("line")]
    )
    samples = [
        f"{line}\n".encode() for line in sampled_df.toArrow()["line"].to_pylist()
    ]
    size = min(size, sum(map(len, samples)) // 4)
    if size < _MIN_TRAINING_BYTES:
        return b"".join(samples)
    return zstandard.train_dictionary(
        size, samples, k=200, d=8, level=_LEVEL
    ).as_bytes()


def _ascending_sort_keys(table: pa.Table) -> list[tuple[str, str]]:
    return [(name, "ascending") for name in table.column_names]


def _fit_logistic_regression(
    labels: np.ndarray, features: np.ndarray, class_counts: dict
) -> tuple[float, float, float]:
    """Fit by Newton's method on standardized features, with a small L2 penalty."""
    prior_log_odds = float(
        np.log((class_counts.get(_GOOD, 0) + 1) / (class_counts.get(_BAD, 0) + 1))
    )
    sample_counts = np.bincount(labels, minlength=2)
    if not sample_counts.all():
        return prior_log_odds, 0.0, 0.0

    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-6)
    design = np.c_[np.ones(len(labels)), (features - mean) / scale]
    weights = np.zeros(3)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (probs * (1 - probs)) @ design + _RIDGE * np.eye(3)
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - _RIDGE * weights)
        weights += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < _TOLERANCE:
            coefs = weights[1:] / scale
            sample_log_odds = np.log(
                (sample_counts[_GOOD] + 1) / (sample_counts[_BAD] + 1)
            )
            return (
                float(weights[0] - coefs @ mean + prior_log_odds - sample_log_odds),
                *coefs.tolist(),
            )
    raise ArithmeticError(f"the calibration did not converge in {_NEWTON_STEPS} steps")

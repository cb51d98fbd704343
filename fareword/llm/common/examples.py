"""Bounded, deterministic sampling of labelled texts for training classifiers."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.llm.common.documents import text_or_empty

MAX_LABELS = 256


class LabeledExamples(NamedTuple):
    """Sampled ``texts`` (``label``, ``text``) and the row count per label before sampling."""

    texts: DataFrame
    totals: dict


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> LabeledExamples:
    """Sample the full texts of up to ``max_per_label`` documents per label by hashing their ids.

    ``labels`` has the columns ``doc_id`` and ``label``. Rows where either is null are excluded
    from the sample, as are empty texts.
    """
    labels = labels.select("doc_id", "label").dropna()
    totals = dict(labels.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1))
    if len(totals) > MAX_LABELS:
        raise ValueError(f"a classifier can't have more than {MAX_LABELS} labels")

    # Downsample each label to about twice its quota so a skewed label can't overload one task.
    fraction = F.lit(0.0)
    if totals:
        pairs = (
            (label, 2 * (max_per_label + 16) / total) for label, total in totals.items()
        )
        fraction = F.create_map(*(F.lit(item) for pair in pairs for item in pair))[
            F.col("label")
        ]
    sample_key = F.xxhash64(F.col("doc_id").cast("long")) / 2.0**64 + 0.5
    candidates = F.array_sort(
        F.collect_set(F.struct(sample_key.alias("lot"), "doc_id"))
    )
    sampled_ids = (
        labels.where(sample_key < fraction)
        .groupBy("label")
        .agg(F.slice(candidates, 1, max_per_label).alias("lots"))
        .select("label", F.explode("lots.doc_id").alias("doc_id"))
    )
    texts = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .where(F.col("text") != "")
    )
    return LabeledExamples(texts.select("label", "text"), totals)

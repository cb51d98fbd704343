"""Topic modelling: find groups of words that co-occur in the same books."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.operators.factors import compute_rotated_factors
from fareword.operators.joins import lookup_join
from fareword.operators.ranking import top_k_per_group
from fareword.plans.books.library import with_document_frequency
from fareword.sources.scratch import checkpoint

# Additive smoothing for topic weights, so a book that fits no topic gets a uniform distribution.
_BASE_WEIGHT = 1e-6


class TopicModel(NamedTuple):
    """A fitted model: each book's topic ``share`` in ``mixes``, and top words in ``words``."""

    mixes: DataFrame
    words: DataFrame

    def by_book(self, books: DataFrame) -> DataFrame:
        """Return each book's title and topic shares, with each topic's top words as one string."""
        top_words = F.array_sort(F.collect_list(F.struct("word_rank", "word")))["word"]
        labels = self.words.groupBy("topic").agg(
            F.array_join(top_words, " ").alias("leading_words")
        )
        with_titles = self.mixes.join(
            books.select("book_id", "title"), "book_id", "left"
        )
        labelled = lookup_join(with_titles, checkpoint(labels), ["topic"], "left")
        return labelled.select("book_id", "title", "topic", "share", "leading_words")


def fit_topic_model(
    counts: DataFrame, topics: int = 10, num_top_words: int = 10, seed: int = 0
) -> TopicModel:
    """Fit topics to ``(book_id, word, n)`` counts; yields fewer topics if there are too few books.

    Topics are the rotated factors of the TF-IDF matrix. A book's topic distribution is proportional
    to its squared positive loadings. The full vocabulary is used, and books are weighted equally
    regardless of length. The factors are iterated to convergence, so ``seed`` has little effect.
    """
    counts, num_books = with_document_frequency(counts)
    tf_idf = (1 + F.log("n")) * F.log((num_books + 1) / F.col("book_count"))
    matrix = counts.select("book_id", F.xxhash64("word"), tf_idf).toDF(
        "row", "column", "value"
    )

    strengths = F.transform(
        "loadings", lambda x: F.greatest(x, F.lit(0.0)) ** 2 + _BASE_WEIGHT
    )
    total = F.aggregate("strengths", F.lit(0.0), lambda acc, x: acc + x)
    distributions = checkpoint(
        compute_rotated_factors(matrix, topics, seed=seed)
        .select(F.col("row").alias("book_id"), strengths.alias("strengths"))
        .select("book_id", F.transform("strengths", lambda x: x / total).alias("mix"))
    )
    return TopicModel(
        mixes=distributions.select(
            "book_id", F.posexplode("mix").alias("topic", "share")
        ),
        words=_get_top_words(counts, distributions, topics, num_top_words),
    )


def _get_top_words(
    counts: DataFrame, distributions: DataFrame, topics: int, k: int
) -> DataFrame:
    """Return the ``k`` words most overrepresented in each topic relative to the corpus."""
    weighted_counts = (
        F.sum(F.col("n") * F.get("mix", topic)) for topic in range(topics)
    )
    word_counts = checkpoint(
        lookup_join(counts, distributions, ["book_id"])
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.array(*weighted_counts).alias("by_topic"))
    )
    topic_totals = word_counts.agg(
        *(F.sum(F.col("by_topic")[topic]) for topic in range(topics))
    ).first()
    topic_totals = [total or 0.0 for total in topic_totals]
    topic_words = word_counts.select(
        "word", "n", F.posexplode("by_topic").alias("topic", "uses")
    ).dropna()
    rate = F.col("uses") / F.lit(topic_totals)[F.col("topic")]
    scored = topic_words.withColumn(
        "relevance", rate * F.log(rate * sum(topic_totals) / F.col("n"))
    )
    ranked = top_k_per_group(
        scored, k, ["topic"], [F.desc("relevance"), "word"], "word_rank"
    )
    return ranked.select("topic", "word_rank", "word", "relevance")

"""Per-book analysis: top words, TF-IDF keywords, and comparison of translations with originals.

Every job here starts from counts keyed by book and word. This composite key avoids skew, even when
a single book makes up much of the corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.operators.joins import fits_broadcast, make_joiner, lookup_join
from fareword.operators.ranking import top_k_per_group
from fareword.operators.summaries import count_by
from fareword.operators.words import StopList, count_words, drop_punctuation
from fareword.sources.scratch import checkpoint, stage


def count_words_by_book(
    lines: DataFrame, books: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Count words per book, excluding punctuation and the stop words of the book's language.

    ``stop_words`` has ``(word, lang)`` rows. None are removed from a book of unknown language.
    """
    counts = drop_punctuation(count_words(lines, ["book_id"]))
    languages = books.select("book_id", "lang")
    counts = make_joiner(counts, ["book_id"], fits_broadcast(languages), keys=lines)(
        languages, "left"
    )
    filtered = lookup_join(counts, stop_words, ["lang", "word"], "left_anti")
    return filtered.select("book_id", "word", "n")


def top_words_by_book(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words per book from the output of ``count_words_by_book``."""
    ranked = top_k_per_group(counts, k, ["book_id"], [F.desc("n"), "word"], "word_rank")
    return ranked.select("book_id", "word_rank", "word", "n")


def with_document_frequency(counts: DataFrame) -> tuple[DataFrame, int]:
    """Add each word's document frequency as ``book_count``; also return the number of books."""
    counts = stage(counts)
    doc_freqs = checkpoint(count_by(counts, ["word"], "book_count"))
    return (
        lookup_join(counts, doc_freqs, ["word"]),
        counts.select("book_id").distinct().count(),
    )


def extract_keywords(lines: DataFrame, stop_list: StopList, k: int = 10) -> DataFrame:
    """Return the top ``k`` keywords per book, ranked by TF-IDF.

    The score is ``n * log(num_books / book_count)``.
    """
    counts, num_books = with_document_frequency(
        stop_list.clean(count_words(lines, ["book_id"]))
    )
    scored = counts.withColumn(
        "score", F.col("n") * F.log(num_books / F.col("book_count"))
    )
    # Rank on scores rounded to six decimals so that floating-point error doesn't break ties.
    order = [F.rint(F.col("score") * 1e6).desc(), "word"]
    ranked = top_k_per_group(scored, k, ["book_id"], order, "word_rank")
    return ranked.select("book_id", "word_rank", "word", "n", "book_count", "score")


def compare_editions(
    lines: DataFrame, books: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Compare translations with originals by cleaned token count, vocabulary size and overlap."""
    originals = books.select(F.col("book_id").alias("original_id"))
    pairs = lookup_join(
        books.select("book_id", "original_id").dropna(),
        originals,
        ["original_id"],
        "left_semi",
    )
    pairs = checkpoint(pairs.select("book_id", "original_id"))
    editions = pairs.select(
        F.explode(F.array("book_id", "original_id")).alias("book_id")
    )
    edition_lines = lookup_join(lines, editions.distinct(), ["book_id"], "left_semi")
    counts = stage(count_words_by_book(edition_lines, books, stop_words))

    original_words = counts.toDF("original_id", "word", "original_n")
    translation_stats = (
        lookup_join(counts, pairs, ["book_id"])
        .join(original_words, ["original_id", "word"], "left")
        .groupBy("book_id")
        .agg(
            F.sum("n").alias("tokens"),
            F.count("*").alias("distinct_words"),
            F.count("original_n").alias("shared_words"),
        )
    )
    original_stats = original_words.groupBy("original_id").agg(
        F.sum("original_n").alias("original_tokens"),
        F.count("*").alias("original_distinct_words"),
    )
    metric_cols = [
        "tokens",
        "distinct_words",
        *original_stats.columns[1:],
        "shared_words",
    ]
    return (
        lookup_join(pairs, original_stats, ["original_id"], "left")
        .join(translation_stats, "book_id", "left")
        .select("book_id", "original_id", *metric_cols)
        .fillna(0, metric_cols)
    )

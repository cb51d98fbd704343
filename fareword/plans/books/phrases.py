"""Adjacent-word analysis: bigrams, collocations and TextRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.functions.text import bigrams, split_tokens, strip_punctuation
from fareword.operators.joins import lookup_join
from fareword.operators.ordering import pair_adjacent_runs
from fareword.operators.pagerank import undirected_page_rank
from fareword.operators.summaries import count_by
from fareword.operators.words import StopList
from fareword.plans.books.reading import LINE_KEY
from fareword.sources.scratch import checkpoint, stage

BIGRAM_COLUMNS = ("first_word", "second_word")


def count_bigrams(lines: DataFrame, stop_list: StopList) -> DataFrame:
    """Count bigrams, including those that span line breaks within a book.

    Bigrams are built before cleaning, so removing a stop word doesn't pair up its neighbours.
    Within-line bigrams are built map-side; only each line's first and last tokens are shuffled.
    """
    non_empty = lines.select(*LINE_KEY, F.trim("line").alias("line")).where(
        F.col("line") != ""
    )
    tokens = non_empty.select(
        F.array_remove(split_tokens(F.lower("line")), "").alias("tokens")
    )
    within_lines = tokens.select(F.inline(bigrams(F.col("tokens"))))

    boundaries = non_empty.select(
        "book_id",
        F.col("line_no").alias("place"),
        F.lower(F.substring_index("line", " ", 1)).alias("head"),
        F.lower(F.substring_index("line", " ", -1)).alias("tail"),
    )
    min_line, max_line = lines.agg(F.min("line_no"), F.max("line_no")).first()
    across_lines = pair_adjacent_runs(
        boundaries, "book_id", span=(max_line or 0) - (min_line or 0)
    )

    counts = count_by(within_lines.union(across_lines), BIGRAM_COLUMNS, "n")
    return stop_list.clean(stop_list.clean(counts, "first_word"), "second_word")


def find_collocations(lines: DataFrame, stop_list: StopList) -> DataFrame:
    """Find recurring bigrams that occur more often than their marginal word counts predict.

    ``expected`` is the count under independence, and ``score`` the log-likelihood ratio against it.
    Ranking by score surfaces fixed phrases, whereas ranking by count favours pairs of common words.
    Tokens with no letter or digit are excluded, as are stop words with attached punctuation.
    """
    bigram_counts = count_bigrams(lines, stop_list)
    for word_col in BIGRAM_COLUMNS:
        bigram_counts = stop_list.drop_from(
            bigram_counts.withColumn("bare", strip_punctuation(word_col)), "bare"
        )
    bigram_counts = stage(bigram_counts.drop("bare"))
    total = bigram_counts.agg(F.sum("n")).scalar()
    recurring = bigram_counts.where(F.col("n") > 1)
    for word_col in BIGRAM_COLUMNS:
        marginals = checkpoint(
            bigram_counts.groupBy(word_col).agg(F.sum("n").alias(f"{word_col}_n"))
        )
        recurring = lookup_join(recurring, marginals, [word_col])
    n, expected = F.col("n"), F.col("expected")
    score = 2 * (n * F.log(n / expected) - (n - expected))
    return (
        recurring.withColumn(
            "expected", F.col("first_word_n") / total * F.col("second_word_n")
        )
        .where(n > expected)
        .select(*BIGRAM_COLUMNS, n, expected, score.alias("score"))
    )


def compute_text_rank(
    lines: DataFrame, stop_list: StopList, iterations: int = 10
) -> DataFrame:
    """Score words with TextRank: PageRank on the graph of adjacent words in cleaned lines.

    A word scores highly when it is adjacent to many distinct high-scoring words.
    """
    pairs = stop_list.clean_neighbours(lines, LINE_KEY)
    edges = count_by(
        pairs.where(F.col("first_word") != F.col("second_word")),
        [
            F.least(*BIGRAM_COLUMNS).alias("src"),
            F.greatest(*BIGRAM_COLUMNS).alias("dst"),
        ],
        "weight",
    )
    return undirected_page_rank(edges, iterations).withColumnRenamed("node", "word")

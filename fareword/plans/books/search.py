"""A persisted inverted index of the corpus, with exact top-k BM25 search.

Joining each query to every book containing one of its terms would cost O(queries * books).
Instead, a query first scores only the top books for each term to establish a score threshold.
As in MaxScore (Turtle and Flood, 1995), it then prunes postings whose weight is too low to reach
that threshold. Queries with the same terms are deduplicated and evaluated once.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareword.functions.text import split_tokens, word_core
from fareword.operators.joins import (
    fits_broadcast,
    make_joiner,
    lookup_join,
    summary_join,
)
from fareword.operators.ranking import top_k_per_group
from fareword.operators.summaries import count_by
from fareword.operators.words import StopList, tokenize
from fareword.sources.outputs import Output
from fareword.sources.scratch import checkpoint, stage

# Standard BM25 parameters: k1 (term frequency saturation) and b (length normalization).
SATURATION, LENGTH_BIAS = 1.2, 0.75

# Rank on scores rounded to six decimals so that floating-point error doesn't break ties.
_SCORE_SCALE = 1e6

# Postings are bucketed into weight tiers for the join, this many per multiple of the term's IDF.
_NUM_WEIGHT_TIERS = 16


def write_index(lines: DataFrame, stop_list: StopList, index_dir: str) -> DataFrame:
    """Publish the inverted index, replacing any existing one, and return the stored copy.

    Tokens are lowercased and stripped of surrounding punctuation, and stop words are dropped. Each
    posting has a ``word``, a ``book_id``, the term frequency ``n``, the IDF ``rarity`` (over books
    with at least one indexed word), and ``weight``, its contribution to the book's BM25 score.
    """
    words = tokenize(lines, ["book_id"]).withColumn("word", word_core("word"))
    # Materialize before filtering, or predicate pushdown would strip each token twice.
    counts = stop_list.drop_from(stage(count_by(words, ["book_id", "word"], "n")))
    doc_lengths = checkpoint(counts.groupBy("book_id").agg(F.sum("n").alias("length")))
    doc_freqs = checkpoint(count_by(counts, ["word"], "holders"))
    num_books, avg_length = doc_lengths.agg(F.count("*"), F.avg("length")).first()

    term_freq, doc_freq = F.col("n"), F.col("holders")
    idf = F.log1p((num_books - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = SATURATION * (
        1 - LENGTH_BIAS + LENGTH_BIAS * F.col("length") / F.lit(avg_length)
    )
    weight = idf * (SATURATION + 1) * term_freq / (term_freq + length_norm)
    postings = lookup_join(
        lookup_join(counts, doc_lengths, ["book_id"]), doc_freqs, ["word"]
    )
    return Output(lines.sparkSession, index_dir).replace(
        postings.select(
            "word", "book_id", "n", idf.alias("rarity"), weight.alias("weight")
        )
    )


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """Read the latest index that ``write_index`` published to ``index_dir``."""
    return Output(spark, index_dir).read()


def search_books(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` books per ``(search_id, text)`` query, with ``hit_rank`` and ``score``.

    A score sums the weights of the distinct query terms in the book; ties go to the smaller
    ``book_id``. A query whose text is null or has no indexed terms returns no rows.
    """
    if k < 1:
        raise ValueError("a search must ask for at least one book")
    terms = F.array_distinct(F.transform(split_tokens(F.lower("text")), word_core))
    tokenized = queries.select(
        "search_id", F.array_sort(F.array_remove(terms, "")).alias("words")
    )
    unique_queries = stage(
        tokenized.groupBy("words").agg(
            F.min("search_id").alias("lead"), F.count("*").alias("equals")
        )
    )
    query_terms = unique_queries.select("lead", F.explode("words").alias("word"))
    postings = stage(
        lookup_join(index, query_terms.select("word").distinct(), ["word"], "left_semi")
    )

    ranked = _rank_candidates(
        find_candidates(query_terms, postings, k), query_terms, postings, k
    )
    hits = F.collect_list(F.struct("hit_rank", "book_id", "score")).alias("hits")
    results = stage(unique_queries.join(ranked.groupBy("lead").agg(hits), "lead"))
    return summary_join(tokenized, results, ["words"], "equals").select(
        "search_id", F.inline("hits")
    )


def find_candidates(query_terms: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """Return the ``(lead, book_id)`` pairs that could rank in each query's top ``k``.

    ``query_terms`` has ``(lead, word)`` rows, where ``lead`` identifies a deduplicated query.
    With terms sorted by maximum weight, a book's score is bounded by its weight for the last term
    it contains plus the maximum weights of all earlier terms. This gives ``need``, the minimum
    weight at which a posting can still reach the score threshold.
    """
    top_postings = stage(
        top_k_per_group(postings, k, ["word"], [F.desc("weight"), "book_id"])
    )
    seeds = lookup_join(query_terms, top_postings, ["word"])
    thresholds = (
        _rank_candidates(seeds, query_terms, postings, k)
        .where(F.col("hit_rank") == k)
        .select("lead", "score")
    )

    weight = F.col("weight")
    min_weight = F.col("need")
    weight_window = Window.partitionBy("lead").orderBy("weight", "word")
    prefix_sum = F.sum(weight).over(
        weight_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # The tolerance keeps books that tie with the threshold only after rounding.
    threshold = F.col("score") - 2 / _SCORE_SCALE
    probes = (
        seeds.where(F.col("rank") == 1)
        .join(thresholds, "lead", "left")
        .withColumn(
            "need",
            F.greatest(threshold - F.coalesce(prefix_sum, F.lit(0.0)), F.lit(0.0)),
        )
        .where(min_weight <= weight)
        .withColumn(
            "tier",
            F.explode(F.sequence(_weight_tier(min_weight), _weight_tier(weight))),
        )
        .select("lead", "word", "tier", "need")
    )
    matches = _join_postings(
        probes, postings.withColumn("tier", _weight_tier(weight)), ["word", "tier"]
    )
    return matches.where(weight >= min_weight).select("lead", "book_id")


def _weight_tier(weight: Column) -> Column:
    return F.floor(weight / F.col("rarity") * _NUM_WEIGHT_TIERS)


def _rank_candidates(
    candidates: DataFrame, query_terms: DataFrame, postings: DataFrame, k: int
) -> DataFrame:
    """Fully score the ``(lead, book_id)`` candidates and return the top ``k`` per query."""
    probes = candidates.select("lead", "book_id").distinct().join(query_terms, "lead")
    scores = (
        _join_postings(probes, postings, ["word", "book_id"])
        .groupBy("lead", "book_id")
        .agg(F.sum("weight").alias("score"))
    )
    order = [F.rint(F.col("score") * _SCORE_SCALE).desc(), "book_id"]
    return top_k_per_group(scores, k, ["lead"], order, "hit_rank")


def _join_postings(probes: DataFrame, postings: DataFrame, on: list[str]) -> DataFrame:
    """Join probes to postings, broadcasting the probes if they fit, else splitting skewed keys."""
    probes = stage(probes)
    if fits_broadcast(probes):
        return postings.join(F.broadcast(probes), on)
    return make_joiner(probes, on, broadcast=False)(postings, "inner")

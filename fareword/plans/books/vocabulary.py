"""Corpus vocabulary: dictionary export, frequency coverage and approximate statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.operators.ordering import number_rows, compute_running_totals
from fareword.operators.sketches import (
    distinct_sketch,
    frequent_items,
    with_merge_group,
)
from fareword.operators.words import StopList, count_words, tokenize
from fareword.sources.outputs import Output
from fareword.sources.scratch import checkpoint, stage


def dictionary(lines: DataFrame, stop_list: StopList) -> DataFrame:
    """Return the sorted cleaned words, each with its ``position``, counts and first occurrence."""
    per_book = (
        tokenize(lines, ["book_id", "line_no"])
        .groupBy("word", "book_id")
        .agg(F.count("*").alias("n"), F.min("line_no").alias("line_no"))
    )
    entries = per_book.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("book_count"),
        F.min("book_id").alias("first_book_id"),
        F.min_by("line_no", "book_id").alias("first_line_no"),
    )
    # A sort evaluates its input twice, and the entries are far smaller than their partial counts.
    cleaned = stage(stop_list.clean(entries))
    numbered = number_rows(cleaned, ["word"], "position", store=checkpoint)
    return numbered.select("word", "position", *entries.columns[1:])


def export_dictionary(
    lines: DataFrame, stop_list: StopList, output_dir: str
) -> DataFrame:
    """Publish the dictionary as Parquet, globally sorted by word when read in filename order."""
    return Output(lines.sparkSession, output_dir).replace(dictionary(lines, stop_list))


def frequency_coverage(lines: DataFrame, stop_list: StopList) -> DataFrame:
    """Rank cleaned words by frequency, with the cumulative share of tokens at each rank."""
    ranked, totals = compute_running_totals(
        stop_list.clean(count_words(lines)),
        order=[F.desc("n"), "word"],
        weights={"word_rank": F.lit(1), "covered": F.col("n")},
    )
    coverage = F.try_divide("covered", F.lit(totals["covered"]))
    return ranked.select("word", "n", "word_rank", coverage.alias("coverage"))


def estimate_vocabulary_sizes(lines: DataFrame) -> DataFrame:
    """Return total and approximate distinct token counts per book and overall (null ``book_id``).

    Only one HLL sketch per book and task is shuffled; the corpus sketch is their union.
    """
    partial_sketches = (
        with_merge_group(tokenize(lines, ["book_id"]).where(F.col("word") != ""))
        .groupBy("book_id", "merge_group")
        .agg(F.count("*").alias("tokens"), distinct_sketch("word").alias("sketch"))
    )
    return partial_sketches.rollup("book_id").agg(
        F.sum("tokens").alias("tokens"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_words"),
    )


def estimate_frequent_words(
    lines: DataFrame, stop_list: StopList, min_support: float = 0.001
) -> DataFrame:
    """Find cleaned words whose token share is at least ``min_support``, without a full count."""
    frequent = frequent_items(stop_list.clean(tokenize(lines)), "word", min_support)
    return frequent.withColumnRenamed("total", "total_tokens")

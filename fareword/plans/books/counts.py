"""Word counts over a whole text, from raw tokens to cleaned words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareword.functions.text import split_at_blanks, strip_punctuation
from fareword.operators.ranking import top_k
from fareword.operators.schemas import union_with_label
from fareword.operators.summaries import count_by
from fareword.operators.words import StopList, count_words, drop_punctuation
from fareword.sources.files import read_lines
from fareword.sources.reports import Report, publish_report
from fareword.sources.scratch import stage


def top_words(
    spark: SparkSession, text_path: str, stop_list: StopList, k: int = 10
) -> DataFrame:
    """Read text files and return the ``k`` most frequent words after cleaning."""
    return most_frequent(stop_list.clean(count_words(read_lines(spark, text_path))), k)


def most_frequent(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` words with the highest counts, breaking ties lexicographically."""
    return top_k(counts, k, [F.desc("n"), "word"])


def first_in_order(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the first ``k`` words in lexicographic order, with their counts."""
    return top_k(counts, k, ["word"])


def report_stages(
    spark: SparkSession, text_path: str, stop_list: StopList, output_dir: str
) -> Report:
    """Publish the word counts after each cleaning stage, and a ``summary`` with one row per stage.

    The text is read once; each later stage is derived from the previous stage's counts.
    """
    raw = stage(count_words(read_lines(spark, text_path), lower=False))
    lowercased = stage(_normalize_and_reaggregate(raw, F.lower("word")))
    no_stopwords = stop_list.drop_from(lowercased)
    stages = {
        "raw": raw,
        "lower": lowercased,
        "no_stopwords": no_stopwords,
        "no_punctuation": drop_punctuation(no_stopwords),
    }
    report = {
        "summary": union_with_label(
            {name: _summarize_counts(counts) for name, counts in stages.items()},
            "stage",
        ),
        **stages,
        "first_words": first_in_order(no_stopwords),
        "frequent_words": most_frequent(no_stopwords),
    }
    return publish_report(spark, report, output_dir)


def count_normalized_words(
    lines: DataFrame, stop_list: StopList, by: Sequence[str] = ()
) -> DataFrame:
    """Count normalised words per ``by`` group, so ``end.`` and ``"End`` both count as ``end``.

    Tabs and non-breaking spaces are also delimiters here. Tokens are counted before punctuation is
    stripped, so the expensive regex runs once per distinct token rather than once per occurrence.
    """
    tokens = lines.select(
        *by, F.explode(split_at_blanks(F.lower("line"))).alias("word")
    )
    token_counts = count_by(tokens, [*by, "word"], "n")
    return stop_list.drop_from(
        _normalize_and_reaggregate(token_counts, strip_punctuation("word"), by)
    )


def _normalize_and_reaggregate(
    counts: DataFrame, normalized_word: Column, by: Sequence[str] = ()
) -> DataFrame:
    return counts.groupBy(*by, normalized_word.alias("word")).agg(F.sum("n").alias("n"))


def _summarize_counts(counts: DataFrame) -> DataFrame:
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"),
        F.count("*").alias("distinct_words"),
        F.min_by("word", F.struct(-F.col("n"), "word")).alias("top_word"),
        F.max("n").alias("top_n"),
    )

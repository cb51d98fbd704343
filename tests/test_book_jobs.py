"""Tests for text job outputs and their invariance to irrelevant input changes."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fareword.catalog import load_duckdb_sql
from fareword.operators.words import StopList
from fareword.plans.books import counts, phrases, queries, reading, vocabulary
from fareword.sources.files import from_rows
from fareword.sources.tables import read_table
from tests.support import (
    LARGE_SCALE_SETTINGS,
    query_duckdb,
    assert_same_rows,
    rows,
    settings,
)


def load_lines_and_stop_list(spark, data_dir):
    stop_list = StopList.of_language(read_table(spark, data_dir, "stop_words"), "en")
    return read_table(spark, data_dir, "book_lines"), stop_list


def test_dictionary_export_is_sorted_across_files(spark, tiny_dir, odd_dir, tmp_path):
    vocabulary.export_dictionary(*load_lines_and_stop_list(spark, odd_dir), tmp_path)
    with settings(spark, LARGE_SCALE_SETTINGS):
        vocabulary.export_dictionary(
            *load_lines_and_stop_list(spark, tiny_dir), tmp_path
        )
    files = sorted(tmp_path.glob("*.parquet"))
    expected = query_duckdb(tiny_dir, load_duckdb_sql(queries.word_dictionary_export))
    assert len(files) > 1
    assert [row for file in files for row in rows(pq.read_table(file))] == sorted(
        rows(expected)
    )
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)


def test_dictionary_handles_null_empty_and_duplicate_lines(spark, tmp_path):
    # Synthetic lines. A null book_id counts as one extra book but is never a word's first book.
    line_rows = [
        (2, 5, "Whale the whale"),
        (2, 5, "Whale the whale"),
        (3, 1, "whale , sea"),
        (None, 0, "whale ghost"),
        (1, None, "sea"),
        (1, 1, None),
        (1, 2, ""),
    ]
    lines = from_rows(spark, line_rows, "book_id long, line_no long, line string")
    assert_same_rows(
        vocabulary.export_dictionary(lines, StopList(), tmp_path),
        [
            ("ghost", 1, 1, 1, None, None),
            ("sea", 2, 2, 2, 1, None),
            ("whale", 3, 6, 3, 2, 5),
        ],
    )


def test_collocation_outranks_more_frequent_bigram_of_common_words(spark):
    # A synthetic book in which four common words occur in every possible pairing.
    common_words = ["old", "man", "good", "day"]
    text = [f"{a} {b} ," for a in common_words for b in common_words] * 10 + [
        "old man ,"
    ] * 10
    text += ["hansom cab ,"] * 6 + ["*** *** end , de, de , of the ,"] * 30
    line_rows = ((1, line_no, line) for line_no, line in enumerate(text))
    lines = from_rows(spark, line_rows, "book_id long, line_no long, line string")
    result = phrases.find_collocations(lines, StopList(["de", "of", "the"])).orderBy(
        F.desc("score")
    )
    result = [row[:3] for row in rows(result)]
    assert result[:2] == [("hansom", "cab", 6), ("old", "man", 20)]
    assert {word for row in result for word in row[:2]} == {
        *common_words,
        "hansom",
        "cab",
    }


def test_bigram_counts_are_invariant_to_line_wrapping(spark, odd_dir):
    lines, stop_list = load_lines_and_stop_list(spark, odd_dir)
    lines = lines.where("book_id <> 3")
    one_token_lines = reading.tokenize_with_positions(lines).select(
        "book_id",
        (F.col("line_no") * 1000 + F.col("pos")).alias("line_no"),
        F.col("word").alias("line"),
    )
    assert_same_rows(
        phrases.count_bigrams(one_token_lines, stop_list),
        phrases.count_bigrams(lines, stop_list),
    )


def test_normalized_word_counts_ignore_surrounding_punctuation(spark, odd_dir):
    lines, stop_list = load_lines_and_stop_list(spark, odd_dir)
    punctuated = lines.withColumn("line", F.replace("line", F.lit(" "), F.lit("!” «_")))
    assert_same_rows(
        counts.count_normalized_words(punctuated, stop_list),
        counts.count_normalized_words(lines, stop_list),
    )

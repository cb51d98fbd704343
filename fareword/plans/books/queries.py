"""Named queries that run the text jobs against a data directory.

The directory contains ``books``, ``book_lines``, whole-file ``text_files``, and per-language
``stop_words``. Queries use the English stop words unless noted otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareword.operators.partitioning import ensure_parallelism
from fareword.operators.words import StopList, count_words
from fareword.plans.books import (
    counts,
    library,
    phrases,
    reading,
    search,
    topics,
    vocabulary,
)
from fareword.sources.files import read_lines, write_lines
from fareword.sources.scratch import create_scratch_dir
from fareword.sources.tables import read_table


def _read_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines partitioned across all cores, colocating nearby lines as they share many words."""
    return ensure_parallelism(
        read_table(spark, data_dir, "book_lines"), "book_id", F.shiftright("line_no", 8)
    )


def _load_stop_list(spark: SparkSession, data_dir: str) -> StopList:
    return StopList.of_language(read_table(spark, data_dir, "stop_words"), "en")


def _read_library_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the book lines, the books, and the stop words for all languages."""
    books, stop_words = (
        read_table(spark, data_dir, name) for name in ("books", "stop_words")
    )
    return _read_book_lines(spark, data_dir), books, stop_words


def _land_text_files(spark: SparkSession, data_dir: str) -> str:
    path = f"{create_scratch_dir(spark, 'text')}/books"
    write_lines(_read_book_lines(spark, data_dir), path)
    return path


# Lines and tokens


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the books to text files and read them back, one record per line."""
    return read_lines(spark, _land_text_files(spark, data_dir))


def text_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split whole text files into numbered lines, handling any line ending style."""
    return reading.split_file_lines(read_table(spark, data_dir, "text_files"))


def book_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token with its position and a count of 1."""
    tokens = reading.tokenize_with_positions(read_table(spark, data_dir, "book_lines"))
    return tokens.withColumn("n", F.lit(1).cast("long"))


def token_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 tokens of each book."""
    return reading.get_first_tokens(read_table(spark, data_dir, "book_lines"))


# Word counts


def word_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens without any normalization."""
    return count_words(_read_book_lines(spark, data_dir), lower=False)


def word_count_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens case-insensitively."""
    return count_words(_read_book_lines(spark, data_dir))


def word_count_no_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lowercased tokens, excluding stop words."""
    return _load_stop_list(spark, data_dir).drop_from(word_count_lower(spark, data_dir))


def words_alphabetical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 tokens in sort order, excluding stop words."""
    return counts.first_in_order(word_count_no_stopwords(spark, data_dir))


def words_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent tokens, excluding stop words but keeping punctuation."""
    return counts.most_frequent(word_count_no_stopwords(spark, data_dir))


def top_words_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the books to text files and return their 10 most frequent cleaned words."""
    return counts.top_words(
        spark, _land_text_files(spark, data_dir), _load_stop_list(spark, data_dir)
    )


def word_count_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the counts after each of the four cleaning stages and return a per-stage summary."""
    text_path = _land_text_files(spark, data_dir)
    output_dir = create_scratch_dir(spark, "stages")
    report = counts.report_stages(
        spark, text_path, _load_stop_list(spark, data_dir), output_dir
    )
    return report["summary"]


def word_count_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after stripping leading and trailing punctuation."""
    return counts.count_normalized_words(
        _read_book_lines(spark, data_dir), _load_stop_list(spark, data_dir)
    )


# Vocabulary


def word_dictionary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the sorted vocabulary with each word's counts and first occurrence."""
    return vocabulary.export_dictionary(
        _read_book_lines(spark, data_dir),
        _load_stop_list(spark, data_dir),
        create_scratch_dir(spark, "dictionary"),
    )


def word_frequency_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the vocabulary by frequency, with the cumulative share of tokens at each rank."""
    return vocabulary.frequency_coverage(
        _read_book_lines(spark, data_dir), _load_stop_list(spark, data_dir)
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size of each book and of the whole corpus."""
    return vocabulary.estimate_vocabulary_sizes(_read_book_lines(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that make up at least 0.1% of cleaned tokens, with approximate counts."""
    return vocabulary.estimate_frequent_words(
        _read_book_lines(spark, data_dir), _load_stop_list(spark, data_dir)
    )


# Per-book analysis


def top_words_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's 10 most frequent words, cleaned with the stop list for its language."""
    return library.top_words_by_book(
        library.count_words_by_book(*_read_library_tables(spark, data_dir))
    )


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 TF-IDF keywords for each book."""
    return library.extract_keywords(
        _read_book_lines(spark, data_dir), _load_stop_list(spark, data_dir)
    )


def book_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index without any language's stop words; return top 10 hits per title."""
    lines, books, stop_words = _read_library_tables(spark, data_dir)
    index = search.write_index(
        lines, StopList(stop_words), create_scratch_dir(spark, "index")
    )
    return search.search_books(
        index, books.select("book_id", "title").toDF("search_id", "text")
    )


def edition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each translation with its original, using the stop list for each one's language."""
    return library.compare_editions(*_read_library_tables(spark, data_dir))


def book_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's distribution over 10 learned topics, with each topic's top words."""
    lines, books, stop_words = _read_library_tables(spark, data_dir)
    # Apply all stop lists: a book's language may be unknown or differ from that of its notices.
    word_counts = counts.count_normalized_words(
        lines, StopList(stop_words), ["book_id"]
    )
    return topics.fit_topic_model(word_counts).by_book(books)


# Bigrams and co-occurrence


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams, including those that span line breaks."""
    return phrases.count_bigrams(
        _read_book_lines(spark, data_dir), _load_stop_list(spark, data_dir)
    )


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recurring bigrams by log-likelihood ratio, excluding stop words of all languages."""
    stop_list = StopList(read_table(spark, data_dir, "stop_words"))
    return phrases.find_collocations(_read_book_lines(spark, data_dir), stop_list)


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score words by their TextRank centrality in the word adjacency graph."""
    return phrases.compute_text_rank(
        _read_book_lines(spark, data_dir), _load_stop_list(spark, data_dir)
    )

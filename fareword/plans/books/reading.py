"""Split text into lines and tokens, keeping track of their positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.functions.text import split_lines, split_tokens
from fareword.operators.ranking import top_k_per_group

LINE_KEY = ("book_id", "line_no")


def split_file_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into lines numbered from 0, handling any line ending."""
    return files.select("file_id", F.posexplode(split_lines("content"))).select(
        "file_id",
        F.col("pos").cast("long").alias("line_no"),
        F.col("col").alias("line"),
    )


def tokenize_with_positions(lines: DataFrame) -> DataFrame:
    """Return each raw token with its book, line number and position ``pos`` within the line."""
    return lines.select(
        *LINE_KEY, F.posexplode(split_tokens("line")).alias("pos", "word")
    )


def get_first_tokens(lines: DataFrame, k: int = 20) -> DataFrame:
    """Return the first ``k`` tokens of each book."""
    # Even an empty line yields one token, so only a book's first k lines need tokenizing.
    first_lines = top_k_per_group(lines, k, ["book_id"], ["line_no"])
    return top_k_per_group(
        tokenize_with_positions(first_lines), k, ["book_id"], ["line_no", "pos"]
    ).drop("rank")

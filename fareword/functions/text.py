"""Column expressions for line splitting, tokenization and punctuation handling."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE_PATTERN = r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n)?"
_BLANK_PATTERN = "[ \t\N{NO-BREAK SPACE}]"
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_STRIPPED_WORD_PATTERN = rf"(?s){_WORD_CHAR_PATTERN}(?:.*{_WORD_CHAR_PATTERN})?"


def split_lines(text: Column | str) -> Column:
    """Split text on CRLF, LF or CR. A trailing line terminator does not add an empty line."""
    return F.regexp_extract_all(text, F.lit(_LINE_PATTERN), 1)


def split_tokens(line: Column | str) -> Column:
    """Split a line on single spaces, keeping empty tokens. Tabs are not delimiters."""
    return F.split(line, " ")


def split_at_blanks(line: Column | str) -> Column:
    """Split a line on spaces, tabs and non-breaking spaces."""
    return F.split(line, _BLANK_PATTERN)


def is_punctuation(token: Column) -> Column:
    """Return whether a token is empty or a substring of ``string.punctuation``.

    For example, ``,`` and ``()`` match, while ``--``, ``...`` and ``end.`` do not.
    """
    return F.contains(F.lit(string.punctuation), token)


def word_core(token: Column | str) -> Column:
    """Extract the span from a token's first to last letter, mark or digit; empty if it has none."""
    return F.regexp_extract(token, _STRIPPED_WORD_PATTERN, 0)


def strip_punctuation(token: Column | str) -> Column:
    """Trim a token with ``word_core`` and normalize curly apostrophes to ASCII."""
    return F.replace(
        word_core(token), F.lit("\N{RIGHT SINGLE QUOTATION MARK}"), F.lit("'")
    )


def bigrams(tokens: Column) -> Column:
    """Return adjacent token pairs as an array of ``(first_word, second_word)`` structs."""
    num_pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    zipped = F.arrays_zip(F.slice(tokens, 1, num_pairs), F.slice(tokens, 2, num_pairs))
    return zipped.cast("array<struct<first_word: string, second_word: string>>")

"""Tokenising, cleaning and counting words in lines of text.

Text DataFrames have a ``line`` column; token and count DataFrames have a ``word`` column.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareword.functions.text import is_punctuation, bigrams, split_tokens
from fareword.limits import INLINE_WORDS
from fareword.operators.joins import lookup_join
from fareword.operators.summaries import count_by

# Default stop words, used when the caller provides none.
ENGLISH_STOP_WORDS = """
    a about above after again against all am an and any are aren't as at be because been before
    being below between both but by can't cannot could couldn't did didn't do does doesn't doing
    don't down during each few for from further had hadn't has hasn't have haven't having he he'd
    he'll he's her here here's hers herself him himself his how how's i i'd i'll i'm i've if in into
    is isn't it it's its itself let's me more most mustn't my myself no nor not of off on once only
    or other ought our ours ourselves out over own same shan't she she'd she'll she's should
    shouldn't so some such than that that's the their theirs them themselves then there there's
    these they they'd they'll they're they've this those through to too under until up very was
    wasn't we we'd we'll we're we've were weren't what what's when when's where where's which while
    who who's whom why why's with won't would wouldn't you you'd you'll you're you've your yours
    yourself yourselves
""".split()


class StopList:
    """Stop words to exclude from counts, matched exactly against whole tokens.

    Accepts an iterable of words or a DataFrame with a ``word`` column. A short list is inlined in
    the query plan; a DataFrame over ``INLINE_WORDS`` rows stays distributed and is anti-joined.
    """

    def __init__(self, words: Iterable[str] | DataFrame = ENGLISH_STOP_WORDS):
        self._table = None
        if isinstance(words, DataFrame):
            words_df = words.select("word").dropna()
            limit = INLINE_WORDS.of(words_df.sparkSession)
            words = [row.word for row in words_df.take(limit + 1)]
            if len(words) > limit:
                self._table, words = words_df.distinct(), []
        self._words = sorted({"", *words})

    @classmethod
    def of_language(cls, stop_words: DataFrame, lang: str) -> "StopList":
        """Build the stop list for one language from a ``(word, lang)`` DataFrame."""
        return cls(stop_words.where(F.col("lang") == lang))

    def drop_from(self, df: DataFrame, column: str = "word") -> DataFrame:
        """Drop rows whose ``column`` is empty or a stop word."""
        filtered_df = df.where(~F.col(column).isin(self._words))
        if self._table is None:
            return filtered_df
        stop_words_df = self._table.toDF(column)
        return lookup_join(filtered_df, stop_words_df, [column], "left_anti").select(
            *df.columns
        )

    def clean(self, df: DataFrame, column: str = "word") -> DataFrame:
        """Drop rows whose ``column`` is empty, a stop word or standalone punctuation."""
        return self.drop_from(drop_punctuation(df, column), column)

    def clean_neighbours(self, lines: DataFrame, line_key: Sequence[str]) -> DataFrame:
        """Return the bigrams of each line after cleaning, as ``first_word`` and ``second_word``.

        ``line_key`` names the columns that identify a line.
        """
        tokens = split_tokens(F.lower("line"))
        if self._table is None:
            words = F.filter(
                tokens, lambda word: ~word.isin(self._words) & ~is_punctuation(word)
            )
            cleaned = lines.select(words.alias("words"))
            return cleaned.select(F.inline(bigrams(F.col("words"))))

        words = self.clean(
            lines.select(*line_key, F.posexplode(tokens).alias("pos", "word"))
        )
        next_word = F.lead("word").over(Window.partitionBy(*line_key).orderBy("pos"))
        return (
            words.select("word", next_word).toDF("first_word", "second_word").dropna()
        )


def tokenize(
    lines: DataFrame, keep_cols: Sequence[str] = (), lower: bool = True
) -> DataFrame:
    """Explode lines into one row per token, including empty tokens, and retain ``keep_cols``."""
    text = F.lower("line") if lower else F.col("line")
    return lines.select(*keep_cols, F.explode(split_tokens(text)).alias("word"))


def drop_punctuation(df: DataFrame, column: str = "word") -> DataFrame:
    """Drop rows whose ``column`` is empty or standalone punctuation."""
    return df.where(~is_punctuation(F.col(column)))


def count_words(
    lines: DataFrame, by: Sequence[str] = (), lower: bool = True
) -> DataFrame:
    """Return the count ``n`` of each token per ``by`` group.

    Apply cleaning after counting: Spark pushes simple filters below the aggregation automatically,
    and a stop list that needs a join is then joined to the counts rather than to every token.
    """
    return count_by(tokenize(lines, by, lower), [*by, "word"], "n")

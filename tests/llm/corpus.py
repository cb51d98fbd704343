"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareword.sources.files import from_rows

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """doc edition row key record place shard slot score label digest anchor base spans words
    chunks recipe kept node root vertex start token_ids host votes _slice _source _salt""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "  Tabs\tand\r\nline ends \x0b\x0c differ \x1c from\xa0other spaces. 　 ",
    "It's 3½ o'clock;  we'll say <|endoftext|>\n\n<|endoftext|> 你好 🙂 é \x00\n\n\nend  ",
]


def random_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate random words; different seeds are unlikely to share a word sequence."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}at{i}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders null IDs last."""
    return float("inf") if doc_id is None else doc_id


def edge_case_rows() -> Rows:
    """Return edge-case rows.

    Covers null, empty, very long and duplicate texts, duplicate rows, and shared, null and huge IDs.
    """
    base_text = random_text(120, 1)
    long_text = random_text(40_000, 2)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (10, base_text),
        (-11, base_text.replace(" ", "\n  ")),
        (12, replace_words(base_text, 1, 1)),
        (12, replace_words(base_text, 1, 1)),
        (12, random_text(60, 3)),
        (2**40, f"{random_text(30, 4)} {base_text} {random_text(30, 5)}"),
        (None, base_text),
        (None, random_text(70, 6)),
        (None, random_text(70, 6)),
        (None, None),
        (20, long_text),
        (21, replace_words(long_text, 30, 2)),
        (22, "x" * 30_000),
        (23, "again " * 3000),
        (24, "again " * 50),
    ]


def make_documents_df(
    spark: SparkSession, rows: Rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame of ``rows``, adding columns that collide with internal operator columns."""
    extra_columns = {name: F.lit(f"mine: {name}") for name in CONFLICTING_COLUMNS}
    return from_rows(spark, rows, schema).withColumns(extra_columns)

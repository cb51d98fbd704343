"""Document keys and filtering helpers for the corpus operators.

Operators read only ``doc_id`` and ``text``, so extra columns may have any name. Null text is
treated as empty. Documents are identified by the composite ``DOC_KEY``: the id (nulls sort last)
and a hash of the text. Rows with duplicate or null ids are therefore still evaluated on their own
text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareword.operators.joins import lookup_join
from fareword.sources.scratch import stage

DOC_KEY = ["doc", "edition"]
DOC_KEY_SCHEMA = "doc long, edition long"

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text`` for every row."""
    return docs.select(*_key_columns(), text_or_empty().alias("text"))


def doc_id_from_key(column: str = "doc") -> Column:
    """Recover the nullable document id from the first ``DOC_KEY`` column."""
    return F.nullif(F.col(column), F.lit(_NULL_ID_SENTINEL))


def keep_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one complete row of ``docs`` for each key flagged as ``kept``.

    ``keep_flags`` has ``DOC_KEY`` and ``kept`` for every row of ``docs``. Only rejected or
    duplicate keys are joined to the documents, so no text is shuffled as long as those keys fit in
    a broadcast.
    """
    per_key = keep_flags.groupBy(DOC_KEY).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    affected_keys = stage(per_key.where(~F.col("kept") | (F.col("n") > 1)))
    unaffected_docs = drop_documents(docs, affected_keys)
    duplicate_keys = affected_keys.where("kept").select(DOC_KEY)
    if duplicate_keys.isEmpty():
        return unaffected_docs
    deduplicated = lookup_join(
        _pack_rows_with_key(docs), duplicate_keys, DOC_KEY, "left_semi"
    ).dropDuplicates(DOC_KEY)
    return unaffected_docs.union(deduplicated.select("row.*"))


def drop_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to the materialized ``keys`` table on ``DOC_KEY``, keeping all columns."""
    return lookup_join(
        _pack_rows_with_key(docs), keys.select(DOC_KEY), DOC_KEY, "left_anti"
    ).select("row.*")


def _pack_rows_with_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), *_key_columns())


def _key_columns() -> list[Column]:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), F.xxhash64(text_or_empty()).alias("edition")]

"""Filter, deduplicate, decontaminate and tokenize raw documents for training.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last return complete document rows, preserving extra columns regardless of their names
or null values. Texts are never truncated, and empty input produces empty output. Usage::

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fareword.llm import (
    bpe,
    decontamination,
    exact_dedup,
    jaccard_join,
    quality,
    queries,
)
from fareword.llm.common.workspace import dropping_shuffle_files
from fareword.session import build_session
from fareword.sources.scratch import create_scratch_dir
from fareword.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, including null and empty texts.

    Scores equal to the threshold pass. The filter depends only on the text, so duplicate rows are
    kept or dropped together and null ids have no effect.
    """
    return quality.filter_by_quality(docs, queries.quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id (nulls last).

    Null and empty texts are treated as equal. If duplicates also share an id, one row is kept.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id (nulls last).

    Null, empty and blank texts form one cluster. Pairs whose similarity equals the threshold count
    as near duplicates, and identical rows are reduced to one.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept.

    Documents whose containment equals the threshold are dropped. The filter depends only on the
    text, so duplicate rows are kept or dropped together and null ids have no effect.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, with digests of the ids and of the decoded bytes.

    Null or empty text produces no tokens, and rank ties are broken by merging the leftmost pair.
    Duplicate rows and null ids are passed through; other columns are dropped.
    """
    ranks = bpe.read_ranks(queries.tokenizer_path(queries.MULTILINGUAL_RANKS_FILE))
    encoded = bpe.encode(docs, ranks, decoded=True)
    return encoded.select("doc_id", *queries.token_digests(), "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet to a new subdirectory of ``output_dir`` (a scratch directory by
    default), which the next stage reads. Any stage's input or output may be empty.
    """
    output_dir = output_dir or create_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, transform) in enumerate(STAGES, 1):
        path = f"{output_dir}/{stage_number}_{name}"
        with dropping_shuffle_files(spark):
            transform(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="folder that receives each stage's result")
    args = parser.parse_args()
    tokens = run(build_session(), args.data_dir, args.output_dir)
    tokens.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()

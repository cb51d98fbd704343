"""End-to-end tests for the corpus pipeline, using a synthetic corpus with a case for each stage."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fareword.llm import quality, queries
from tests.llm import test_decontamination, test_exact_dedup, test_jaccard_join
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    edge_case_rows,
    make_documents_df,
    replace_words,
    id_order,
    random_text,
)
from tests.llm.test_quality import make_example_text
from tests.support import assert_same_rows

ITEMS = [(0, random_text(20, 3)), (0, random_text(20, 3)), (None, None), (1, "")]


def write_tables(directory, docs, labels, benchmark_items) -> str:
    def write_table(name, rows, **column_types):
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.nulls(len(table), pa.string()))
        pq.write_table(table, directory / f"{name}.parquet")

    write_table("documents", docs, doc_id=pa.int64(), text=pa.string())
    write_table("labels", labels, doc_id=pa.int64(), quality=pa.int32())
    write_table("benchmark", benchmark_items, item_id=pa.int64(), text=pa.string())
    return str(directory)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    labelled_rows = [(n, make_example_text(n)) for n in range(200)]
    clean_rows = [row for row in labelled_rows if row[0] % 4] + [
        (300, make_example_text(301, 40_000))
    ]
    clean_rows += [(None, make_example_text(302))]
    benchmark_text = make_example_text(303, 20)
    dropped_by_stage = {
        "1_quality": [row for row in labelled_rows if row[0] % 4 == 0]
        + [(400, None), (401, "")],
        "2_exact_dedup": [
            clean_rows[0],
            (402, make_example_text(2).replace(" ", "\n", 1)),
            (None, make_example_text(3)),
        ],
        "3_near_dedup": [
            (403, replace_words(make_example_text(5), 1, 0)),
            (404, replace_words(clean_rows[-2][1], 50, 1)),
        ],
        "4_decontamination": [
            (405, f"{make_example_text(305)} {benchmark_text} {make_example_text(306)}")
        ],
    }
    docs = clean_rows + [row for rows in dropped_by_stage.values() for row in rows]
    labels = [(n, int(n % 4 != 0)) for n, _ in labelled_rows] + [(None, None)]
    data_dir = write_tables(tmp_path, docs, labels, [(0, benchmark_text), (None, None)])

    tokens = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    for stage, rows in dropped_by_stage.items():
        for row in rows:
            docs.remove(row)
        retained_df = spark.read.parquet(str(tmp_path / "out" / stage))
        assert retained_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
        ids = [row.doc_id for row in retained_df.select("doc_id").collect()]
        assert sorted(ids, key=id_order) == sorted((n for n, _ in docs), key=id_order)
    digests = dict(tokens.select("doc_id", "decoded_sha256").collect())
    assert digests == {n: sha256(text.encode()).hexdigest() for n, text in clean_rows}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    docs = [(n, make_example_text(n)) for n in range(200)]
    labels = [(n, int(n % 4 != 0)) for n, _ in docs]
    return write_tables(tmp_path_factory.mktemp("tables"), docs, labels, ITEMS)


@pytest.fixture(scope="module")
def awkward(spark):
    """Edge-case rows that upstream stages would drop, with problematic column names and types."""
    extra_columns = {
        "meta.data": F.create_map(F.lit("a"), F.lit(1)),
        "N": F.lit(None).cast("string"),
    }
    return make_documents_df(spark, edge_case_rows()).withColumns(extra_columns)


def check_retained_ids(retained_df, input_df):
    """Assert that retained rows are unchanged from ``input_df`` and return their sorted IDs."""
    input_rows = input_df.collect()
    retained_rows = retained_df.collect()
    assert retained_df.dtypes == input_df.dtypes and all(
        row in input_rows for row in retained_rows
    )
    return sorted((row.doc_id for row in retained_rows), key=id_order)


def test_quality_stage_handles_edge_cases(spark, awkward, data_dir):
    good_docs = awkward.where("doc_id = 12 OR doc_id IS NULL").withColumn(
        "text", F.lit(make_example_text(301))
    )
    docs = awkward.union(good_docs)
    scores = quality.score(docs, queries.quality_model(spark, data_dir)).collect()
    expected = [
        doc_id for doc_id, score in scores if score >= quality.DEFAULT_THRESHOLD
    ]
    assert (
        expected.count(12) >= 3
        and expected.count(None) >= 4
        and not {0, 1} & set(expected)
    )
    retained_df = corpus_pipeline.keep_good_quality(spark, docs, data_dir)
    assert check_retained_ids(retained_df, docs) == sorted(expected, key=id_order)


def test_exact_dedup_stage_handles_edge_cases(spark, awkward, data_dir):
    expected = [
        row[0] for row in test_exact_dedup.brute_force(edge_case_rows()) if row[3]
    ]
    retained_df = corpus_pipeline.drop_exact_copies(spark, awkward, data_dir)
    assert check_retained_ids(retained_df, awkward) == sorted(expected, key=id_order)


def test_near_dedup_stage_handles_edge_cases(spark, awkward, data_dir):
    expected = {
        class_id for _, class_id, _ in test_jaccard_join.brute_force(edge_case_rows())
    }
    retained_df = corpus_pipeline.drop_near_copies(spark, awkward, data_dir)
    assert check_retained_ids(retained_df, awkward) == sorted(expected, key=id_order)


def test_decontamination_stage_handles_edge_cases(spark, awkward, data_dir):
    rows = edge_case_rows()
    expected = [
        row[0]
        for row in rows
        if not any(test_decontamination.brute_force([row], ITEMS))
    ]
    assert len(expected) == len(rows) - 1
    retained_df = corpus_pipeline.drop_benchmark_leaks(spark, awkward, data_dir)
    assert check_retained_ids(retained_df, awkward) == sorted(expected, key=id_order)


def test_encoding_stage_handles_edge_cases(spark, awkward, data_dir):
    tokens = corpus_pipeline.encode_tokens(spark, awkward, data_dir)
    expected = [
        (n, not text, sha256((text or "").encode()).hexdigest())
        for n, text in edge_case_rows()
    ]
    assert_same_rows(
        tokens.select("doc_id", F.col("n_tokens") == 0, "decoded_sha256"), expected
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).count() == 0

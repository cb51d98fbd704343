"""Test that streaming jobs produce the same output after a restart, even if stopped mid-batch."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fareword.catalog import load_duckdb_sql
from fareword.limits import BATCH_BYTES
from fareword.operators.words import StopList
from fareword.plans.trips.layouts import SCHEMA_2025
from fareword.sources.tables import read_table, table_path
from fareword.sources.versions import VersionedOutput
from fareword.streaming import jobs, queries
from fareword.streaming.distinct import get_new_rows
from fareword.streaming.feeds import read_backfill_stream, read_file_stream
from fareword.streaming.sinks import AppendSink, UpsertSink
from tests.support import query_duckdb, assert_same_rows, logged_events, rows, settings

# Maps each job to its source table and the reference SQL for its final output.
JOBS = {
    "hourly_pickups": ("trips_2019", load_duckdb_sql(queries.stream_hourly_pickups)),
    "borough_routes": ("trips_2025", load_duckdb_sql(queries.stream_borough_routes)),
    "outlier_alerts": ("trips_2025", load_duckdb_sql(queries.stream_outlier_alerts)),
    "distinct_trips": ("trips_2025", "SELECT DISTINCT * FROM trips_2025"),
    "word_counts": ("text_files", load_duckdb_sql(queries.stream_word_count)),
    "name_ages": ("person_ages", load_duckdb_sql(queries.stream_mean_age)),
}


def load_static_inputs(spark, data_dir, job: str) -> list:
    if job == "borough_routes":
        return [read_table(spark, data_dir, "taxi_zones")]
    if job == "word_counts":
        return [StopList.of_language(read_table(spark, data_dir, "stop_words"), "en")]
    return []


def committed_batches(output_dir: Path) -> list[Path]:
    return sorted((output_dir / "checkpoint" / "commits").glob("[0-9]"))


def remove_last_commit(output_dir: Path) -> None:
    """Delete the last commit file to simulate a crash between writing and committing a batch."""
    last_commit = committed_batches(output_dir)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS)
def test_restart_replays_last_batch_idempotently(spark, odd_dir, tmp_path, job):
    table_name, sql = JOBS[job]
    table = pq.read_table(table_path(odd_dir, table_name))
    schema = read_table(spark, odd_dir, table_name).schema
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    chunk_size = table.num_rows // 3
    input_dir.mkdir()

    def run_job():
        stream = read_file_stream(spark, input_dir, schema, files_per_batch=1)
        return getattr(jobs, job)(
            stream, *load_static_inputs(spark, odd_dir, job), output_dir
        ).catch_up()

    pq.write_table(table.slice(2 * chunk_size), input_dir / "a.parquet")
    pq.write_table(table.slice(0, chunk_size), input_dir / "b.parquet")
    run_job()
    remove_last_commit(output_dir)
    pq.write_table(table.slice(chunk_size, chunk_size), input_dir / "c.parquet")
    assert_same_rows(run_job(), query_duckdb(odd_dir, sql))
    assert len(committed_batches(output_dir)) == 3


def test_rows_are_deduplicated_before_shuffle(spark, tmp_path):
    df = spark.range(60_000, numPartitions=2).selectExpr(
        "if(id < 3, id, NULL) AS n", "'x' AS t"
    )
    with logged_events(spark, tmp_path) as events:
        new_rows = rows(get_new_rows(df, df.where("n = 1")))
    assert_same_rows(new_rows, [(0, "x"), (2, "x"), (None, "x")])
    tasks = (event["Task Metrics"] for event in events if "Task Metrics" in event)
    assert (
        0
        < sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )
        < 20
    )


def test_distinct_trips_avoids_state_store_and_rejects_undeclared_columns(
    spark, odd_dir, tmp_path
):
    table = pq.read_table(table_path(odd_dir, "trips_2025"))
    input_dir = tmp_path / "in box"
    input_dir.mkdir()

    def run_job():
        return jobs.distinct_trips(
            read_file_stream(spark, input_dir, SCHEMA_2025), tmp_path
        ).catch_up()

    assert rows(run_job()) == []
    pq.write_table(table, input_dir / "first.parquet")
    stored = rows(run_job())
    pq.write_table(table, input_dir / "again.parquet")
    assert_same_rows(run_job(), stored)
    assert not (tmp_path / "checkpoint" / "state").exists()
    pq.write_table(
        table.append_column("surge", table["extra"]), input_dir / "wider.parquet"
    )
    with pytest.raises(StreamingQueryException, match="undeclared columns: surge"):
        run_job()


def test_compaction_leaves_one_stored_row_per_key(spark, tmp_path):
    spark.range(50, numPartitions=5).selectExpr("id % 3 AS key").write.parquet(
        f"{tmp_path}/inbox"
    )
    counts = (
        read_file_stream(spark, tmp_path / "inbox", "key long", 1)
        .groupBy("key")
        .count()
    )
    sink = UpsertSink(counts, tmp_path / "output", ["key"], compact_every=2)
    assert rows(sink.read()) == []
    assert sorted(rows(sink.catch_up())) == [(0, 17), (1, 17), (2, 16)]
    assert VersionedOutput(spark, tmp_path / "output" / "table").read().count() == 3


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_runs_in_multiple_batches(spark, tmp_path, files):
    spark.range(60, numPartitions=files).write.parquet(f"{tmp_path}/table")
    stored = AppendSink(
        read_backfill_stream(spark, tmp_path / "table"), tmp_path / "output"
    ).catch_up()
    assert_same_rows(stored, spark.range(60))
    assert len(committed_batches(tmp_path / "output")) == 3


def test_large_backfill_respects_batch_size_limit(spark, tmp_path):
    spark.range(60, numPartitions=6).write.parquet(f"{tmp_path}/table")
    max_file_bytes = max(
        file.stat().st_size for file in tmp_path.glob("table/*.parquet")
    )
    with settings(spark, {BATCH_BYTES.key: str(max_file_bytes)}):
        AppendSink(
            read_backfill_stream(spark, tmp_path / "table"), tmp_path / "output"
        ).catch_up()
    assert len(committed_batches(tmp_path / "output")) == 6


def test_starting_stream_preserves_session_config(spark, odd_dir):
    original_conf = dict(spark.conf.getAll)
    queries.stream_mean_age(spark, odd_dir)
    assert dict(spark.conf.getAll) == original_conf

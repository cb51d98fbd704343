"""Test file round trips and atomic output replacement."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareword.sources.files import (
    from_rows,
    read_csv,
    read_lines,
    write_csv,
    write_csv_lines,
    write_lines,
)
from fareword.sources.folder import Folder
from fareword.sources.outputs import Output
from fareword.sources.reports import publish_report, read_report
from fareword.sources.scratch import create_scratch_dir, ensure_checkpoint_dir
from fareword.sources.versions import VersionedOutput
from tests.support import LARGE_SCALE_SETTINGS, assert_same_rows, rows, settings


def make_failing_df(spark):
    """Return a DataFrame that raises an error when its last row is evaluated."""
    return spark.range(8).where(
        F.assert_true(F.col("id") < 7, "stopped on purpose").isNull()
    )


def test_csv_infers_types_and_preserves_text_columns(spark, tmp_path):
    records = [(1, 1.5, "007", ' a, "b" \\'), (None, None, "1e3", "two\nlines")]
    df = from_rows(spark, records, "id long, size double, code string, name string")
    write_csv(df, tmp_path / "t")
    loaded = read_csv(spark, tmp_path / "t", text_columns=["CODE"], multiline=True)
    assert [dtype for _, dtype in loaded.dtypes] == [
        "int",
        "double",
        "string",
        "string",
    ]
    assert_same_rows(loaded, records)


def test_csv_lines_round_trip_across_multiple_part_files(spark, tmp_path):
    lines = ["n", *map(str, range(500))]
    lines_df = from_rows(spark, enumerate(lines, start=3), "line_no long, line string")
    with settings(spark, LARGE_SCALE_SETTINGS):
        write_csv_lines(lines_df, tmp_path / "t")
    assert len(list(tmp_path.glob("t/part-*"))) > 1
    assert sorted(rows(read_csv(spark, tmp_path / "t"))) == [(n,) for n in range(500)]


def test_text_lines_round_trip(spark, tmp_path):
    lines = [("\N{ZERO WIDTH NO-BREAK SPACE}marked",)] * 20 + [
        ("",),
        (" \t",),
        ('"null"',),
        ("",),
    ]
    write_lines(from_rows(spark, lines, "line string").repartition(3), tmp_path / "t")
    assert_same_rows(read_lines(spark, tmp_path / "t"), lines)


def test_read_lines_handles_mixed_line_endings(spark, tmp_path):
    (tmp_path / "t.txt").write_bytes(b"a\r\n\rb\nc")
    assert rows(read_lines(spark, tmp_path / "t.txt")) == [
        ("a",),
        ("",),
        ("b",),
        ("c",),
    ]


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    output = VersionedOutput(spark, tmp_path / "absent" / "table")
    with pytest.raises(FileNotFoundError):
        output.read()
    output.replace(spark.range(1), {"made": "first"})
    with pytest.raises(Exception, match="stopped on purpose"):
        output.replace(make_failing_df(spark))
    assert (rows(output.read()), output.current().notes) == ([(0,)], {"made": "first"})
    assert output.superseded() == []

    output.replace(spark.range(5, 6))
    assert rows(output.read()) == [(5,)]
    assert [Path(path).name for path in output.superseded()] == ["v000002", "v000001"]


def test_writer_removes_only_its_own_old_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    VersionedOutput(spark, tmp_path).replace(spark.range(1))
    second_writer = VersionedOutput(spark, tmp_path)
    for _ in range(5):
        second_writer.replace(spark.range(2))
    remaining = sorted(path.name for path in tmp_path.iterdir())
    assert remaining == ["notes.txt", "v000001", "v000004", "v000005", "v000006"]


def test_readers_see_only_current_version_and_old_versions_are_retained(
    spark, tmp_path
):
    for run in range(5):
        Output(spark, tmp_path).replace(spark.range(run, run + 1, numPartitions=1))
    with pytest.raises(Exception, match="stopped on purpose"):
        Output(spark, tmp_path).replace(make_failing_df(spark))
    assert rows(pq.read_table(tmp_path)) == [(4,)]
    assert rows(spark.read.parquet(str(tmp_path), recursiveFileLookup=True)) == [(4,)]
    old_versions = [
        rows(pq.read_table(path)) for path in Output(spark, tmp_path).superseded()
    ]
    assert old_versions == [[(3,)], [(2,)], [(1,)], [(0,)]]


@pytest.mark.parametrize("moves", [0, 2, 3, 5])
def test_rerun_recovers_from_interrupted_file_swap(spark, tmp_path, monkeypatch, moves):
    Output(spark, tmp_path).replace(spark.range(2, numPartitions=2))
    original_move = Folder.move
    allowed_moves = iter(range(moves))

    def move_until_interrupted(folder, names, target):
        for name in names:
            if next(allowed_moves, None) is None:
                raise InterruptedError("stopped on purpose")
            original_move(folder, [name], target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_until_interrupted)
        Output(spark, tmp_path).replace(spark.range(10, 12, numPartitions=2))
    with pytest.raises(OSError, match="run again"):
        Output(spark, tmp_path).read()
    Output(spark, tmp_path).replace(spark.range(10, 12))
    assert sorted(rows(spark.read.parquet(str(tmp_path)))) == [(10,), (11,)]


def test_output_does_not_overwrite_another_writers_table(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/theirs")
    with pytest.raises(FileExistsError, match="another writer"):
        Output(spark, tmp_path / "theirs").replace(spark.range(5, 6))
    assert rows(spark.read.parquet(f"{tmp_path}/theirs")) == [(0,)]


def test_report_tables_are_replaced_atomically(spark, tmp_path):
    publish_report(spark, {"a": spark.range(1), "b": spark.range(1)}, tmp_path)
    with pytest.raises(Exception, match="stopped on purpose"):
        publish_report(
            spark, {"a": spark.range(2), "b": make_failing_df(spark)}, tmp_path
        )
    stored = {name: rows(df) for name, df in read_report(spark, tmp_path).items()}
    assert stored == {"a": [(0,)], "b": [(0,)]}


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_dir(spark, "test")
    second = create_scratch_dir(spark, "test")
    assert first != second
    assert first.startswith(ensure_checkpoint_dir(spark))


@pytest.mark.parametrize(
    "master", ["yarn", "local-cluster[2,1,1024]", "spark://host:7077"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(mock_spark)

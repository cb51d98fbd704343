"""Helpers for comparing results and overriding session settings."""

import json
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fareword.limits import BROADCAST_BYTES, GROUP_ROWS, INLINE_WORDS
from tests.odd_tables import TRIP_SCHEMA

# Settings that force the large-scale execution plans even on tiny tables.
LARGE_SCALE_SETTINGS = {
    BROADCAST_BYTES.key: "-1",
    GROUP_ROWS.key: "64",
    INLINE_WORDS.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "8192",
    "spark.sql.optimizer.windowGroupLimitThreshold": "2",
}

# DuckDB SQL expression for trip duration in seconds.
SECONDS_SQL = """date_diff('second', date_trunc('second', tpep_pickup_datetime),
                                     date_trunc('second', tpep_dropoff_datetime))"""


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Capture Spark's event log within a block. The yielded list is populated on exit."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener_args = jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", *listener_args, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    events = []
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "events").read_text().splitlines())


def shuffled_bytes(events: list[dict]) -> tuple[int, int]:
    """Return the total shuffle bytes (written, read) across all logged tasks."""
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    written = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    reads = (task["Shuffle Read Metrics"] for task in tasks)
    return written, sum(
        read["Local Bytes Read"] + read["Remote Bytes Read"] for read in reads
    )


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that two tables or lists of tuples match within floating-point tolerance."""
    actual = actual if isinstance(actual, list) else rows(actual)
    expected = expected if isinstance(expected, list) else rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def make_trip(
    pickup: str | None = "2019-01-07 08:00", minutes: float = 10, **overrides
) -> dict:
    """Build a synthetic trip from typical default values and optional column overrides."""
    start = datetime.fromisoformat(pickup) if pickup else None
    end = start + timedelta(minutes=minutes) if start else None
    defaults = [1, start, end, 1.0, 2.0, "N", 1, 2, 1, 10.0, 0.5, 2.0, 12.5, None]
    return dict(zip(TRIP_SCHEMA.names, defaults, strict=True)) | overrides


def make_trip_table(trips: list[dict]) -> pa.Table:
    """Convert synthetic trips to an Arrow table."""
    return pa.Table.from_pylist(trips, TRIP_SCHEMA)


def _sort_key(row: tuple) -> list:
    return [
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

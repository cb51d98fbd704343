"""Tests for bucketed staging tables."""

from pyspark.sql import functions as F

from fareword.sources.buckets import BUCKET, bucketed_joins, stage_in_buckets
from tests.support import rows


def test_bucketed_join_runs_one_task_per_bucket(spark):
    bucketed = stage_in_buckets(
        spark.range(1200, numPartitions=12), F.spark_partition_id(), 12
    )
    doubled = bucketed.repartition(3).withColumn("double", F.col("id") * 2)
    with bucketed_joins(spark):
        joined = bucketed.join(doubled.hint("shuffle_hash"), [BUCKET, "id"])
        bounds = rows(
            joined.groupBy(F.spark_partition_id()).agg(F.min("id"), F.max("double"))
        )
    assert sorted(row[1:] for row in bounds) == [
        (n, 2 * (n + 99)) for n in range(0, 1200, 100)
    ]


def test_bucketing_does_not_leak_tables_or_session_settings(spark):
    def get_session_state():
        keys = ["maxConcurrentOutputFileWriters", "requireAllClusterKeysForCoPartition"]
        return spark.catalog.listTables(), [
            spark.conf.get(f"spark.sql.{key}") for key in keys
        ]

    initial_state = get_session_state()
    with bucketed_joins(spark):
        assert stage_in_buckets(spark.range(10), F.col("id") % 2, 2).count() == 10
    assert get_session_state() == initial_state

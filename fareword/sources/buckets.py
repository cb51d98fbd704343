"""Bucketed staging tables that don't need to be shuffled when joined to a narrower table."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareword.sources.scratch import create_scratch_dir

BUCKET = "_bucket"

# Each open file buffers a row group in memory, so use a quarter of the default row group size.
_ROW_GROUP_BYTES = 32 << 20


def stage_in_buckets(
    df: DataFrame, bucket_index: Column, num_buckets: int
) -> DataFrame:
    """Like ``stage``, but with one bucket per 0-based ``bucket_index``, labeled in ``_bucket``.

    A task keeps one file open per bucket index, so each partition should contain only a few.
    If ``num_buckets`` exceeds Spark's limit, multiple indices share a bucket.
    """
    spark = df.sparkSession
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    labels = _find_bucket_labels(spark, num_buckets)
    labeled = df.withColumn(BUCKET, F.lit(labels)[bucket_index % len(labels)])

    name = f"fareword_{uuid.uuid4().hex}"
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    writer = labeled.write.bucketBy(num_buckets, BUCKET).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    # With enough concurrent writers, Spark writes the buckets without sorting the partition first.
    with _temporary_conf(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(num_buckets + 1)
    ):
        writer.saveAsTable(name, format="parquet", path=path)
    # Bucketing metadata requires a catalog table. Dropping an external table keeps its files.
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def bucketed_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Let joins on ``_bucket`` plus other keys use the buckets instead of shuffling on all keys."""
    return _temporary_conf(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


def _find_bucket_labels(spark: SparkSession, num_buckets: int) -> np.ndarray:
    """Find integers that Spark hashes to distinct buckets, as consecutive ones often collide."""
    candidates = spark.range(16 * num_buckets).groupBy(
        F.pmod(F.hash("id"), F.lit(num_buckets))
    )
    return np.array(sorted(label for _, label in candidates.min("id").collect()))


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)

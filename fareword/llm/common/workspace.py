"""Scratch tables scoped to the lifetime of a single operator."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from fareword.sources.folder import Folder
from fareword.sources.scratch import create_scratch_dir

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. Intended for materialized queries."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame to shared storage and reads it back.

    Materialized tables survive executor loss but are deleted when the context exits. Use ``stage``
    for results that are needed afterwards.
    """
    folder = Folder(spark, create_scratch_dir(spark, purpose)).create_child("steps")
    step_ids = count()

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{folder.path}/{next(step_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        with dropping_shuffle_files(spark):
            yield materialize
    finally:
        folder.remove()

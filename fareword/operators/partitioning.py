"""Repartitioning to keep all cores busy on small but compute-heavy inputs.

Spark sizes tasks by input bytes. That gives too little parallelism when each row is about to be
exploded into many, as when splitting lines into tokens.
"""

from pyspark.sql import Column, DataFrame


def ensure_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan or checkpoint by ``keys`` if it has fewer partitions than there are cores.

    A DataFrame that already has enough partitions is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if df.rdd.getNumPartitions() < cores else df

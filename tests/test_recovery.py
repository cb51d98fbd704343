"""Test that results are unchanged after executor loss drops shuffle outputs and cached blocks."""

import pytest

from fareword.catalog import get_named_queries
from tests.support import LARGE_SCALE_SETTINGS, assert_same_rows, settings


def simulate_executor_loss(spark) -> None:
    """Unregister the executor's shuffle outputs and unpersist all cached RDDs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    [
        "book_keywords",
        "fare_percentiles_by_borough",
        "trip_sample_by_zone",
        "trip_stable_numbering",
        "trips_with_zones",
        "word_frequency_coverage",
    ],
)
def test_recomputing_lost_partitions_is_deterministic(spark, odd_dir, name):
    with settings(spark, LARGE_SCALE_SETTINGS):
        result = get_named_queries()[name](spark, odd_dir)
        expected = result.collect()
        simulate_executor_loss(spark)
        assert_same_rows(result.collect(), expected)

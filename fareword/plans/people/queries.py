"""Named query that runs the age job against a data directory containing ``person_ages``."""

from pyspark.sql import DataFrame, SparkSession

from fareword.plans.people.ages import mean_ages
from fareword.sources.tables import read_table


def mean_age_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean age for each name."""
    return mean_ages(spark, read_table(spark, data_dir, "person_ages")).select(
        "name", "avg_age"
    )

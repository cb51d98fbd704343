"""Run SQL queries over temporary views."""

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Create or replace a temp view for each DataFrame, then run the SQL query ``text``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)

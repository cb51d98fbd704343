"""Mean age by name."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fareword.operators.summaries import mean_by
from fareword.sources.files import from_rows
from fareword.sources.tables import SCHEMAS


def mean_ages(
    spark: SparkSession, people: DataFrame | Iterable[tuple[str | None, int | None]]
) -> DataFrame:
    """Return the count ``n`` and mean ``avg_age`` of non-null ages, grouped by exact name.

    ``people`` is a batch or streaming DataFrame with ``name`` and ``age``, or in-memory tuples.
    """
    if not isinstance(people, DataFrame):
        people = from_rows(spark, people, SCHEMAS["person_ages"])
    return mean_by(people, ["name"], "age", "avg_age")

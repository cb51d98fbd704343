"""Additive trip aggregates and the means derived from them.

Jobs pre-aggregate trips by zone or route before joining boroughs. This limits the join to a few
thousand rows, regardless of trip volume or skew between zones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareword.functions.stats import positive_or_null

# "Fare" here is the total amount the passenger paid. The means include only positive values.
_MEASURES = {"distance": "trip_distance", "fare": "total_amount"}

TOTAL_COLUMNS = ("trips", "distance_sum", "distance_trips", "fare_sum", "fare_trips")


def trip_total_aggregates() -> list[Column]:
    """Return aggregates that compute ``TOTAL_COLUMNS`` from individual trips."""
    aggs = [F.count("*").alias("trips")]
    for name, column in _MEASURES.items():
        aggs.append(F.sum(positive_or_null(column)).alias(f"{name}_sum"))
        aggs.append(F.count(positive_or_null(column)).alias(f"{name}_trips"))
    return aggs


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up pre-aggregated totals."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def avg_distance() -> Column:
    """Compute the mean of positive distances from totals, or null if there are none."""
    return F.try_divide("distance_sum", "distance_trips").alias("avg_distance")


def avg_fare() -> Column:
    """Compute the mean of positive ``total_amount`` values from totals, or null if there are none."""
    return F.try_divide("fare_sum", "fare_trips").alias("avg_fare")

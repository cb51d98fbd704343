"""Shared trip column names and derived features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.functions.clock import day_name, duration_minutes, time_period
from fareword.operators.ordering import with_row_id

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ORIGIN = "PULocationID"
DESTINATION = "DOLocationID"
ROUTE = (ORIGIN, DESTINATION)
MINUTES = "trip_duration_minutes"


def with_trip_id(trips: DataFrame) -> DataFrame:
    """Add ``trip_id``, unique within one run. See ``records.number_trips`` for a stable ID.

    This blocks predicate pushdown for subsequent filters, so add it only where it is needed.
    """
    return with_row_id(trips, "trip_id")


def with_duration(trips: DataFrame) -> DataFrame:
    """Add the trip duration in minutes, which may be zero or negative."""
    return trips.withColumn(MINUTES, duration_minutes(PICKUP, DROPOFF))


def with_calendar(trips: DataFrame, timestamp_col: str = PICKUP) -> DataFrame:
    """Add the date, hour, time period and weekday of the pickup.

    A null timestamp gives null date and numeric columns, and the labels Late Night and Saturday.
    """
    hour = F.hour(timestamp_col)
    day_of_week = F.dayofweek(timestamp_col)
    return trips.withColumns(
        {
            "pickup_date": F.to_date(timestamp_col),
            "pickup_hour": hour,
            "time_period": time_period(hour),
            "day_of_week": day_of_week,
            "day_name": day_name(day_of_week),
        }
    )


def with_features(trips: DataFrame) -> DataFrame:
    """Add the trip ID, duration and calendar columns."""
    return with_calendar(with_duration(with_trip_id(trips)))

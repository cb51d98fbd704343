"""Streaming jobs exposed as named queries over a data directory.

Each query replays a full table through its job in several micro-batches and returns the output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareword.operators.summaries import count_by
from fareword.operators.words import StopList
from fareword.plans.trips.features import PICKUP
from fareword.plans.trips.layouts import SCHEMA_2025
from fareword.sources.scratch import create_scratch_dir
from fareword.sources.tables import SCHEMAS, read_table, table_path
from fareword.streaming import jobs
from fareword.streaming.feeds import read_backfill_stream

# Read schemas with the trip columns each stream needs. Deduplication requires the full schema.
_PICKUP_SCHEMA = (
    "tpep_pickup_datetime timestamp_ntz, PULocationID bigint, total_amount double"
)
_ROUTE_SCHEMA = "PULocationID bigint, DOLocationID bigint, trip_distance double, total_amount double"
_ALERT_SCHEMA = (
    f"{_PICKUP_SCHEMA}, tpep_dropoff_datetime timestamp_ntz, VendorID bigint, "
    "trip_distance double, passenger_count bigint"
)


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str, schema: str | None = None
) -> DataFrame:
    return read_backfill_stream(
        spark, table_path(data_dir, table), schema or SCHEMAS.get(table)
    )


def stream_hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the 2019 trips and aggregate pickups per clock hour and zone."""
    trips_df = _read_table_stream(spark, data_dir, "trips_2019", _PICKUP_SCHEMA)
    return jobs.hourly_pickups(
        trips_df, create_scratch_dir(spark, "pickups")
    ).catch_up()


def stream_borough_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the 2025 trips and aggregate totals per borough pair."""
    trips_df = _read_table_stream(spark, data_dir, "trips_2025", _ROUTE_SCHEMA)
    zones_df = read_table(spark, data_dir, "taxi_zones")
    return jobs.borough_routes(
        trips_df, zones_df, create_scratch_dir(spark, "routes")
    ).catch_up()


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the 2025 trips and emit an alert for each outlier rule violation."""
    trips_df = _read_table_stream(spark, data_dir, "trips_2025", _ALERT_SCHEMA)
    return jobs.outlier_alerts(trips_df, create_scratch_dir(spark, "alerts")).catch_up()


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and deduplicate the 2025 trips, then count them per date and vendor."""
    trips_df = _read_table_stream(spark, data_dir, "trips_2025", SCHEMA_2025)
    deduped_df = jobs.distinct_trips(
        trips_df, create_scratch_dir(spark, "distinct")
    ).catch_up()
    return count_by(
        deduped_df, [F.to_date(PICKUP).alias("pickup_date"), "VendorID"], "trips"
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the text files and compute cleaned word counts."""
    stop_list = StopList.of_language(read_table(spark, data_dir, "stop_words"), "en")
    files_df = _read_table_stream(spark, data_dir, "text_files")
    return jobs.word_counts(
        files_df, stop_list, create_scratch_dir(spark, "words")
    ).catch_up()


def stream_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the (name, age) records and compute the mean age per name."""
    ages_df = _read_table_stream(spark, data_dir, "person_ages")
    return jobs.name_ages(ages_df, create_scratch_dir(spark, "ages")).catch_up()

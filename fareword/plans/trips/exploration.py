"""Exploratory analysis of a monthly trip file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareword.functions.stats import positive_or_null
from fareword.operators.rules import violation_counts
from fareword.plans.trips import records, tips, traffic
from fareword.plans.trips.features import MINUTES, with_duration, with_trip_id
from fareword.plans.trips.quality import RULES
from fareword.sources.files import read_parquet
from fareword.sources.reports import Report, publish_report
from fareword.sources.scratch import checkpoint


def explore_month(spark: SparkSession, path: str, output_dir: str) -> Report:
    """Publish the ``summary`` of a trip file, with tables on its top trips, traffic and tips.

    One pass computes the summary and top trips; a second pre-aggregates for the other tables.
    """
    trips = read_parquet(spark, path)
    global_stats = checkpoint(
        with_duration(with_trip_id(trips)).agg(
            *_summary_aggregates(), *records.top_trip_aggregates()
        )
    )
    hourly = checkpoint(
        traffic.hourly_traffic(
            trips, "passenger_count", totals=tips.tip_total_aggregates()
        )
    )
    report = {
        "summary": global_stats.drop(*records.TOP_TRIP_CRITERIA),
        **{
            name: global_stats.dropna(subset=name).select(f"{name}.*")
            for name in records.TOP_TRIP_CRITERIA
        },
        "slowest_busiest_day": traffic.slowest_and_busiest_day(hourly),
        "trips_by_hour": traffic.by_hour(hourly),
        "trips_by_time_period": traffic.by_time_period(hourly),
        "trips_by_weekday": traffic.by_weekday(hourly),
        "tip_by_passenger_count": tips.by_passenger_count_from_totals(hourly),
    }
    return publish_report(spark, report, output_dir)


def summarize(trips: DataFrame) -> DataFrame:
    """Return one row of trip count, mean passengers, ranges, tip correlations and violation counts.

    Runs in a single pass. Each metric has its own filter, so a trip that violates a rule still
    contributes to the other metrics. Spark prunes aggregates that aren't selected from the result.
    """
    return with_duration(trips).agg(*_summary_aggregates())


def _summary_aggregates() -> list[Column]:
    distance = positive_or_null("trip_distance")
    minutes = positive_or_null(MINUTES)
    return [
        F.count("*").alias("trips"),
        F.avg("passenger_count").alias("avg_passengers"),
        F.min(distance).alias("min_distance"),
        F.max(distance).alias("max_distance"),
        F.min(minutes).alias("min_minutes"),
        F.max(minutes).alias("max_minutes"),
        *tips.tip_correlation_aggregates(),
        *violation_counts(RULES),
    ]

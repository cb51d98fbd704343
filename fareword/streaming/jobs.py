"""Streaming jobs. Each takes a stream and an output directory, and returns an unstarted sink.

No job sets a watermark. Trip records arrive days late, and a single record dated decades ahead
would advance the watermark past all the others. No row is dropped as late and state never expires.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.functions.clock import epoch_hours, epoch_to_timestamp
from fareword.functions.stats import positive_or_null
from fareword.operators.rules import find_violations
from fareword.operators.words import StopList, count_words
from fareword.plans.books.reading import split_file_lines
from fareword.plans.people.ages import mean_ages
from fareword.plans.trips.features import ORIGIN, PICKUP, with_duration
from fareword.plans.trips.quality import OUTLIER_RULES
from fareword.plans.trips.totals import avg_distance, avg_fare, trip_total_aggregates
from fareword.plans.trips.zones import with_zones
from fareword.streaming.distinct import DistinctSink
from fareword.streaming.sinks import AppendSink, Sink, UpsertSink


def hourly_pickups(trips: DataFrame, output_dir: str) -> Sink:
    """Maintain the trip count and mean positive fare per clock hour and pickup zone."""
    totals_df = (
        trips.dropna(subset=PICKUP)
        .groupBy(epoch_hours(F.col(PICKUP)).alias("hour"), ORIGIN)
        .agg(
            F.count("*").alias("trips"),
            F.avg(positive_or_null("total_amount")).alias("avg_fare"),
        )
        .select(
            epoch_to_timestamp("HOUR", "hour").alias("hour_start"),
            ORIGIN,
            "trips",
            "avg_fare",
        )
    )
    return UpsertSink(totals_df, output_dir, ["hour_start", ORIGIN])


def borough_routes(trips: DataFrame, zones: DataFrame, output_dir: str) -> Sink:
    """Maintain the trip count and mean positive distance and fare per non-null borough pair."""
    keys = ["pickup_borough", "dropoff_borough"]
    totals_df = (
        with_zones(trips, zones)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(*trip_total_aggregates())
        .select(*keys, "trips", avg_distance(), avg_fare())
    )
    return UpsertSink(totals_df, output_dir, keys, compact_every=1)


def outlier_alerts(trips: DataFrame, output_dir: str) -> Sink:
    """Append an alert for each outlier rule that an incoming trip violates."""
    alerts_df = find_violations(
        with_duration(trips), OUTLIER_RULES, [PICKUP, "VendorID", ORIGIN]
    )
    return AppendSink(alerts_df, output_dir)


def distinct_trips(trips: DataFrame, output_dir: str) -> Sink:
    """Deduplicate trip records, regardless of how late a vendor resends them."""
    return DistinctSink(trips, output_dir, section=F.unix_date(F.to_date(PICKUP)))


def word_counts(files_df: DataFrame, stop_list: StopList, output_dir: str) -> Sink:
    """Maintain cleaned word counts across all text files received so far."""
    return UpsertSink(
        stop_list.clean(count_words(split_file_lines(files_df))), output_dir, ["word"]
    )


def name_ages(ages_df: DataFrame, output_dir: str) -> Sink:
    """Maintain the count and mean of non-null ages per name."""
    return UpsertSink(mean_ages(ages_df.sparkSession, ages_df), output_dir, ["name"])

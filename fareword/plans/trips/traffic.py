"""Trip volume by date, hour, time of day and weekday."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareword.functions.clock import (
    DateRange,
    day_name,
    epoch_hours,
    ceil_epoch_minutes,
    epoch_to_timestamp,
    weekday_number,
)
from fareword.operators.intervals import compute_interval_coverage
from fareword.operators.ranking import find_extremes, top_k_per_group
from fareword.plans.trips.features import (
    DROPOFF,
    MINUTES,
    ORIGIN,
    PICKUP,
    with_calendar,
    with_duration,
)
from fareword.plans.trips.quality import MAX_MINUTES, filter_plausible_trips
from fareword.sources.files import from_rows


def hourly_traffic(
    trips: DataFrame, *keys: str, totals: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate trip counts and ``totals`` by ``hour_start`` and ``keys``, with calendar columns.

    Time-based queries build on this, so calendar columns are derived per hour instead of per trip.
    """
    hourly = trips.groupBy(epoch_hours(F.col(PICKUP)).alias("hour_start"), *keys).agg(
        F.count("*").alias("trips"), *totals
    )
    hourly = hourly.withColumn("hour_start", epoch_to_timestamp("HOUR", "hour_start"))
    return with_calendar(hourly, "hour_start")


def by_hour(traffic: DataFrame) -> DataFrame:
    """Count trips per hour of day, sorted by hour."""
    return _sum_trips(traffic, "pickup_hour").orderBy("pickup_hour")


def by_time_period(traffic: DataFrame) -> DataFrame:
    """Count trips in the morning, afternoon, evening and late night, busiest first."""
    return _sum_trips(traffic, "time_period").orderBy(F.desc("trips"), "time_period")


def by_weekday(traffic: DataFrame) -> DataFrame:
    """Count total trips per day of week, Sunday first. For averages, see ``weekday_averages``."""
    return _sum_trips(traffic, "day_name", "day_of_week").orderBy("day_of_week")


def slowest_and_busiest_day(traffic: DataFrame) -> DataFrame:
    """Return the dates with the fewest and the most trips, breaking ties by earliest date.

    Dates aren't filtered, so the slowest day often comes from a single record with an outlier date.
    """
    daily = _sum_trips(traffic, "pickup_date")
    extremes = find_extremes(
        daily, {"trips": F.col("trips")}, ["pickup_date"], ("slowest", "busiest")
    )
    return extremes.select("kind", "pickup_date", F.col("value").alias("trips"))


def weekday_averages(trips: DataFrame, date_range: DateRange) -> DataFrame:
    """Average each weekday's trip count over its calendar occurrences in ``date_range``."""
    occurrences = Counter(map(weekday_number, date_range.days()))
    calendar = from_rows(
        trips.sparkSession, occurrences.items(), "day_of_week int, days int"
    )
    counts = _sum_trips(
        hourly_traffic(trips.where(date_range.holds(F.col(PICKUP)))), "day_of_week"
    )
    return (
        calendar.join(counts, "day_of_week", "left")
        .fillna({"trips": 0})
        .select(
            "day_of_week",
            day_name(F.col("day_of_week")).alias("day_name"),
            "days",
            "trips",
            (F.col("trips") / F.col("days")).alias("avg_trips"),
        )
    )


def top_zones_by_hour(trips: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` busiest pickup zones per hour of the week, with their share of its trips."""
    keys = ["day_of_week", "pickup_hour"]
    counts = _sum_trips(
        hourly_traffic(trips.dropna(subset=[PICKUP, ORIGIN]), ORIGIN), *keys, ORIGIN
    )
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy(*keys))
    ranked = top_k_per_group(
        counts.withColumn("slot_share", share),
        k,
        keys,
        [F.desc("trips"), ORIGIN],
        "zone_rank",
    )
    return ranked.select(*keys, "zone_rank", ORIGIN, "trips", "slot_share")


def trips_in_progress(trips: DataFrame, max_minutes: float = MAX_MINUTES) -> DataFrame:
    """Count active trips and their passengers at each whole minute, omitting minutes with no trips.

    A trip is active over the half-open interval ``[pickup, dropoff)``. Trips longer than
    ``max_minutes`` are excluded on the assumption that the meter was left running.
    """
    valid_trips = with_duration(trips).where(
        (F.col(MINUTES) > 0) & (F.col(MINUTES) <= max_minutes)
    )
    coverage = compute_interval_coverage(
        valid_trips,
        start=ceil_epoch_minutes(F.col(PICKUP)),
        end=ceil_epoch_minutes(F.col(DROPOFF)),
        loads={
            "passengers": F.coalesce(
                F.col("passenger_count").cast("double"), F.lit(0.0)
            )
        },
        block=24 * 60,
    )
    return coverage.select(
        epoch_to_timestamp("MINUTE", "point").alias("instant"),
        F.col("intervals").alias("trips"),
        "passengers",
    )


def speed_by_hour(trips: DataFrame) -> DataFrame:
    """Return the average speed in mph of plausible trips, by pickup weekday and hour.

    Speed is total distance divided by total duration, so very short trips can't distort it.
    """
    sums = [F.sum(name).alias(name) for name in ("trips", "trip_distance", MINUTES)]
    hourly = (
        filter_plausible_trips(trips)
        .withColumn("trips", F.lit(1))
        .groupBy(epoch_hours(F.col(PICKUP)).alias("hour"))
        .agg(*sums)
        .withColumn("hour_start", epoch_to_timestamp("HOUR", "hour"))
    )
    speed = (F.col("trip_distance") / F.col(MINUTES) * 60).alias("miles_per_hour")
    keys = ["day_of_week", "pickup_hour"]
    hour_of_week_totals = with_calendar(hourly, "hour_start").groupBy(*keys).agg(*sums)
    return hour_of_week_totals.select(*keys, "trips", speed)


def _sum_trips(traffic: DataFrame, *keys: str) -> DataFrame:
    return traffic.groupBy(*keys).agg(F.sum("trips").alias("trips"))

"""Trip volumes, distances and fares per borough. Unknown boroughs are grouped under null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareword.functions.clock import DateRange, day_name, time_period
from fareword.operators.joins import join_roles
from fareword.operators.quantiles import exact_quantiles
from fareword.operators.ranking import top_k_per_group
from fareword.operators.schemas import union_with_label
from fareword.operators.summaries import count_by
from fareword.plans.trips.features import ORIGIN, PICKUP, ROUTE
from fareword.plans.trips.totals import (
    rollup_aggregates,
    avg_distance,
    avg_fare,
    trip_total_aggregates,
)
from fareword.plans.trips.zones import ZONE_KEY, read_zone_csv, with_boroughs
from fareword.sources.files import read_parquet
from fareword.sources.reports import Report, publish_report
from fareword.sources.scratch import checkpoint

MAIN_BOROUGHS = ("Manhattan", "Queens", "Brooklyn", "Bronx")


def report_boroughs(
    spark: SparkSession,
    trips_path: str,
    zones_csv: str,
    output_dir: str,
    boroughs: Sequence[str] = MAIN_BOROUGHS,
) -> Report:
    """Publish ``summary``, ``top_weekdays`` and ``fare_chart`` from one pass over the trips."""
    zones = read_zone_csv(spark, zones_csv, multiline=True)
    flows = checkpoint(
        borough_flows(read_parquet(spark, trips_path), zones, by_weekday=True)
    )
    report = {
        "summary": borough_summary(flows),
        "top_weekdays": top_weekdays(flows, boroughs),
        "fare_chart": mean_fares(flows).drop("trips"),
    }
    return publish_report(spark, report, output_dir)


def borough_flows(
    trips: DataFrame, zones: DataFrame, by_weekday: bool = False
) -> DataFrame:
    """Aggregate trips by pickup and dropoff borough, and optionally by weekday.

    The result is the ``flows`` input of the next five functions. Duplicate lookup keys fan out:
    a trip counts once for each combination of lookup rows matching its pickup and dropoff zones.
    """
    weekday_cols = ["day_of_week"] if by_weekday else []
    routes = (
        trips.withColumns(dict.fromkeys(weekday_cols, F.dayofweek(PICKUP)))
        .groupBy(*ROUTE, *weekday_cols)
        .agg(*trip_total_aggregates())
    )
    return (
        with_boroughs(routes, zones, "pickup", "dropoff")
        .groupBy("pickup_borough", "dropoff_borough", *weekday_cols)
        .agg(*rollup_aggregates())
    )


def borough_summary(flows: DataFrame) -> DataFrame:
    """Return each borough's pickup and dropoff counts, and its pickups' mean distance and fare."""
    pickups = flows.withColumnRenamed("pickup_borough", "borough")
    dropoffs = flows.select("dropoff_borough", "trips").toDF("borough", "dropoffs")
    return (
        pickups.unionByName(dropoffs, allowMissingColumns=True)
        .groupBy("borough")
        .agg(*rollup_aggregates(), F.sum("dropoffs").alias("dropoffs"))
        .fillna(0, ["trips", "dropoffs", "distance_trips", "fare_trips"])
        .select(
            "borough",
            F.col("trips").alias("pickups"),
            "dropoffs",
            avg_distance(),
            "distance_trips",
            avg_fare(),
            "fare_trips",
        )
    )


def trip_counts(flows: DataFrame, role: str) -> DataFrame:
    """Count trips per borough for ``role`` (``pickup`` or ``dropoff``), busiest first."""
    borough_col = f"{role}_borough"
    counts = flows.groupBy(borough_col).agg(F.sum("trips").alias("trips"))
    return counts.orderBy(F.desc("trips"), borough_col)


def mean_distances(flows: DataFrame) -> DataFrame:
    """Return the mean and count of positive distances per pickup borough, highest mean first."""
    return (
        flows.groupBy("pickup_borough")
        .agg(*rollup_aggregates())
        .select(
            "pickup_borough", avg_distance(), F.col("distance_trips").alias("trips")
        )
        .where(F.col("trips") > 0)
        .orderBy(F.desc("avg_distance"), "pickup_borough")
    )


def mean_fares(flows: DataFrame) -> DataFrame:
    """Return mean and count of positive total amounts per pickup borough, highest mean first."""
    return (
        flows.groupBy("pickup_borough")
        .agg(*rollup_aggregates())
        .select("pickup_borough", avg_fare(), F.col("fare_trips").alias("trips"))
        .where(F.col("trips") > 0)
        .orderBy(F.desc("avg_fare"), "pickup_borough")
    )


def top_weekdays(
    flows: DataFrame, boroughs: Sequence[str] = MAIN_BOROUGHS, k: int = 3
) -> DataFrame:
    """Return the ``k`` busiest weekdays for each given pickup borough, from per-weekday flows."""
    weekday_counts = (
        flows.where(F.col("pickup_borough").isin(list(boroughs)))
        .groupBy("pickup_borough", day_name(F.col("day_of_week")).alias("day_name"))
        .agg(F.sum("trips").alias("trips"))
    )
    return top_k_per_group(
        weekday_counts, k, ["pickup_borough"], [F.desc("trips"), "day_name"], "day_rank"
    )


def daily_trend(trips: DataFrame, zones: DataFrame, dates: DateRange) -> DataFrame:
    """Return daily pickups per borough, with day-over-day change and a 7-day moving average.

    Days in ``dates`` without trips are zero-filled. The first six averages use a partial window.
    """
    per_zone = count_by(
        trips.where(dates.holds(F.col(PICKUP))),
        [ORIGIN, F.to_date(PICKUP).alias("pickup_date")],
        "trips",
    )
    # One map per borough, with at most one entry per day of the range.
    series = (
        with_boroughs(per_zone, zones, "pickup")
        .groupBy("pickup_borough", "pickup_date")
        .agg(F.sum("trips").alias("trips"))
        .groupBy("pickup_borough")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("pickup_date", "trips"))).alias(
                "by_date"
            )
        )
    )
    date_window = Window.partitionBy("pickup_borough").orderBy("pickup_date")
    return (
        series.withColumn("pickup_date", F.explode(F.sequence(*map(F.lit, dates))))
        .withColumn(
            "trips", F.coalesce(F.try_element_at("by_date", "pickup_date"), F.lit(0))
        )
        .select(
            "pickup_borough",
            "pickup_date",
            "trips",
            (F.col("trips") - F.lag("trips").over(date_window)).alias("day_change"),
            F.avg("trips").over(date_window.rowsBetween(-6, 0)).alias("avg_7_days"),
        )
    )


def period_change(before: DataFrame, after: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare two periods' trips and mean fare per pickup borough, with after/before ratios."""
    periods = {"before": before, "after": after}
    per_zone = union_with_label(
        {
            name: trips.groupBy(ORIGIN).agg(*trip_total_aggregates())
            for name, trips in periods.items()
        },
        "period",
    )

    def sum_for_period(column: str, period: str):
        return F.sum(F.when(F.col("period") == period, F.col(column)).otherwise(0))

    return (
        with_boroughs(per_zone, zones, "pickup")
        .groupBy("pickup_borough")
        .agg(
            *(sum_for_period("trips", name).alias(f"trips_{name}") for name in periods),
            *(
                F.try_divide(
                    sum_for_period("fare_sum", name), sum_for_period("fare_trips", name)
                ).alias(f"avg_fare_{name}")
                for name in periods
            ),
        )
        .withColumn("trips_ratio", F.try_divide("trips_after", "trips_before"))
        .withColumn("fare_ratio", F.try_divide("avg_fare_after", "avg_fare_before"))
    )


def time_subtotals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Cube trips and mean fare by pickup borough and time of day, with subtotals and grand total.

    ``level`` names each row's grouping set, which distinguishes a subtotal from the null borough.
    """
    period = time_period(F.hour(PICKUP)).alias("time_period")
    per_zone = trips.groupBy(ORIGIN, period).agg(*trip_total_aggregates())
    level = F.lit(["both", "borough", "time_period", "total"])[
        F.grouping_id().cast("int")
    ]
    return (
        with_boroughs(per_zone, zones, "pickup")
        .cube("pickup_borough", "time_period")
        .agg(level.alias("level"), *rollup_aggregates())
        .select("level", "pickup_borough", "time_period", "trips", avg_fare())
    )


def fare_percentiles(
    trips: DataFrame, zones: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute exact percentiles of the positive total amounts per pickup borough."""
    paid_trips = trips.where(F.col("total_amount") > 0)
    enriched = join_roles(paid_trips, zones, ZONE_KEY, ["Borough"], {"pickup": ORIGIN})
    quantiles = {f"p{percentile}": percentile / 100 for percentile in percentiles}
    result = exact_quantiles(enriched, ["pickup_borough"], "total_amount", quantiles)
    return result.withColumnRenamed("n", "trips")

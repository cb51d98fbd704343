"""Route statistics and graph analysis of the zones connected by trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareword.functions.clock import duration_seconds, epoch_hours
from fareword.functions.stats import positive_or_null
from fareword.operators.pagerank import page_rank
from fareword.operators.paths import shortest_paths
from fareword.operators.quantiles import lower_medians
from fareword.operators.sketches import distinct_sketch, with_merge_group
from fareword.operators.summaries import count_by
from fareword.plans.trips.features import (
    DESTINATION,
    DROPOFF,
    MINUTES,
    ORIGIN,
    PICKUP,
    ROUTE,
    with_duration,
)
from fareword.plans.trips.quality import MAX_MINUTES


def route_matrix(trips: DataFrame) -> DataFrame:
    """Return each route's trip count, share of origin trips, and mean distance, duration and fare.

    The means include only positive values.
    """
    metrics = {
        "avg_distance": "trip_distance",
        "avg_minutes": MINUTES,
        "avg_fare": "total_amount",
    }
    # The window runs after aggregation, so even the busiest origin has one row per destination.
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy(ORIGIN))
    return (
        with_duration(trips)
        .groupBy(*ROUTE)
        .agg(
            F.count("*").alias("trips"),
            *(
                F.avg(positive_or_null(column)).alias(name)
                for name, column in metrics.items()
            ),
        )
        .select(*ROUTE, "trips", share.alias("origin_share"), *metrics)
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Return pickups, dropoffs and net inflow (``surplus``) per zone and hour of day.

    Pickups and dropoffs each count in the hour they occur. A negative surplus shows where empty
    cabs are needed.
    """
    events = F.stack(
        F.lit(2), ORIGIN, PICKUP, F.lit(True), DESTINATION, DROPOFF, F.lit(False)
    )
    hour = F.pmod(epoch_hours(F.col("time")), 24).cast("int").alias("hour")
    return (
        trips.select(events.alias("location_id", "time", "leaves"))
        .dropna()
        .groupBy("location_id", hour)
        .agg(
            F.count_if("leaves").alias("pickups"),
            F.count_if(~F.col("leaves")).alias("dropoffs"),
        )
        .withColumn("surplus", F.col("dropoffs") - F.col("pickups"))
    )


def zone_page_rank(trips: DataFrame) -> DataFrame:
    """Return the pickups, dropoffs and PageRank ``score`` for each zone.

    The score is the zone's share of visits in a random walk that follows routes weighted by trip
    count and occasionally teleports to a random zone.
    """
    edges = count_by(trips.dropna(subset=ROUTE), ROUTE, "trips").toDF(
        "src", "dst", "weight"
    )
    ranked = page_rank(edges).select("node", "outflow", "inflow", "score")
    return ranked.toDF("location_id", "pickups", "dropoffs", "score")


def travel_times(trips: DataFrame) -> DataFrame:
    """Compute shortest-path travel times between all pairs of connected zones.

    A route's cost is the median duration of its plausible trips. ``legs`` is the number of routes
    in the path, and ``direct_seconds`` is the cost of the direct route, if one exists.
    """
    valid_trips = (
        trips.where(F.col(ORIGIN) != F.col(DESTINATION))
        .withColumn("seconds", duration_seconds(PICKUP, DROPOFF))
        .where(F.col("seconds").between(1, MAX_MINUTES * 60))
    )
    edges = lower_medians(valid_trips, ROUTE, "seconds").toDF("src", "dst", "cost")
    return shortest_paths(edges).toDF(
        "from_id", "to_id", "travel_seconds", "legs", "direct_seconds"
    )


def estimate_routes_by_day(trips: DataFrame) -> DataFrame:
    """Return daily trip counts, approximate distinct ``routes`` and cumulative ``routes_so_far``.

    Each date is aggregated into one small HyperLogLog sketch, so the cumulative union processes
    one row per day regardless of the number of trips and routes.
    """
    daily_sketches = (
        with_merge_group(trips.dropna(subset=[PICKUP, *ROUTE]))
        .groupBy(F.to_date(PICKUP).alias("pickup_date"), "merge_group")
        .agg(
            F.count("*").alias("trips"),
            distinct_sketch(F.xxhash64(*ROUTE)).alias("sketch"),
        )
        .groupBy("pickup_date")
        .agg(F.sum("trips").alias("trips"), F.hll_union_agg("sketch").alias("sketch"))
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("pickup_date"))
    return daily_sketches.select(
        "pickup_date",
        "trips",
        F.hll_sketch_estimate("sketch").alias("routes"),
        F.hll_sketch_estimate(cumulative_sketch).alias("routes_so_far"),
    )

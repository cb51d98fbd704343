"""Trip-level queries: extreme values, deterministic row numbers and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareword.functions.stats import positive_or_null
from fareword.operators.ordering import number_rows
from fareword.operators.ranking import (
    filter_extreme_rows,
    find_extremes,
    first_row_by,
    top_k,
)
from fareword.operators.sampling import sample_per_group
from fareword.plans.trips.features import (
    DROPOFF,
    MINUTES,
    ORIGIN,
    PICKUP,
    ROUTE,
    with_duration,
    with_trip_id,
)
from fareword.plans.trips.zones import with_zones

NUMBERING_ORDER = (PICKUP, DROPOFF, *ROUTE, "total_amount")

# Maps each criterion to the column to maximize and its tie-breaker columns (ascending).
TOP_TRIP_CRITERIA = {
    "most_passengers": ("passenger_count", [PICKUP]),
    "highest_extra": ("extra", [PICKUP, "total_amount"]),
}


def most_passengers(trips: DataFrame) -> DataFrame:
    """Return the trip with the highest passenger count, breaking ties by earliest pickup."""
    return _get_top_trip(trips, *TOP_TRIP_CRITERIA["most_passengers"])


def highest_extra(trips: DataFrame) -> DataFrame:
    """Return the trip with the highest extra charge. Ties go to the earliest, then the cheapest."""
    return _get_top_trip(trips, *TOP_TRIP_CRITERIA["highest_extra"])


def top_trip_aggregates() -> list[Column]:
    """Return aggregates that find the top trip for each of ``TOP_TRIP_CRITERIA`` in one pass.

    The input must have a ``trip_id`` column.
    """
    return [
        first_row_by(
            -F.col(metric), tie_cols, ["trip_id", metric, *reversed(tie_cols)]
        ).alias(name)
        for name, (metric, tie_cols) in TOP_TRIP_CRITERIA.items()
    ]


def shortest_and_longest(trips: DataFrame) -> DataFrame:
    """Return the shortest and longest trips by distance and duration, among positive values."""
    metrics = {
        "distance": positive_or_null("trip_distance"),
        "duration": positive_or_null(MINUTES),
    }
    return find_extremes(
        with_duration(trips), metrics, [PICKUP, DROPOFF], ("shortest", "longest")
    )


def fare_extremes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the lowest and highest metered fares, with each trip's pickup time and boroughs."""
    fare = F.col("fare_amount")
    detail_cols = [PICKUP, "pickup_borough", "dropoff_borough"]
    extremes = find_extremes(
        with_zones(filter_extreme_rows(trips, [fare]), zones),
        {"fare": fare},
        detail_cols,
    )
    return extremes.select("kind", F.col("value").alias("fare_amount"), *detail_cols)


def number_trips(trips: DataFrame) -> DataFrame:
    """Prepend ``trip_no``, a 1-based row number in chronological order.

    All other columns act as tie-breakers, so the numbering is independent of physical row order.
    """
    primary_cols = {name.lower() for name in NUMBERING_ORDER}
    tie_cols = (name for name in trips.columns if name.lower() not in primary_cols)
    order_by = [F.asc_nulls_last(name) for name in (*NUMBERING_ORDER, *tie_cols)]
    return number_rows(trips, order_by, "trip_no").select("trip_no", *trips.columns)


def sample_by_zone(trips: DataFrame, per_zone: int = 100, seed: int = 0) -> DataFrame:
    """Return a random sample stratified by pickup zone, for plotting tip against distance.

    ``weight`` is the number of trips that each sampled row represents.
    """
    plot_cols = [PICKUP, "trip_distance", "tip_amount"]
    sampled = sample_per_group(trips.select(ORIGIN, *plot_cols), ORIGIN, per_zone, seed)
    return sampled.select(ORIGIN, "weight", *plot_cols)


def _get_top_trip(trips: DataFrame, metric: str, tie_cols: list[str]) -> DataFrame:
    candidates = with_trip_id(trips).select("trip_id", metric, *reversed(tie_cols))
    return top_k(candidates, 1, [F.desc(metric), *map(F.asc_nulls_last, tie_cols)])

"""Tip analysis by distance, passenger count and payment type."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareword.functions.labels import validate_bands, label_ranges
from fareword.functions.stats import correlation, fit_two_predictor_ols
from fareword.plans.trips.quality import MAX_MILES, MAX_PASSENGERS
from fareword.sources.files import from_rows


def tip_correlation_aggregates() -> list[Column]:
    """Return aggregates that correlate tips with distance and passenger count over valid rides."""
    tip = F.when(_is_valid_ride(), F.col("tip_amount"))
    return [
        correlation(F.col("trip_distance"), tip).alias("distance_tip_corr"),
        correlation(F.col("passenger_count"), tip).alias("passenger_tip_corr"),
    ]


def by_payment_type(trips: DataFrame) -> DataFrame:
    """Return the mean tip and tip correlations per payment type.

    Cash tips aren't recorded and appear as 0.
    """
    return (
        trips.where(_is_valid_ride())
        .groupBy("payment_type")
        .agg(
            F.count("*").alias("trips"),
            F.avg("tip_amount").alias("avg_tip"),
            *tip_correlation_aggregates()
        )
    )


def by_passenger_count(trips: DataFrame) -> DataFrame:
    """Return the mean tip per plausible passenger count, sorted by passenger count."""
    return (
        trips.where((F.col("tip_amount") >= 0) & _has_plausible_passenger_count())
        .groupBy("passenger_count")
        .agg(F.avg("tip_amount").alias("avg_tip"), F.count("*").alias("trips"))
        .orderBy("passenger_count")
    )


def tip_total_aggregates() -> list[Column]:
    """Return the tip sum and count aggregates required by ``by_passenger_count_from_totals``."""
    tip = F.when(F.col("tip_amount") >= 0, F.col("tip_amount"))
    return [F.sum(tip).alias("tip_sum"), F.count(tip).alias("tip_count")]


def by_passenger_count_from_totals(totals: DataFrame) -> DataFrame:
    """Compute ``by_passenger_count`` from the output of ``tip_total_aggregates``.

    ``totals`` must be grouped by ``passenger_count`` and may have additional grouping keys.
    """
    trip_count = F.sum("tip_count")
    return (
        totals.where((F.col("tip_count") > 0) & _has_plausible_passenger_count())
        .groupBy("passenger_count")
        .agg(
            (F.sum("tip_sum") / trip_count).alias("avg_tip"), trip_count.alias("trips")
        )
        .orderBy("passenger_count")
    )


def by_distance_band(trips: DataFrame, bands: Iterable[tuple]) -> DataFrame:
    """Return the trip count, mean tip and share of tipped trips per ``(label, lower, upper)`` band.

    Empty bands are included in the result. Trips outside all bands are excluded.
    """
    bands = validate_bands(bands)
    band = label_ranges(F.col("trip_distance"), bands).alias("band")
    tips = (
        trips.where(_is_valid_ride()).select(band, "tip_amount").dropna(subset="band")
    )
    all_bands = from_rows(
        trips.sparkSession, [[label] for label, *_ in bands], "band string"
    )
    return (
        tips.unionByName(all_bands, allowMissingColumns=True)
        .groupBy("band")
        .agg(
            F.count("tip_amount").alias("trips"),
            F.avg("tip_amount").alias("avg_tip"),
            F.avg((F.col("tip_amount") > 0).cast("int")).alias("tipped_share"),
        )
    )


def tip_regression(trips: DataFrame) -> DataFrame:
    """Regress tip on distance and passenger count over plausible rides, returning a single row."""
    is_plausible = (
        _is_valid_ride()
        & (F.col("trip_distance") <= MAX_MILES)
        & _has_plausible_passenger_count()
    )
    fit = fit_two_predictor_ols("tip_amount", "trip_distance", "passenger_count")
    return trips.where(is_plausible).agg(
        F.count("*").alias("trips"),
        fit["intercept"].alias("intercept"),
        fit["first_slope"].alias("per_mile"),
        fit["second_slope"].alias("per_passenger"),
        fit["r2"].alias("r2"),
    )


def _is_valid_ride() -> Column:
    """Check for a positive distance and a non-negative tip (negative tips are refunds)."""
    return (F.col("tip_amount") >= 0) & (F.col("trip_distance") > 0)


def _has_plausible_passenger_count() -> Column:
    return (F.col("passenger_count") > 0) & (F.col("passenger_count") <= MAX_PASSENGERS)

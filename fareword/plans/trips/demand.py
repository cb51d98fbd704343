"""Demand forecasting and clustering of pickup zones by hourly demand profile."""

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareword.functions.clock import DateRange, day_start, traffic_slot, weekday_number
from fareword.operators.clustering import k_means
from fareword.operators.summaries import count_by
from fareword.plans.trips.features import ORIGIN, PICKUP
from fareword.plans.trips.traffic import hourly_traffic
from fareword.sources.scratch import checkpoint

# Prior strength: above this many expected trips, a zone's hourly count outweighs the city prior.
_PRIOR_TRIPS = 5

# Day type for each day of the week, starting on Sunday: 1 for weekend, 0 for working day.
_DAY_TYPES = np.array([1, 0, 0, 0, 0, 0, 1])


def forecast_pickups(
    trips: DataFrame, training: DateRange, horizon_days: int = 7
) -> DataFrame:
    """Return predicted and actual pickups per zone and hour for the days after ``training``.

    Each zone gets hourly rates for working days and weekend days. Busy zones keep their observed
    rates, while low-volume zones are shrunk towards the city-wide profile. Rates are then scaled by
    city-wide day-of-week seasonality. Only zones with at least one training trip are forecast.
    """
    if len(training.days()) < 7:
        raise ValueError("training must cover every day of the week")
    horizon = DateRange(
        training.last + timedelta(1), training.last + timedelta(horizon_days)
    )
    valid_trips = trips.dropna(subset=ORIGIN).where(
        DateRange(training.first, horizon.last).holds(F.col(PICKUP))
    )
    hour = F.col("hour_start")
    hourly = checkpoint(
        hourly_traffic(valid_trips, ORIGIN).select(ORIGIN, hour, "trips")
    )

    predicted = _predict(hourly.where(training.holds(hour)), training, horizon)
    return predicted.join(
        hourly.where(horizon.holds(hour)), [ORIGIN, "hour_start"], "left"
    ).select(
        ORIGIN,
        hour,
        F.coalesce("trips", F.lit(0)).alias("actual_trips"),
        "predicted_trips",
    )


def cluster_zones(trips: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster pickup zones with k-means on their 24-hour trip profiles, normalized for volume.

    Returns each zone's trip count, ``peak_hour``, ``cluster`` and ``distance`` to the centroid.
    """
    hourly = count_by(
        trips.dropna(subset=[PICKUP, ORIGIN]),
        [ORIGIN, F.hour(PICKUP).alias("slot")],
        "trips",
    )
    peak_hour = F.array_position("by_slot", F.array_max("by_slot")) - 1
    zones = _build_zone_slot_vectors(hourly, 24).select(
        ORIGIN,
        "trips",
        peak_hour.cast("int").alias("peak_hour"),
        F.transform("by_slot", lambda count: count / F.col("trips")).alias("profile"),
    )
    return k_means(checkpoint(zones), "profile", num_clusters).drop("profile")


def _predict(history: DataFrame, training: DateRange, horizon: DateRange) -> DataFrame:
    slot_shares, weekday_shares = _compute_city_seasonality(history, training)
    hour = F.col("hour_start")
    slot = traffic_slot(hour)
    zones = _build_zone_slot_vectors(
        history.groupBy(ORIGIN, slot.alias("slot")).agg(F.sum("trips").alias("trips")),
        48,
    )
    expected = F.col("trips") * F.lit(slot_shares)[slot]
    smoothed = (
        expected * (F.col("by_slot")[slot] + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)
    )
    predicted = smoothed * F.lit(weekday_shares)[F.dayofweek(hour) - 1]
    return (
        zones.withColumn("step", F.explode(_index_array(24 * len(horizon.days()))))
        .withColumn(
            "hour_start",
            F.timestamp_add("HOUR", "step", day_start(F.lit(horizon.first))),
        )
        .select(ORIGIN, hour, predicted.alias("predicted_trips"))
    )


def _compute_city_seasonality(
    history: DataFrame, training: DateRange
) -> tuple[np.ndarray, np.ndarray]:
    """Compute city-wide seasonality from trip totals for the 168 hours of the week.

    Returns each traffic slot's share of all training trips, and each weekday's mean daily trips
    as a share of all training trips for its day type (working day or weekend).
    """
    week_counts = np.zeros((7, 24))
    totals = history.groupBy(F.dayofweek("hour_start"), F.hour("hour_start")).sum(
        "trips"
    )
    for day_of_week, hour, trips in totals.collect():
        week_counts[day_of_week - 1, hour] = trips
    by_day_type = np.stack(
        [week_counts[_DAY_TYPES == day_type].sum(axis=0) for day_type in (0, 1)]
    )
    occurrences = np.bincount([weekday_number(day) - 1 for day in training.days()])
    weekday_shares = (
        week_counts.sum(axis=1)
        / occurrences
        / by_day_type.sum(axis=1).clip(1)[_DAY_TYPES]
    )
    return by_day_type.ravel() / max(week_counts.sum(), 1), weekday_shares


def _build_zone_slot_vectors(counts: DataFrame, num_slots: int) -> DataFrame:
    """Aggregate each zone's ``slot`` counts into total ``trips`` and a dense ``by_slot`` array."""
    zones = counts.groupBy(ORIGIN).agg(
        F.sum("trips").alias("trips"),
        F.map_from_entries(F.collect_list(F.struct("slot", "trips"))).alias("by_slot"),
    )
    dense_counts = F.transform(
        _index_array(num_slots),
        lambda slot: F.coalesce(F.try_element_at("by_slot", slot), F.lit(0)),
    )
    return zones.withColumn("by_slot", dense_counts)


def _index_array(length: int) -> Column:
    return F.sequence(F.lit(0), F.lit(length - 1))

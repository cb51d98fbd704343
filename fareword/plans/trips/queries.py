"""Named queries that run the trip jobs against a data directory.

The directory contains ``trips_2019`` and ``trips_2025``, the January files for those years, and the
zone lookup as both a table (``taxi_zones``) and raw CSV text (``zone_csv_lines``). Single-month
queries read 2019 unless stated otherwise.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareword.functions.clock import DateRange
from fareword.operators.schemas import union_with_label
from fareword.plans.trips import (
    anomalies,
    boroughs,
    demand,
    durations,
    exploration,
    loading,
    periods,
    quality,
    records,
    repair,
    routes,
    tips,
    traffic,
    views,
    zone_history,
    zones,
)
from fareword.plans.trips.features import DROPOFF, MINUTES, PICKUP, ROUTE, with_trip_id
from fareword.sources.files import write_csv, write_csv_lines
from fareword.sources.scratch import create_scratch_dir
from fareword.sources.tables import read_table, table_path

MONTHS = {"2019": DateRange.month(2019, 1), "2025": DateRange.month(2025, 1)}

# Training window for the models; the month's last week is held out for evaluation.
TRAINING_DAYS = DateRange(date(2019, 1, 1), date(2019, 1, 24))

# Trip distance bands in miles: label, lower bound, upper bound.
DISTANCE_BANDS = (
    ("0-1", 0, 1),
    ("1-2", 1, 2),
    ("2-5", 2, 5),
    ("5-10", 5, 10),
    ("10-20", 10, 20),
    ("20+", 20, None),
)


def _trips(spark: SparkSession, data_dir: str, period: str = "2019") -> DataFrame:
    return periods.read_period(spark, period, _paths(data_dir)[period])


def _paths(data_dir: str) -> dict[str, str]:
    return {period: table_path(data_dir, f"trips_{period}") for period in MONTHS}


def _read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


def _hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hourly_traffic(_trips(spark, data_dir))


def _borough_flows(
    spark: SparkSession, data_dir: str, by_weekday: bool = False
) -> DataFrame:
    return boroughs.borough_flows(
        _trips(spark, data_dir), _read_zones(spark, data_dir), by_weekday
    )


def _select_summary_metrics(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    return exploration.summarize(_trips(spark, data_dir)).select(*names)


# Loading


def trip_month_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both monthly files and report the row count and schema of each copy."""
    return loading.ingest_months(
        spark, _paths(data_dir), create_scratch_dir(spark, "landing")
    )


def trip_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both months into one table, reload the first, and return monthly totals."""
    history = loading.TripHistory(spark, create_scratch_dir(spark, "history"))
    for period in ("2019", "2025", "2019"):
        history.load(period, _paths(data_dir)[period])
    return loading.monthly_totals(history.read())


def daily_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily totals per zone, then upsert a late-arriving batch that is delivered twice."""
    on_time_trips, late_trips = loading.split_late_records(_trips(spark, data_dir))
    summary = loading.DailySummary(spark, create_scratch_dir(spark, "daily"))
    summary.merge("on-time", on_time_trips)
    summary.merge("held-back", late_trips, late=True)
    summary.merge("held-back", late_trips, late=True)
    return summary.read()


def zone_lookup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the zone lookup's CSV text and load it as a typed table."""
    csv_path = f"{create_scratch_dir(spark, 'zones')}/zones.csv"
    write_csv_lines(read_table(spark, data_dir, "zone_csv_lines"), csv_path)
    return zones.read_zone_csv(spark, csv_path)


def zone_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CSV snapshot to the stored zone lookup and count pickups per version."""
    history = zone_history.ZoneHistory(spark, create_scratch_dir(spark, "zone-history"))
    csv_zones = zone_lookup_csv(spark, data_dir)
    for snapshot_id, lookup in (
        (1, _read_zones(spark, data_dir)),
        (2, csv_zones),
        (2, csv_zones),
    ):
        history.apply(snapshot_id, lookup)
    trips = {1: _trips(spark, data_dir, "2019"), 2: _trips(spark, data_dir, "2025")}
    return zone_history.with_pickups(
        zone_history.diff_snapshots(history.read(), 1, 2), trips
    )


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's ID, duration and calendar columns, also exposed as the ``trips`` view."""
    calendar_cols = (
        "pickup_date",
        "pickup_hour",
        "time_period",
        "day_of_week",
        "day_name",
    )
    features = views.run_trip_sql("TABLE trips", _trips(spark, data_dir))
    return features.select("trip_id", PICKUP, DROPOFF, MINUTES, *calendar_cols)


# Exploratory analysis


def trip_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a month's full exploration report and return its one-row summary."""
    output_dir = create_scratch_dir(spark, "exploration")
    return exploration.explore_month(spark, _paths(data_dir)["2019"], output_dir)[
        "summary"
    ]


def trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trip records."""
    return _select_summary_metrics(spark, data_dir, "trips")


def trip_id_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and distinct generated trip IDs."""
    return with_trip_id(_trips(spark, data_dir)).agg(
        F.count("*").alias("trips"), F.count_distinct("trip_id").alias("distinct_ids")
    )


def avg_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean passenger count, including zero-passenger trips."""
    return _select_summary_metrics(spark, data_dir, "avg_passengers")


def distance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum positive distance."""
    return _select_summary_metrics(spark, data_dir, "min_distance", "max_distance")


def duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum positive duration, in minutes."""
    return _select_summary_metrics(spark, data_dir, "min_minutes", "max_minutes")


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip count and mean distance, fare and passenger count across both months."""
    return periods.compare_periods(spark, _paths(data_dir))


def period_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KS statistic between the two months, and its location, for four measures."""
    return periods.measure_drift(
        _trips(spark, data_dir, "2019"), _trips(spark, data_dir, "2025")
    )


def period_charge_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's mean total amount by charge."""
    return periods.summarize_periods(spark, _paths(data_dir), periods.charge_breakdown)


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile measures per month: missing, zero and negative values, range, mean and dispersion."""
    return periods.summarize_periods(spark, _paths(data_dir), periods.profile_measures)


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance, total and duration quantiles per month, to choose outlier thresholds."""
    return periods.summarize_periods(
        spark, _paths(data_dir), periods.estimate_quantiles
    )


# Individual trips


def top_trip_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip with the highest passenger count."""
    return records.most_passengers(_trips(spark, data_dir))


def top_trip_by_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip with the highest extra charge."""
    return records.highest_extra(_trips(spark, data_dir))


def shortest_longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest and longest trips by distance and by duration."""
    return records.shortest_and_longest(_trips(spark, data_dir))


def fare_extremes_with_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest and highest fares, with the boroughs of those trips."""
    return records.fare_extremes(_trips(spark, data_dir), _read_zones(spark, data_dir))


def trip_stable_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive row numbers to trips in chronological order."""
    # Other columns only break ties between rows that are identical here, so avoid shuffling them.
    return records.number_trips(
        _trips(spark, data_dir).select(*records.NUMBERING_ORDER)
    )


def trip_sample_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted random sample of up to 100 trips per pickup zone."""
    return records.sample_by_zone(_trips(spark, data_dir))


# Traffic over time


def slowest_busiest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup dates with the fewest and the most trips."""
    return traffic.slowest_and_busiest_day(_hourly_traffic(spark, data_dir))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per hour of the day."""
    return traffic.by_hour(_hourly_traffic(spark, data_dir))


def trips_by_time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count morning, afternoon, evening and late-night trips, busiest first."""
    return traffic.by_time_period(_hourly_traffic(spark, data_dir))


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day of the week, Sunday first."""
    return traffic.by_weekday(_hourly_traffic(spark, data_dir))


def avg_trips_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily trip count by day of the week for each month."""
    averages = {
        period: traffic.weekday_averages(_trips(spark, data_dir, period), dates)
        for period, dates in MONTHS.items()
    }
    return union_with_label(averages, "period")


def top_zones_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest pickup zones for each hour of the week."""
    return traffic.top_zones_by_hour(_trips(spark, data_dir))


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip speed for each hour of the week."""
    return traffic.speed_by_hour(_trips(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips and their passengers at each minute."""
    return traffic.trips_in_progress(_trips(spark, data_dir))


# Tips


def tip_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of tip amount with distance and with passenger count."""
    return _select_summary_metrics(
        spark, data_dir, "distance_tip_corr", "passenger_tip_corr"
    )


def tip_correlations_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip and tip correlations per month and payment type."""
    return periods.summarize_periods(spark, _paths(data_dir), tips.by_payment_type)


def tip_by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip for each passenger count from one to six."""
    return tips.by_passenger_count(_trips(spark, data_dir))


def tip_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip and the share of tipped trips in six distance bands."""
    return tips.by_distance_band(_trips(spark, data_dir), DISTANCE_BANDS)


def tip_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress tip amount on distance and passenger count for each month."""
    return periods.summarize_periods(spark, _paths(data_dir), tips.tip_regression)


# Data quality


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-passenger, zero-distance and negative-fare trips."""
    return quality.count_rule_violations(_trips(spark, data_dir), quality.ANOMALY_RULES)


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips exceeding each of the distance, duration, total and passenger thresholds."""
    return quality.count_rule_violations(_trips(spark, data_dir), quality.OUTLIER_RULES)


def quality_rules_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies and outliers per month and meter vendor."""
    return periods.summarize_periods(spark, _paths(data_dir), quality.rules_by_vendor)


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined trips separately, and count the rows by violation reasons."""
    return quality.quarantine(
        _trips(spark, data_dir), create_scratch_dir(spark, "quarantine")
    ).account


def trip_value_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unusable distances and passenger counts in the 2025 trips and write the result."""
    trips = _trips(spark, data_dir, "2025")
    output_dir = create_scratch_dir(spark, "repaired")
    imputation_cols = (
        "trip_distance",
        "distance_source",
        "passenger_count",
        "passenger_source",
    )
    return repair.write_imputed_trips(trips, output_dir).select(
        PICKUP, *ROUTE, *imputation_cols
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative fares in the 2025 trips to their original charges."""
    return quality.match_refunds(_trips(spark, data_dir, "2025"))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips whose duration is an outlier for their route."""
    return quality.route_duration_outliers(_trips(spark, data_dir))


def fare_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare statistics per pickup zone after iterative sigma clipping."""
    return quality.clipped_fare_stats(_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip for anomalies across distance, duration, fare and tip.

    The result also identifies the most anomalous feature.
    """
    columns = (PICKUP, DROPOFF, *ROUTE, "trip_distance", "fare_amount", "tip_amount")
    return anomalies.score_trips(_trips(spark, data_dir).select(*columns))


def zone_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone IDs that are missing, duplicated, without a borough or unused in both months."""
    route_dfs = (_trips(spark, data_dir, period).select(*ROUTE) for period in MONTHS)
    return zones.audit_lookup(
        reduce(DataFrame.union, route_dfs), _read_zones(spark, data_dir)
    )


# Boroughs


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with its pickup and dropoff borough and zone names."""
    zone_cols = ("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")
    enriched = zones.with_zones(_trips(spark, data_dir), _read_zones(spark, data_dir))
    return enriched.select(PICKUP, *ROUTE, "total_amount", *zone_cols)


def borough_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the lookup as CSV, publish the borough report, and return its summary."""
    scratch_dir = create_scratch_dir(spark, "boroughs")
    write_csv(_read_zones(spark, data_dir), f"{scratch_dir}/zones.csv")
    report = boroughs.report_boroughs(
        spark,
        _paths(data_dir)["2019"],
        f"{scratch_dir}/zones.csv",
        f"{scratch_dir}/report",
    )
    return report["summary"]


def pickups_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup borough, busiest first."""
    return boroughs.trip_counts(_borough_flows(spark, data_dir), "pickup")


def dropoffs_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per dropoff borough, busiest first."""
    return boroughs.trip_counts(_borough_flows(spark, data_dir), "dropoff")


def avg_distance_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean distance per pickup borough, in descending order."""
    return boroughs.mean_distances(_borough_flows(spark, data_dir))


def avg_fare_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean total amount per pickup borough, in descending order."""
    return boroughs.mean_fares(_borough_flows(spark, data_dir))


def fare_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup borough and mean fare columns for charting."""
    return avg_fare_by_borough(spark, data_dir).drop("trips")


def top_weekdays_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest weekdays in each of the four main pickup boroughs."""
    return boroughs.top_weekdays(_borough_flows(spark, data_dir, by_weekday=True))


def daily_borough_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily pickups per borough, with deltas and a seven-day moving average."""
    return boroughs.daily_trend(
        _trips(spark, data_dir), _read_zones(spark, data_dir), MONTHS["2019"]
    )


def borough_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in trip count and mean fare per borough between the two months."""
    before, after = (_trips(spark, data_dir, period) for period in MONTHS)
    return boroughs.period_change(before, after, _read_zones(spark, data_dir))


def borough_time_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and mean fare by borough and time of day, with subtotals and a grand total."""
    return boroughs.time_subtotals(
        _trips(spark, data_dir), _read_zones(spark, data_dir)
    )


def fare_percentiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and 99th percentile of fares per pickup borough."""
    return boroughs.fare_percentiles(
        _trips(spark, data_dir), _read_zones(spark, data_dir)
    )


# Spark SQL


def sql_passenger_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum passenger count of occupied trips."""
    return views.run_trip_sql(views.PASSENGER_STATS, _trips(spark, data_dir))


def sql_trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weekday names by trip count, busiest first."""
    return views.run_trip_sql(views.WEEKDAY_RANKING, _trips(spark, data_dir))


def sql_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes between boroughs, with their mean distance and fare."""
    return views.run_trip_sql(
        views.TOP_ROUTES, _trips(spark, data_dir), _read_zones(spark, data_dir)
    )


# Routes


def zone_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix: volume, share, and mean distance, duration and fare."""
    return routes.route_matrix(_trips(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net flow of trips per zone and hour of the day."""
    return routes.net_flow(_trips(spark, data_dir))


def approx_routes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct route counts."""
    return routes.estimate_routes_by_day(_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over the trip graph."""
    return routes.zone_page_rank(_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between connected zones from typical trip durations."""
    return routes.travel_times(_trips(spark, data_dir))


# Models


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier trips and return predicted and actual minutes for the month's last week."""
    return durations.backtest(_trips(spark, data_dir), TRAINING_DAYS.last)


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual pickups per zone and hour for the month's last week."""
    return demand.forecast_pickups(_trips(spark, data_dir), TRAINING_DAYS)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their intraday demand profile."""
    return demand.cluster_zones(_trips(spark, data_dir))

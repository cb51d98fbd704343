"""Test the persisted outputs, input validation and side effects of the trip jobs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareword.catalog import load_duckdb_sql
from fareword.cli import main
from fareword.operators.schemas import SchemaError
from fareword.plans.trips import queries, records, routes, traffic, views
from fareword.plans.trips.boroughs import report_boroughs
from fareword.plans.trips.exploration import explore_month
from fareword.plans.trips.layouts import WIDEST_SCHEMA
from fareword.plans.trips.loading import (
    DailySummary,
    TripHistory,
    ingest_months,
    monthly_totals,
)
from fareword.plans.trips.periods import (
    UnreadablePeriodError,
    charge_breakdown,
    compare_periods,
    headline_figures,
)
from fareword.plans.trips.quality import quarantine, read_quarantine
from fareword.sources.reports import read_report
from fareword.sources.tables import read_table, table_path
from tests.support import (
    query_duckdb,
    assert_same_rows,
    rows,
    make_trip,
    make_trip_table,
)


def test_ingest_months_is_idempotent(spark, odd_dir, tmp_path):
    paths = {"2019": table_path(odd_dir, "trips_2019")}
    first_result = rows(ingest_months(spark, paths, tmp_path / "absent" / "landing"))
    assert (
        rows(ingest_months(spark, paths, tmp_path / "absent" / "landing"))
        == first_result
    )
    assert (
        spark.read.parquet(f"{tmp_path}/absent/landing").count() == first_result[0][-1]
    )


def test_ingest_months_rejects_path_traversal_in_period_label(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="folder name"):
        ingest_months(spark, {"a/../../b": table_path(odd_dir, "trips_2019")}, tmp_path)


def test_history_widens_schema_and_overwrites_only_reloaded_partition(
    spark, odd_dir, tmp_path
):
    history = TripHistory(spark, tmp_path / "history")
    history.load("2025", table_path(odd_dir, "trips_2025"))
    history.load("2019", table_path(odd_dir, "trips_2019"))
    files_2025 = sorted(tmp_path.glob("history/period=2025/**/*"))
    pq.write_table(
        make_trip_table([make_trip(passenger_count=2.5)]),
        tmp_path / "corrected.parquet",
    )
    history.load("2019", tmp_path / "corrected.parquet")

    stored = history.read()
    trips_2025 = read_table(spark, odd_dir, "trips_2025")
    assert sorted(tmp_path.glob("history/period=2025/**/*")) == files_2025
    assert stored.columns == ["period", *StructType.fromDDL(WIDEST_SCHEMA).names]
    assert_same_rows(
        stored.where("period = '2025'").select(trips_2025.columns), trips_2025
    )
    corrected_totals = monthly_totals(stored).where("period = '2019'")
    assert rows(corrected_totals) == [("2019", date(2019, 1, 1), 1, 2.5, None, None)]


@pytest.mark.parametrize("loads", [("2019", "2025", "2019"), ("2025", "2019", "2025")])
def test_history_parquet_has_consistent_schema_and_no_duplicates(
    spark, tiny_dir, tmp_path, loads
):
    for period in loads:
        TripHistory(spark, tmp_path).load(
            period, table_path(tiny_dir, f"trips_{period}")
        )
    stored = spark.read.parquet(str(tmp_path), mergeSchema=True)
    assert stored.drop("period").schema == StructType.fromDDL(WIDEST_SCHEMA)
    totals = monthly_totals(stored.withColumn("period", F.col("period").cast("string")))
    assert_same_rows(
        totals, query_duckdb(tiny_dir, load_duckdb_sql(queries.trip_history_load))
    )


def test_interrupted_load_can_be_retried(spark, tmp_path):
    pq.write_table(
        make_trip_table([make_trip(), make_trip()]), tmp_path / "month.parquet"
    )
    uncommitted_dir = (
        tmp_path / "history/_versions/period=2019/v000001/data/period=2019"
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(make_trip_table([make_trip()]), uncommitted_dir / "part-0.parquet")
    history = TripHistory(spark, tmp_path / "history")
    with pytest.raises(FileNotFoundError):
        history.read()
    history.load("2019", tmp_path / "month.parquet")
    assert rows(monthly_totals(history.read())) == [
        ("2019", date(2019, 1, 1), 2, 2, None, None)
    ]


def test_daily_summary_merge_is_idempotent_and_incremental(spark, tmp_path):
    first_batch = spark.createDataFrame(
        make_trip_table([make_trip(), make_trip(None, PULocationID=None)])
    )
    late_batch = spark.createDataFrame(
        make_trip_table(
            [
                make_trip(trip_distance=6),
                make_trip(None, PULocationID=None),
                make_trip(PULocationID=3),
            ]
        )
    )
    failing_batch = late_batch.where(
        F.assert_true(F.rand() < 0, "stopped on purpose").isNull()
    )
    assert DailySummary(spark, tmp_path).merge("first", first_batch)
    with pytest.raises(Exception, match="stopped on purpose"):
        DailySummary(spark, tmp_path).merge("late", failing_batch, late=True)
    assert DailySummary(spark, tmp_path).merge("late", late_batch, late=True)
    assert not DailySummary(spark, tmp_path).merge("late", late_batch, late=True)
    assert not DailySummary(spark, tmp_path).merge("first", first_batch)

    day = date(2019, 1, 7)
    expected = [
        (day, 1, 2, 1, 4, 12.5),
        (None, None, 2, 1, 2, 12.5),
        (day, 3, 1, 1, 2, 12.5),
    ]
    assert_same_rows(DailySummary(spark, tmp_path).read(), expected)


def test_quarantine_preserves_all_rows_and_columns(spark, odd_dir, tmp_path):
    trips = read_table(spark, odd_dir, "trips_2019")
    stored = quarantine(trips, tmp_path)
    assert stored.quarantined.columns == [*trips.columns, "reasons"]
    assert_same_rows(stored.clean.union(stored.quarantined.drop("reasons")), trips)

    boundary_trip = make_trip(
        minutes=180, trip_distance=100, total_amount=500, passenger_count=6
    )
    quarantine(spark.createDataFrame(make_trip_table([boundary_trip])), tmp_path)
    assert rows(read_quarantine(spark, tmp_path).account) == [("", "clean", 1)]
    assert rows(spark.read.parquet(str(tmp_path)).select("destination")) == [("clean",)]


def test_quarantine_rejects_input_missing_required_columns(spark, odd_dir, tmp_path):
    trips = read_table(spark, odd_dir, "trips_2019").drop(
        "fare_amount", "tpep_dropoff_datetime"
    )
    with pytest.raises(SchemaError, match="tpep_dropoff_datetime, fare_amount"):
        quarantine(trips, tmp_path)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("name", "reason"),
    [
        ("absent", "does not exist"),
        ("junk", "not a Parquet"),
        ("truncated", "not a Parquet"),
        ("damaged", "required field"),
        ("foreign", "trip_distance"),
    ],
)
def test_unreadable_period_error_reports_period_and_reason(
    spark, odd_dir, tmp_path, capsys, name, reason
):
    # Create deliberately corrupt or invalid input files.
    valid_bytes = Path(table_path(odd_dir, "trips_2025")).read_bytes()
    data_size = len(valid_bytes) - 12 - int.from_bytes(valid_bytes[-8:-4], "little")
    (tmp_path / "junk").write_text("a download that went wrong")
    (tmp_path / "truncated").mkdir()
    (tmp_path / "truncated" / "a.parquet").write_bytes(valid_bytes)
    (tmp_path / "truncated" / "b.parquet").write_bytes(valid_bytes[:-100])
    (tmp_path / "damaged").write_bytes(
        valid_bytes[:4] + bytes(data_size) + valid_bytes[4 + data_size :]
    )
    pq.write_table(
        make_trip_table([make_trip()]).select(["VendorID"]), tmp_path / "foreign"
    )

    paths = {"2019": table_path(odd_dir, "trips_2019"), "2025": tmp_path / name}
    with pytest.raises(UnreadablePeriodError) as exc_info:
        compare_periods(spark, paths)
    assert exc_info.value.period == "2025"
    assert reason.lower() in exc_info.value.reason.lower()
    assert (
        main(["compare", *(f"{period}={path}" for period, path in paths.items())]) == 1
    )
    assert "cannot read period 2025" in capsys.readouterr().err


def test_charge_breakdown_sums_to_mean_total(spark):
    billed_trips = [
        make_trip(),
        make_trip(fare_amount=20, tip_amount=None, total_amount=23.5),
    ]
    trips = spark.createDataFrame(
        make_trip_table([*billed_trips, make_trip(fare_amount=99, total_amount=None)])
    )
    breakdown = rows(charge_breakdown(trips))
    expected = [("fare_amount", 2, 15), ("extra", 2, 0.5), ("tip_amount", 1, 1)]
    assert_same_rows(
        breakdown, [*expected, ("airport_fee", 0, 0), ("unitemised", 1, 1.5)]
    )
    assert (
        sum(amount for *_, amount in breakdown)
        == headline_figures(trips).first().avg_fare
        == 18
    )


def test_speed_is_total_distance_over_total_duration_of_plausible_trips(spark):
    monday_trips = [
        make_trip(minutes=10, trip_distance=5),
        make_trip("2019-01-14 08:59", 50, trip_distance=7),
    ]
    implausible = [
        make_trip(minutes=0),
        make_trip(trip_distance=101),
        make_trip(minutes=181),
    ]
    trips = spark.createDataFrame(
        make_trip_table([*monday_trips, *implausible, make_trip("2019-01-06", 6)])
    )
    assert_same_rows(traffic.speed_by_hour(trips), [(2, 8, 2, 12), (1, 0, 1, 20)])


def test_net_flow_counts_pickups_and_dropoffs_in_their_own_zone_and_hour(spark):
    return_trip = make_trip(PULocationID=2, DOLocationID=1)
    trips = [
        make_trip(),
        make_trip("2019-01-08 08:55"),
        return_trip,
        make_trip(DOLocationID=None),
        make_trip(None),
    ]
    expected = [(1, 8, 3, 1, -2), (2, 8, 1, 1, 0), (2, 9, 0, 1, 1)]
    assert_same_rows(
        routes.net_flow(spark.createDataFrame(make_trip_table(trips))), expected
    )


def assert_report_matches_sql(
    spark, output_dir, data_dir, reference_queries: dict
) -> None:
    report = read_report(spark, output_dir)
    assert list(report) == list(reference_queries)
    for name, query in reference_queries.items():
        assert_same_rows(
            report[name].drop("trip_id"), query_duckdb(data_dir, load_duckdb_sql(query))
        )


def test_explore_month_publishes_all_report_tables(spark, odd_dir, tmp_path):
    explore_month(spark, table_path(odd_dir, "trips_2019"), tmp_path)
    reference_queries = {
        "summary": queries.trip_exploration_report,
        "most_passengers": queries.top_trip_by_passengers,
        "highest_extra": queries.top_trip_by_extra,
        "slowest_busiest_day": queries.slowest_busiest_day,
        "trips_by_hour": queries.trips_by_hour,
        "trips_by_time_period": queries.trips_by_time_period,
        "trips_by_weekday": queries.trips_by_weekday,
        "tip_by_passenger_count": queries.tip_by_passenger_count,
    }
    assert_report_matches_sql(spark, tmp_path, odd_dir, reference_queries)


def test_trips_view_has_all_columns_and_reflects_latest_input(spark, tiny_dir, odd_dir):
    queries.trip_features(spark, tiny_dir)
    trip_ids = queries.trip_features(spark, odd_dir).toArrow()["trip_id"].to_pylist()
    trips = read_table(spark, odd_dir, "trips_2019")
    assert spark.table("trips").columns[:-7] == trips.columns
    assert spark.table("trips").count() == len(set(trip_ids) - {None}) == trips.count()


def test_trip_sql_supports_derived_columns_and_zones(spark, odd_dir):
    sql = "SELECT day_name, Borough FROM trips JOIN zones ON LocationID = DOLocationID"
    trips = spark.createDataFrame(make_trip_table([make_trip()]))
    zones = read_table(spark, odd_dir, "taxi_zones")
    assert rows(views.run_trip_sql(sql, trips, zones)) == [("Monday", "Queens")]


def test_trip_numbering_is_independent_of_partitioning_and_row_order(spark, odd_dir):
    trips = read_table(spark, odd_dir, "trips_2019")
    shuffled = trips.repartition(5).sortWithinPartitions(F.desc("tip_amount"))
    assert_same_rows(records.number_trips(shuffled), records.number_trips(trips))

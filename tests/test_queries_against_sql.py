"""Test that queries match the columns, types and rows of their DuckDB reference SQL."""

import pytest

from fareword.catalog import load_duckdb_sql, get_named_queries
from tests.support import query_duckdb, assert_same_rows

QUERIES_WITH_SQL = {
    name: query for name, query in get_named_queries().items() if load_duckdb_sql(query)
}

ORDERED_QUERIES = {
    "avg_distance_by_borough",
    "avg_fare_by_borough",
    "dropoffs_by_borough",
    "fare_chart_data",
    "pickups_by_borough",
    "sql_top_routes",
    "sql_trips_by_weekday",
    "top_words_clean",
    "trips_by_hour",
    "trips_by_time_period",
    "trips_by_weekday",
    "words_alphabetical",
    "words_by_frequency",
}

# The results of these queries are validated in the approximation, graph and model tests.
SCHEMAS_WITHOUT_SQL = {
    "approx_frequent_words": "word string, estimate bigint, total_tokens bigint",
    "approx_routes_by_day": "pickup_date date, trips bigint, routes bigint, routes_so_far bigint",
    "approx_trip_quantiles": (
        "period string, measure string, percent int, n bigint, estimate double"
    ),
    "approx_vocabulary_size": "book_id bigint, tokens bigint, distinct_words bigint",
    "book_topics": "book_id bigint, title string, topic int, share double, leading_words string",
    "hourly_demand_forecast": (
        "PULocationID bigint, hour_start timestamp_ntz, actual_trips bigint, predicted_trips double"
    ),
    "trip_anomaly_scores": (
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "PULocationID bigint, DOLocationID bigint, trip_distance double, fare_amount double, "
        "tip_amount double, trip_duration_minutes double, anomaly_score double, strangest string"
    ),
    "trip_duration_model": (
        "tpep_pickup_datetime timestamp_ntz, PULocationID bigint, DOLocationID bigint, "
        "trip_distance double, actual_minutes double, predicted_minutes double"
    ),
    "trip_sample_by_zone": (
        "PULocationID bigint, weight double, tpep_pickup_datetime timestamp_ntz, "
        "trip_distance double, tip_amount double"
    ),
    "zone_demand_clusters": (
        "PULocationID bigint, trips bigint, peak_hour int, cluster int, distance double"
    ),
    "zone_flow_rank": "location_id bigint, pickups bigint, dropoffs bigint, score double",
    "zone_travel_times": (
        "from_id bigint, to_id bigint, travel_seconds bigint, legs int, direct_seconds bigint"
    ),
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, any_dir, name):
    query = QUERIES_WITH_SQL[name]
    actual = query(spark, any_dir).drop("trip_id").toArrow()
    expected = query_duckdb(any_dir, load_duckdb_sql(query))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected, ordered=name in ORDERED_QUERIES)

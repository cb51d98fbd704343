"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from fareword.catalog import get_named_queries
from fareword.limits import BROADCAST_BYTES
from fareword.sources.tables import read_table
from tests.support import logged_events, get_physical_plan, settings, shuffled_bytes


@pytest.fixture
def plan(spark, tiny_dir):
    return lambda name: get_physical_plan(get_named_queries()[name](spark, tiny_dir))


def parse_plan_operators(plan_text: str) -> list[str]:
    """Return the operator names in a physical plan, leaves first."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def rows_scanned(events: list[dict], table_name: str) -> int:
    """Return the total number of rows read from a table's files across all logged jobs."""

    def iter_metric_ids(node: dict):
        if f"{table_name}.parquet" in node.get("metadata", {}).get("Location", ""):
            metrics = {
                metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
            }
            yield metrics["number of output rows"]
        for child in node.get("children", []):
            yield from iter_metric_ids(child)

    metric_ids = {
        i for event in events for i in iter_metric_ids(event.get("sparkPlanInfo", {}))
    }
    tasks = (event["Task Info"] for event in events if "Task Metrics" in event)
    updates = (update for task in tasks for update in task["Accumulables"])
    return sum(
        int(update["Update"]) for update in updates if update["ID"] in metric_ids
    )


@pytest.mark.parametrize(
    ("name", "table", "passes"),
    [
        ("outlier_counts", "trips_2019", 1),
        ("shortest_longest_trips", "trips_2019", 1),
        ("trip_exploration_report", "trips_2019", 2),
        ("refund_matching", "trips_2025", 2),
        ("word_count_no_stopwords", "book_lines", 1),
        ("word_dictionary_export", "book_lines", 1),
        ("book_search", "book_lines", 1),
        ("period_drift", "trips_2019", 1),
        ("trip_value_repair", "trips_2025", 2),
        ("zone_lookup_refresh", "trips_2025", 1),
    ],
)
def test_input_scan_count_across_all_jobs(
    spark, tiny_dir, tmp_path, name, table, passes
):
    with logged_events(spark, tmp_path) as events:
        get_named_queries()[name](spark, tiny_dir).toArrow()
    assert (
        rows_scanned(events, table)
        == passes * read_table(spark, tiny_dir, table).count()
    )


def test_refunds_over_broadcast_threshold_are_detected_in_first_file(
    spark, small_dir, tmp_path
):
    trips = read_table(spark, small_dir, "trips_2025")
    trips.repartition(20).write.parquet(f"{tmp_path}/trips_2025.parquet")
    conf = {BROADCAST_BYTES.key: "100", "spark.sql.files.maxPartitionBytes": "1m"}
    conf["spark.sql.maxMetadataStringLength"] = "1000"
    with settings(spark, conf), logged_events(spark, tmp_path) as events:
        get_named_queries()["refund_matching"](spark, tmp_path).toArrow()
    assert 1 < rows_scanned(events, "trips_2025") / trips.count() < 1.1


def test_dictionary_export_sorts_once(spark, tiny_dir, tmp_path):
    with logged_events(spark, tmp_path) as events:
        get_named_queries()["word_dictionary_export"](spark, tiny_dir)
    executions = (
        event for event in events if event["Event"].endswith("SQLExecutionStart")
    )
    assert (
        sum(
            "rangepartitioning" in event["physicalPlanDescription"]
            for event in executions
        )
        == 1
    )


def test_dictionary_export_reads_each_shuffle_once(spark, tiny_dir, tmp_path):
    with logged_events(spark, tmp_path) as events:
        get_named_queries()["word_dictionary_export"](spark, tiny_dir)
    bytes_written, bytes_read = shuffled_bytes(events)
    assert bytes_read == bytes_written > 0


@pytest.mark.parametrize(
    "name",
    [
        "outlier_counts",
        "shortest_longest_trips",
        "refund_matching",
        "word_count_no_stopwords",
    ],
)
def test_large_input_is_scanned_and_shuffled_once(spark, plan, name):
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "64", BROADCAST_BYTES.key: "-1"}
    ):
        operators = parse_plan_operators(plan(name))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)


def test_stop_word_anti_join_is_keyed_by_language_not_book(plan):
    anti_join_pattern = r"Right keys \[2\]: \[lang#\d+, word#\d+\]\nJoin type: LeftAnti"
    assert re.search(anti_join_pattern, plan("top_words_by_book"))


def test_unrefunded_charges_are_filtered_before_single_shuffle(plan):
    operators = parse_plan_operators(plan("refund_matching"))
    assert operators.count("Exchange") == 1
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")


def test_single_split_text_input_is_repartitioned(plan):
    assert "REPARTITION_BY_NUM" in plan("word_count_no_stopwords")


@pytest.mark.parametrize("name", ["trip_features", "trips_with_zones", "book_tokens"])
def test_row_level_queries_do_not_shuffle(plan, name):
    assert "Exchange" not in parse_plan_operators(plan(name))


@pytest.mark.parametrize(
    "name", ["top_trip_by_extra", "sql_top_routes", "top_words_clean"]
)
def test_top_n_queries_avoid_full_sort(plan, name):
    operators = parse_plan_operators(plan(name))
    assert "TakeOrderedAndProject" in operators
    assert "Sort" not in operators


@pytest.mark.parametrize(
    "name", ["token_preview", "top_words_by_book", "book_keywords"]
)
def test_top_n_per_book_applies_group_limit_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize("name", ["trip_stable_numbering", "word_frequency_coverage"])
def test_global_ordering_avoids_single_partition(plan, name):
    assert "SinglePartition" not in plan(name)


@pytest.mark.parametrize(
    "name", ["sql_top_routes", "pickups_by_borough", "borough_time_subtotals"]
)
def test_trips_are_aggregated_before_lookup_join(plan, name):
    operators = parse_plan_operators(plan(name))
    assert operators.index("HashAggregate") < operators.index("BroadcastHashJoin")


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("sql_passenger_stats", "GreaterThan(passenger_count,0.0)"),
        ("tip_by_passenger_count", "GreaterThanOrEqual(tip_amount,0.0)"),
        ("daily_borough_trend", "LessThan(tpep_pickup_datetime,2019-02-01T00:00)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(plan, name, pushed):
    assert pushed in plan(name)


@pytest.mark.parametrize(
    ("name", "read"),
    [
        ("trip_count", ""),
        ("avg_passengers", "passenger_count:double"),
        ("sql_trips_by_weekday", "tpep_pickup_datetime:timestamp_ntz"),
    ],
)
def test_unused_columns_are_pruned(plan, name, read):
    assert f"ReadSchema: struct<{read}>" in plan(name)

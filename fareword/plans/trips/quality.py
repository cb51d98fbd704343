"""Data quality checks to detect, diagnose and quarantine invalid trip records."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareword.functions.clock import duration_seconds
from fareword.operators.clipping import sigma_clip
from fareword.operators.joins import prefilter
from fareword.operators.quantiles import count_iqr_outliers
from fareword.operators.rules import (
    Rule,
    violates_any,
    violation_reasons,
    violation_counts,
)
from fareword.operators.schemas import require_columns
from fareword.operators.summaries import count_by
from fareword.plans.trips.features import (
    DROPOFF,
    MINUTES,
    ORIGIN,
    PICKUP,
    ROUTE,
    with_duration,
)
from fareword.sources.files import read_parquet
from fareword.sources.outputs import Output

# Upper bounds for a plausible taxi trip.
MAX_MILES = 100
MAX_MINUTES = 180
MAX_TOTAL = 500
MAX_PASSENGERS = 6

# Anomalies are impossible values; outliers exceed one of the upper bounds.
ANOMALY_RULES = (
    Rule("zero_passengers", "passenger_count", "=", 0),
    Rule("zero_distance", "trip_distance", "=", 0),
    Rule("negative_fare", "fare_amount", "<", 0),
)
OUTLIER_RULES = (
    Rule("long_distance", "trip_distance", ">", MAX_MILES),
    Rule("long_duration", MINUTES, ">", MAX_MINUTES),
    Rule("high_total", "total_amount", ">", MAX_TOTAL),
    Rule("many_passengers", "passenger_count", ">", MAX_PASSENGERS),
)
RULES = ANOMALY_RULES + OUTLIER_RULES


class QuarantineResult(NamedTuple):
    """A month's clean and quarantined partitions, with row counts by violation reasons."""

    clean: DataFrame
    quarantined: DataFrame
    account: DataFrame


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Add duration and keep trips whose duration and distance are positive and within bounds."""
    minutes = F.col(MINUTES)
    miles = F.col("trip_distance")
    return with_duration(trips).where(
        (minutes > 0) & (minutes <= MAX_MINUTES) & (miles > 0) & (miles <= MAX_MILES)
    )


def count_rule_violations(trips: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row with a violation count per rule. A trip may violate several rules."""
    return with_duration(trips).agg(*violation_counts(rules))


def rules_by_vendor(trips: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count violations of each rule, and trips ``flagged`` by any rule, per meter vendor."""
    flagged_count = F.count_if(violates_any(rules)).alias("flagged")
    return (
        with_duration(trips)
        .groupBy("VendorID")
        .agg(F.count("*").alias("trips"), *violation_counts(rules), flagged_count)
    )


def quarantine(
    trips: DataFrame, output_dir: str, rules: Sequence[Rule] = RULES
) -> QuarantineResult:
    """Write trips to clean and quarantine partitions, recording rule violations in ``reasons``.

    Both partitions are written in a single pass and replaced together on a rerun. Input missing a
    required column is rejected before anything is written.
    """
    rule_columns = (rule.column for rule in rules if rule.column != MINUTES)
    require_columns(trips, [PICKUP, DROPOFF, *rule_columns])
    destination = F.when(F.col("reasons") == "", "clean").otherwise("quarantine")
    routed = (
        with_duration(trips)
        .select(*trips.columns, violation_reasons(rules).alias("reasons"))
        .withColumn("destination", destination)
    )
    output = Output(trips.sparkSession, output_dir)
    with output.publishing({"schema": routed.schema.jsonValue()}) as path:
        routed.write.partitionBy("destination").parquet(path)
    return read_quarantine(trips.sparkSession, output_dir)


def read_quarantine(spark: SparkSession, output_dir: str) -> QuarantineResult:
    """Read the latest ``quarantine`` output from ``output_dir``."""
    version = Output(spark, output_dir).require_current()
    trips = read_parquet(
        spark, version.path, StructType.fromJson(version.notes["schema"])
    )
    return QuarantineResult(
        clean=trips.where(F.col("destination") == "clean").drop(
            "destination", "reasons"
        ),
        quarantined=trips.where(F.col("destination") == "quarantine").drop(
            "destination"
        ),
        account=count_by(trips, ["reasons", "destination"], "trips"),
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match negative fares to their original charges on vendor, timestamps, zones and amount.

    Matching is one-to-one, and ``unexplained`` counts the unmatched refunds. Counting refunds and
    charges per key, rather than joining them, avoids fan-out from duplicate records.
    """
    fare = F.col("fare_amount")
    keys = ["VendorID", PICKUP, DROPOFF, *ROUTE, "fare"]
    transactions = trips.where(fare != 0).withColumn("fare", F.abs(fare))
    return (
        prefilter(transactions, transactions.where(fare < 0), keys)
        .groupBy(*keys)
        .agg(
            F.count_if(fare < 0).alias("refunds"), F.count_if(fare > 0).alias("charges")
        )
        .where(F.col("refunds") > 0)
        .withColumn(
            "unexplained", F.greatest(F.col("refunds") - F.col("charges"), F.lit(0))
        )
    )


def route_duration_outliers(trips: DataFrame) -> DataFrame:
    """Compute duration quartiles and IQR outlier counts per route.

    This catches outliers that fixed thresholds miss: an hour is normal for an airport trip, but
    not for a one-block trip.
    """
    valid_trips = (
        trips.dropna(subset=ROUTE)
        .withColumn("seconds", duration_seconds(PICKUP, DROPOFF))
        .where(F.col("seconds") > 0)
    )
    column_mapping = {
        "n": "trips",
        "q1": "q1_seconds",
        "q3": "q3_seconds",
        "below": "too_short",
        "above": "too_long",
    }
    return count_iqr_outliers(valid_trips, ROUTE, "seconds").withColumnsRenamed(
        column_mapping
    )


def clipped_fare_stats(trips: DataFrame) -> DataFrame:
    """Compute the mean and maximum positive total amount per pickup zone after sigma clipping.

    Clipping is iterative, as an extreme fare inflates the variance enough to mask smaller outliers.
    """
    clipped = sigma_clip(trips.where(F.col("total_amount") > 0), ORIGIN, "total_amount")
    return clipped.withColumnsRenamed(
        {"passes": "rounds", "mean": "avg_fare", "max": "max_fare"}
    )

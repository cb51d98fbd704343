"""Load the zone lookup, join it to trips, and audit it against them.

The lookup is used as is. A duplicate ID duplicates the matching trips, and a missing ID produces
a null borough. ``audit_lookup`` reports how many trips are affected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fareword.operators.joins import join_roles, alias_lookup_for_role
from fareword.operators.schemas import require_columns
from fareword.operators.summaries import count_by
from fareword.plans.trips.features import DESTINATION, ORIGIN, ROUTE
from fareword.sources.files import read_csv

ZONE_KEY = "LocationID"
ZONE_COLUMN_BY_END = {"pickup": ORIGIN, "dropoff": DESTINATION}
NAME_COLUMNS = ("Borough", "Zone", "service_zone")


def read_zone_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read the zone lookup from CSV, keeping names verbatim and setting non-integer IDs to null."""
    zones = read_csv(spark, path, NAME_COLUMNS, multiline)
    require_columns(zones, [ZONE_KEY, "Borough", "Zone"])
    key = F.col(ZONE_KEY)
    if not isinstance(zones.select(key).schema[0].dataType, IntegralType):
        zones = read_csv(spark, path, (ZONE_KEY, *NAME_COLUMNS), multiline)
        key = F.when(key.rlike(r"\A[+-]?[0-9]+\z"), key)
    return zones.withColumn(ZONE_KEY, key.try_cast("bigint"))


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff boroughs and zone names to every trip."""
    return join_roles(trips, zones, ZONE_KEY, ["Borough", "Zone"], ZONE_COLUMN_BY_END)


def with_boroughs(totals: DataFrame, zones: DataFrame, *roles: str) -> DataFrame:
    """Add the borough for each role (``pickup`` or ``dropoff``) to totals per zone or route.

    Totals have no skewed keys, so Spark is left to choose the join strategy from size estimates.
    """
    for role in roles:
        boroughs = alias_lookup_for_role(
            zones, ZONE_KEY, ["Borough"], role, ZONE_COLUMN_BY_END[role]
        )
        totals = totals.join(boroughs, ZONE_COLUMN_BY_END[role], "left")
    return totals


def audit_lookup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the lookup row count, pickups, dropoffs and ``status`` per zone ID in either input.

    The status is the first that applies of unmatched, repeated, no_borough, unused and ok.
    """

    def count_struct(location_col: str, pickups: Column, dropoffs: Column) -> Column:
        return F.struct(
            F.col(location_col).alias("location_id"),
            pickups.alias("pickups"),
            dropoffs.alias("dropoffs"),
        )

    n, zero = F.col("n"), F.lit(0).cast("long")
    trip_counts = count_by(trips, ROUTE, "n").select(
        F.inline(
            F.array(count_struct(ORIGIN, n, zero), count_struct(DESTINATION, zero, n))
        )
    )
    lookup_rows = zones.dropna(subset=ZONE_KEY).select(
        F.col(ZONE_KEY).alias("location_id"), F.lit(True).alias("listed"), "Borough"
    )
    status = (
        F.when(F.col("lookup_rows") == 0, "unmatched")
        .when(F.col("lookup_rows") > 1, "repeated")
        .when(F.col("boroughs") == 0, "no_borough")
        .when(F.col("pickups") + F.col("dropoffs") == 0, "unused")
        .otherwise("ok")
    )
    return (
        trip_counts.unionByName(lookup_rows, allowMissingColumns=True)
        .groupBy("location_id")
        .agg(
            F.count("listed").alias("lookup_rows"),
            F.count("Borough").alias("boroughs"),
            F.coalesce(F.sum("pickups"), zero).alias("pickups"),
            F.coalesce(F.sum("dropoffs"), zero).alias("dropoffs"),
        )
        .select(
            "location_id", "lookup_rows", "pickups", "dropoffs", status.alias("status")
        )
    )

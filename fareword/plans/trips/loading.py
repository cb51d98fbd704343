"""Loaders for the trip landing, history and daily summary tables.

Loads are idempotent: a rerun, even after a partial failure, never loses or duplicates rows.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareword.functions.clock import month_start
from fareword.operators.schemas import (
    columns_by_name,
    merge_schemas,
    conform_to_schema,
    union_with_label,
)
from fareword.plans.trips.features import ORIGIN, PICKUP
from fareword.plans.trips.layouts import WIDEST_SCHEMA
from fareword.plans.trips.periods import read_period
from fareword.plans.trips.totals import (
    rollup_aggregates,
    avg_distance,
    avg_fare,
    trip_total_aggregates,
)
from fareword.sources.concurrency import run_concurrently
from fareword.sources.files import read_parquet
from fareword.sources.folder import Folder
from fareword.sources.outputs import VERSIONS, Output
from fareword.sources.versions import Version

_PERIOD_PREFIX = "period="
_PERIOD_LABEL = re.compile(r"[\w.-]+")


def ingest_months(
    spark: SparkSession, paths: Mapping[str, str], landing_dir: str
) -> DataFrame:
    """Copy each period's file into ``landing_dir`` and return each copy's schema and row count."""

    def ingest_period(period: str) -> DataFrame:
        output = _period_output(spark, landing_dir, period)
        output.replace(read_period(spark, period, paths[period]))
        return describe_file(output.read())

    return union_with_label(run_concurrently(spark, ingest_period, paths), "period")


def describe_file(trips: DataFrame) -> DataFrame:
    """Return one row per column with its name, ordinal, type and the file's row count."""
    names, types = zip(*trips.dtypes, strict=True)
    return (
        trips.agg(F.count("*").alias("trips"))
        .select(F.posexplode(F.lit(list(names))).alias("place", "column_name"), "trips")
        .select(
            "column_name",
            (F.col("place") + 1).alias("ordinal"),
            F.lit(list(types))[F.col("place")].alias("data_type"),
            "trips",
        )
    )


class TripHistory:
    """A Parquet table of all months, with Hive-style ``period=...`` partitions.

    A load writes only its own partition, with all known trip columns in their widest types. New
    columns are appended to the schema and read as null in previously loaded partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def load(self, period: str, path: str) -> None:
        """Overwrite the ``period`` partition with the file at ``path``."""
        trips = read_period(self._spark, period, path)
        for output in self._outputs().values():
            output.settle()
        stored_schemas = map(_stored_schema, self._versions().values())
        schema = merge_schemas(
            [StructType.fromDDL(WIDEST_SCHEMA), *stored_schemas, trips.schema]
        )
        output = _period_output(self._spark, self._root, period)
        output.replace(conform_to_schema(trips, schema), {"schema": schema.jsonValue()})

    def read(self) -> DataFrame:
        """Read all trips, with ``period`` as the first column. Filters on it prune partitions."""
        partitions = {
            period: read_parquet(self._spark, version.path, _stored_schema(version))
            for period, version in self._versions().items()
        }
        if not partitions:
            raise FileNotFoundError(f"no period has been loaded into {self._root}")
        schema = merge_schemas(trips.schema for trips in partitions.values())
        return union_with_label(
            {
                period: conform_to_schema(trips, schema)
                for period, trips in partitions.items()
            },
            "period",
        )

    def _outputs(self) -> dict[str, Output]:
        names = (Folder(self._spark, self._root) / VERSIONS).names()
        periods = (name.removeprefix(_PERIOD_PREFIX) for name in names)
        return {
            period: _period_output(self._spark, self._root, period)
            for period in periods
        }

    def _versions(self) -> dict[str, Version]:
        outputs = self._outputs().items()
        return {
            period: version
            for period, output in outputs
            if (version := output.current())
        }


def monthly_totals(history: DataFrame) -> DataFrame:
    """Total trips, passengers and fees by period and pickup month, exposing out-of-period dates."""
    columns = columns_by_name(history)
    sum_columns = {
        "passengers": "passenger_count",
        "airport_fees": "airport_fee",
        "cbd_fees": "cbd_congestion_fee",
    }
    return history.groupBy("period", month_start(PICKUP).alias("pickup_month")).agg(
        F.count("*").alias("trips"),
        *(
            F.sum(columns.get(column, F.lit(None))).cast("double").alias(name)
            for name, column in sum_columns.items()
        ),
    )


class DailySummary:
    """Totals per pickup date and zone, updated incrementally from batches of trips.

    The table stores sums and counts rather than means, so a merge doesn't rescan earlier trips.
    The IDs of applied batches are committed with the data, so no batch is applied twice.
    """

    _KEYS = ("pickup_date", ORIGIN)

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._output = Output(spark, root)

    def merge(self, batch_id: str, trips: DataFrame, late: bool = False) -> bool:
        """Merge a batch into the totals and return True, or False if it was already applied.

        Trips in a ``late`` batch also count toward ``late_trips``.
        """
        self._output.settle()
        current_version = self._output.current()
        applied_batch_ids = (
            current_version.notes["deliveries"] if current_version else []
        )
        if batch_id in applied_batch_ids:
            return False
        totals = (
            trips.withColumn("pickup_date", F.to_date(PICKUP))
            .groupBy(*self._KEYS)
            .agg(*trip_total_aggregates(), F.count_if(F.lit(late)).alias("late_trips"))
        )
        if current_version:
            totals = (
                totals.unionByName(read_parquet(self._spark, current_version.path))
                .groupBy(*self._KEYS)
                .agg(*rollup_aggregates(), F.sum("late_trips").alias("late_trips"))
            )
        self._output.replace(totals, {"deliveries": [*applied_batch_ids, batch_id]})
        return True

    def read(self) -> DataFrame:
        """Return trips, late trips, and mean positive distance and fare per date and zone."""
        return self._output.read().select(
            *self._KEYS, "trips", "late_trips", avg_distance(), avg_fare()
        )


def split_late_records(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips into on-time and late-arriving (store-and-forward) records."""
    is_late = F.col("store_and_fwd_flag").eqNullSafe("Y")
    return trips.where(~is_late), trips.where(is_late)


def _period_output(spark: SparkSession, root: str, period: str) -> Output:
    if not _PERIOD_LABEL.fullmatch(period):
        raise ValueError(f"period {period!r} can't be used as a folder name")
    return Output(spark, root, f"{_PERIOD_PREFIX}{period}")


def _stored_schema(version: Version) -> StructType:
    return StructType.fromJson(version.notes["schema"])

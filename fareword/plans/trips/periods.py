"""Profiling and comparison of monthly files. Each is read separately, as their schemas differ."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareword.operators.drift import compute_ks_statistics
from fareword.operators.schemas import columns_by_name, union_with_label
from fareword.operators.sketches import approximate_quantiles
from fareword.operators.summaries import profile_columns
from fareword.plans.trips.features import MINUTES, with_duration
from fareword.sources.concurrency import run_concurrently
from fareword.sources.files import read_parquet
from fareword.sources.scratch import checkpoint

MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "tip_amount",
    "total_amount",
)

# The columns that should add up to the total amount. Older files lack the later ones.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

_HALF_CENT = 0.005


class UnreadablePeriodError(OSError):
    """Raised when a period's trip file can't be read."""

    def __init__(self, period: str, path: str, reason: str):
        super().__init__(f"cannot read period {period} from {path}: {reason}")
        self.period, self.reason = period, reason


def read_period(spark: SparkSession, period: str, path: str) -> DataFrame:
    """Read a period's file with its own schema, raising ``UnreadablePeriodError`` on failure."""
    with _wrap_read_errors(period, path):
        return read_parquet(spark, path)


def summarize_periods(
    spark: SparkSession,
    paths: Mapping[str, str],
    summary_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``summary_fn`` to each file and union the results, with ``period`` as the first column.

    Summaries are materialized eagerly, so corruption found mid-scan is reported with its period.
    """

    def summarize_period(period: str) -> DataFrame:
        with _wrap_read_errors(period, paths[period]):
            return checkpoint(summary_fn(read_parquet(spark, paths[period])))

    return union_with_label(run_concurrently(spark, summarize_period, paths), "period")


def compare_periods(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return one row of summary metrics per period."""
    return summarize_periods(spark, paths, headline_figures)


def headline_figures(trips: DataFrame) -> DataFrame:
    """Return the unfiltered trip count and mean distance, total amount and passenger count."""
    return trips.agg(
        F.count("*").alias("trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("total_amount").alias("avg_fare"),
        F.avg("passenger_count").alias("avg_passengers"),
    )


def charge_breakdown(trips: DataFrame) -> DataFrame:
    """Break down the mean total amount by charge, with the number of trips that incurred each.

    The ``unitemised`` row holds the total minus the listed charges, so the components sum to the
    mean total and can be compared across months to explain changes in it.
    """
    columns = columns_by_name(trips)
    amounts = {
        name: F.coalesce(columns[name], F.lit(0.0))
        for name in CHARGES
        if name in columns
    }
    amounts["unitemised"] = F.col("total_amount") - sum(amounts.values())
    charge_structs = (
        F.struct(
            F.lit(name).alias("charge"),
            F.count_if(F.abs(amount) > _HALF_CENT).alias("charged_trips"),
            F.avg(amount).alias("avg_amount"),
        )
        for name, amount in amounts.items()
    )
    billed_trips = trips.dropna(subset="total_amount")
    return billed_trips.agg(F.array(*charge_structs).alias("parts")).select(
        F.inline("parts")
    )


def profile_measures(trips: DataFrame) -> DataFrame:
    """Profile the main measures: missing, zero and negative values, range, mean and dispersion."""
    return profile_columns(trips, MEASURES)


def estimate_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate p1, quartiles and p99 of distance, total and duration, within 0.001 rank error."""
    measures = {
        "trip_distance": F.col("trip_distance"),
        "total_amount": F.col("total_amount"),
        "minutes": F.col(MINUTES),
    }
    return approximate_quantiles(
        with_duration(trips), measures, (1, 25, 50, 75, 99), 0.001
    )


def measure_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the KS statistic and its location for distance, total, passengers and duration.

    All non-null values are included, regardless of date or magnitude. A distribution can drift
    even when its mean is unchanged.
    """
    measures = {
        name: F.col(name)
        for name in ("trip_distance", "total_amount", "passenger_count")
    }
    measures["minutes"] = F.col(MINUTES)
    return compute_ks_statistics(with_duration(before), with_duration(after), measures)


@contextmanager
def _wrap_read_errors(period: str, path: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadablePeriodError(period, path, _root_cause_message(error)) from error


def _root_cause_message(error: Exception) -> str:
    """Return the first line of the root cause's message, without Spark's stack traces."""
    message = str(error)
    cause = getattr(error, "java_exception", None)
    while cause is not None:
        message = cause.toString()
        cause = cause.getCause()
    return message.strip().partition("\n")[0]

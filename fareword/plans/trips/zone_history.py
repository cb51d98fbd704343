"""SCD Type 2 history of the zone lookup, for point-in-time joins with each month's trips.

An edition is a numbered snapshot of the lookup. The history has one row per version of a zone ID.
``valid_from`` is the edition that introduced the version, and ``valid_to`` is the edition that
replaced or removed it, or null for the current version.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareword.operators.ranking import top_k_per_group
from fareword.operators.schemas import require_columns
from fareword.operators.summaries import count_by
from fareword.plans.trips.features import ORIGIN
from fareword.plans.trips.zones import NAME_COLUMNS, ZONE_KEY
from fareword.sources.outputs import Output

_COLUMNS = (ZONE_KEY, "valid_from", "valid_to", *NAME_COLUMNS)


class ZoneHistory:
    """A persisted table of all zone versions, updated from numbered snapshots.

    Applied edition numbers are committed with the table, so no edition is applied twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._output = Output(spark, root)

    def apply(self, edition: int, zones: DataFrame) -> bool:
        """Merge the ``zones`` snapshot, closing changed or removed versions and inserting new ones.

        Returns whether the edition was new. Raises ``ValueError`` if a new edition is older than
        the latest one applied.
        """
        self._output.settle()
        current = self._output.current()
        applied = current.notes["editions"] if current else []
        if edition in applied:
            return False
        if applied and edition < applied[-1]:
            raise ValueError(
                f"edition {edition} is older than the stored edition {applied[-1]}"
            )
        snapshot = deduplicate_snapshot(zones).withColumns(
            {
                "valid_from": F.lit(edition).cast("int"),
                "valid_to": F.lit(None).cast("int"),
            }
        )
        history = (
            _merge_snapshot(self.read(), snapshot, edition) if current else snapshot
        )
        self._output.replace(
            history.select(*_COLUMNS), {"editions": [*applied, edition]}
        )
        return True

    def read(self) -> DataFrame:
        """Read all stored zone versions."""
        return self._output.read()

    def as_of(self, edition: int) -> DataFrame:
        """Return the zone lookup as of the given edition."""
        return self.read().where(_is_valid_at(edition)).select(ZONE_KEY, *NAME_COLUMNS)


def deduplicate_snapshot(zones: DataFrame) -> DataFrame:
    """Keep the first row per zone ID, ordered by the name columns with nulls last.

    Empty names are converted to null. Whitespace is not trimmed.
    """
    require_columns(zones, [ZONE_KEY, *NAME_COLUMNS])
    name_cols = (F.nullif(F.col(name), F.lit("")).alias(name) for name in NAME_COLUMNS)
    normalized = zones.select(F.col(ZONE_KEY).cast("long").alias(ZONE_KEY), *name_cols)
    order_by = [F.asc_nulls_last(name) for name in NAME_COLUMNS]
    return top_k_per_group(
        normalized.dropna(subset=ZONE_KEY), 1, [ZONE_KEY], order_by
    ).drop("rank")


def diff_snapshots(history: DataFrame, old_edition: int, new_edition: int) -> DataFrame:
    """Return the versions valid in either edition, labeled with their zone ID's ``change`` type.

    The type is ``added``, ``removed``, ``unchanged`` or ``changed`` (set on both versions).
    """
    in_old = _is_valid_at(old_edition)
    in_new = _is_valid_at(new_edition)
    change_type = (
        F.when(F.count("*").over(Window.partitionBy(ZONE_KEY)) > 1, "changed")
        .when(in_old & in_new, "unchanged")
        .when(in_old, "removed")
        .otherwise("added")
    )
    return history.where(in_old | in_new).withColumn("change", change_type)


def with_pickups(
    history: DataFrame, trips_by_edition: Mapping[int, DataFrame]
) -> DataFrame:
    """Add each version's ``pickups`` count, summed over the editions in which it was valid."""
    pickup_counts = (
        count_by(trips, [ORIGIN], "n").withColumn("edition", F.lit(edition))
        for edition, trips in trips_by_edition.items()
    )
    join_condition = (F.col(ZONE_KEY) == F.col(ORIGIN)) & _is_valid_at(F.col("edition"))
    return (
        history.join(reduce(DataFrame.union, pickup_counts), join_condition, "left")
        .groupBy(*history.columns)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("pickups"))
    )


def _is_valid_at(edition: Column | int) -> Column:
    start = F.col("valid_from")
    end = F.col("valid_to")
    return (start <= edition) & (end.isNull() | (end > edition))


def _merge_snapshot(history: DataFrame, snapshot: DataFrame, edition: int) -> DataFrame:
    """Merge a snapshot into the history.

    An unchanged open version is grouped with its matching snapshot row, so it stays open.
    """
    is_open = F.col("valid_to").isNull()
    merged = (
        history.where(is_open)
        .unionByName(snapshot)
        .groupBy(ZONE_KEY, *NAME_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.when(F.max("valid_from") < edition, edition).alias("valid_to"),
        )
    )
    return history.where(~is_open).unionByName(merged)

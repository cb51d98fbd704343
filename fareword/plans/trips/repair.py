"""Imputation of missing and implausible values, for analyses that can't drop trips."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareword.operators.joins import lookup_join
from fareword.operators.quantiles import lower_medians
from fareword.operators.schemas import require_columns
from fareword.plans.trips.features import DESTINATION, ORIGIN, ROUTE
from fareword.plans.trips.quality import MAX_MILES, MAX_PASSENGERS
from fareword.sources.outputs import Output
from fareword.sources.scratch import checkpoint


class ImputationRule(NamedTuple):
    """Rule for imputing ``column``, whose valid range is ``(0, limit]``.

    ``source`` names the output column that records where each value came from.
    """

    column: str
    limit: float
    source: str

    @property
    def typical(self) -> str:
        """The name of the temporary column that holds the median."""
        return f"_typical_{self.column}"

    def usable(self) -> Column:
        """Return the value if it is in the valid range, otherwise null."""
        value = F.col(self.column)
        return F.when((value > 0) & (value <= self.limit), value)


IMPUTATION_RULES = (
    ImputationRule("trip_distance", MAX_MILES, "distance_source"),
    ImputationRule("passenger_count", MAX_PASSENGERS, "passenger_source"),
)


def impute_values(
    trips: DataFrame, rules: Sequence[ImputationRule] = IMPUTATION_RULES
) -> DataFrame:
    """Impute invalid values and record each value's source, keeping all rows and columns.

    Valid values are kept (``own``). Others are replaced with the lower median of the valid values
    on the same ``route``, falling back to that of the whole ``month`` and then to null (``none``).
    Trips with a null zone have no route median. Imputing the result again changes no values.
    """
    require_columns(trips, [*ROUTE, *(rule.column for rule in rules)])
    medians = checkpoint(compute_medians(trips, rules))
    global_medians = medians.where(F.col(ORIGIN).isNull()).first()
    updates = {}
    for rule in rules:
        dtype = trips.select(rule.column).schema[0].dataType
        candidates = {
            "own": rule.usable(),
            "route": F.col(rule.typical).cast(dtype),
            "month": F.lit(
                global_medians[rule.typical] if global_medians else None
            ).cast(dtype),
        }
        sources = (
            F.when(value.isNotNull(), source) for source, value in candidates.items()
        )
        updates[rule.column] = F.coalesce(*candidates.values())
        updates[rule.source] = F.coalesce(*sources, F.lit("none"))
    new_cols = [rule.source for rule in rules if rule.source not in trips.columns]
    joined = lookup_join(trips, medians, ROUTE, "left")
    return joined.withColumns(updates).select(*trips.columns, *new_cols)


def write_imputed_trips(
    trips: DataFrame,
    output_dir: str,
    rules: Sequence[ImputationRule] = IMPUTATION_RULES,
) -> DataFrame:
    """Write the imputed trips, replacing any previous output, and return the stored copy."""
    return Output(trips.sparkSession, output_dir).replace(impute_values(trips, rules))


def compute_medians(
    trips: DataFrame, rules: Sequence[ImputationRule] = IMPUTATION_RULES
) -> DataFrame:
    """Compute exact lower medians per route, plus global medians in a row with null zones.

    All columns are aggregated at both levels in a single pass.
    """
    values = F.array(*(rule.usable().cast("double") for rule in rules))
    has_route = F.col(ORIGIN).isNotNull() & F.col(DESTINATION).isNotNull()
    route_keys = (F.when(F.col("by_route"), F.col(name)).alias(name) for name in ROUTE)
    observations = (
        trips.select(*ROUTE, F.posexplode(values).alias("place", "value"))
        .where(F.col("value").isNotNull())
        .withColumn("by_route", F.explode(F.lit([False, True])))
        .where(has_route | ~F.col("by_route"))
        .select(*route_keys, "place", "value")
    )
    pivot_aggs = (
        F.max(F.when(F.col("place") == index, F.col("median"))).alias(rule.typical)
        for index, rule in enumerate(rules)
    )
    return (
        lower_medians(observations, [*ROUTE, "place"], "value")
        .groupBy(*ROUTE)
        .agg(*pivot_aggs)
    )

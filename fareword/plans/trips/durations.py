"""Trip duration prediction from distance, zones and pickup time."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareword.functions.clock import day_start, traffic_slot
from fareword.operators.joins import lookup_join
from fareword.plans.trips.features import MINUTES, PICKUP, ROUTE
from fareword.plans.trips.quality import filter_plausible_trips
from fareword.sources.scratch import checkpoint

_FACTORS = ("slot", *ROUTE)

# Pseudo-count that shrinks each hour and zone effect toward zero, so a few outliers can't skew it.
_PRIOR_TRIPS = 10


@dataclass(frozen=True)
class DurationModel:
    """Model duration as a power of distance, scaled by hour, origin and destination factors.

    This is a log-log linear regression with three additive effects. Fitting in log space predicts
    a typical duration that is not inflated by a few very slow trips.
    """

    intercept: float | None
    slope: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel":
        """Fit the model in a single pass over the output of ``filter_plausible_trips``.

        Trips are aggregated to sufficient statistics per hour and route. The regression is fitted
        from these, then each effect is fitted sequentially on the remaining residuals.
        """
        x, y = F.log("trip_distance"), F.log(MINUTES)
        terms = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
        stats = checkpoint(
            trips.groupBy(traffic_slot(PICKUP).alias("slot"), *ROUTE).agg(
                *(F.sum(term).alias(name) for name, term in terms.items())
            )
        )
        means = stats.agg(
            *((F.sum(name) / F.sum("n")).alias(name) for name in terms)
        ).first()
        if means.n is None:
            return cls(None, 0.0, {})
        variance = means.xx - means.x**2
        slope = (means.xy - means.x * means.y) / variance if variance > 1e-9 else 0.0
        intercept = means.y - slope * means.x

        stats = stats.withColumn(
            "rest", F.col("y") - intercept * F.col("n") - slope * F.col("x")
        )
        effect = (F.sum("rest") / (F.sum("n") + _PRIOR_TRIPS)).alias("effect")
        effects = {}
        for factor in _FACTORS:
            effects[factor] = checkpoint(stats.groupBy(factor).agg(effect))
            if factor != _FACTORS[-1]:
                stats = _add_effect(stats, effects[factor], "rest", -F.col("n"))
        return cls(intercept, slope, effects)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. Unseen zones have zero effect; an empty model gives null."""
        baseline = F.lit(self.intercept).cast("double") + self.slope * F.log(
            "trip_distance"
        )
        scored = trips.withColumns(
            {"slot": traffic_slot(PICKUP), "log_minutes": baseline}
        )
        for effects in self.effects.values():
            scored = _add_effect(scored, effects, "log_minutes", F.lit(1))
        return scored.select(
            *trips.columns, F.exp("log_minutes").alias("predicted_minutes")
        )


def backtest(trips: DataFrame, last_training_day: date) -> DataFrame:
    """Train through ``last_training_day``; return predicted and actual minutes for later trips."""
    valid_trips = filter_plausible_trips(trips)
    is_training = F.col(PICKUP) < day_start(
        F.lit(last_training_day + timedelta(days=1))
    )
    holdout = valid_trips.where(~is_training).select(
        PICKUP, *ROUTE, "trip_distance", F.col(MINUTES).alias("actual_minutes")
    )
    return DurationModel.fit(valid_trips.where(is_training)).predict(holdout)


def _add_effect(
    df: DataFrame, effects: DataFrame, column: str, multiplier: Column
) -> DataFrame:
    """Add each row's scaled effect to ``column``, joining on the first column of ``effects``."""
    joined = lookup_join(df, effects, effects.columns[:1], "left")
    adjustment = multiplier * F.coalesce("effect", F.lit(0.0))
    return joined.withColumn(column, F.col(column) + adjustment).drop("effect")

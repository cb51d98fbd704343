"""Anomaly scoring for taxi trips.

Distance, duration, fare and tip are binned, and trips are scored by the conditional frequencies of
their bins. The model is nonparametric, so flat airport fares and untipped cash trips score as
normal, while a typical ten-mile fare is anomalous on a one-mile trip.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareword.operators.joins import lookup_join
from fareword.operators.summaries import count_by
from fareword.plans.trips.features import MINUTES, with_duration
from fareword.sources.scratch import checkpoint

_MEASURES = {
    "distance": "trip_distance",
    "duration": MINUTES,
    "fare": "fare_amount",
    "tip": "tip_amount",
}

# The measures that each measure's probability is conditioned on.
_CONDITIONING_MEASURES = {
    "distance": [],
    "duration": ["distance"],
    "fare": ["distance", "duration"],
    "tip": ["fare"],
}

# Each bin is about 28% wider than the one before, so even the largest float stays below bin 3,000.
_BINS_PER_LOG_UNIT = 4
_MISSING_BIN = 10_000

# Additive smoothing, so a bin with no other trips still has a nonzero probability.
_PSEUDOCOUNT = 0.01


def score_trips(trips: DataFrame) -> DataFrame:
    """Add duration in minutes, ``anomaly_score`` and the most anomalous measure (``strangest``).

    The score is surprisal in bits: each extra bit means a combination half as likely. Missing
    values have their own bin, so every trip gets a score.
    """
    enriched = with_duration(trips)
    bins = {
        f"{name}_bin": _signed_log_bin(F.col(column))
        for name, column in _MEASURES.items()
    }
    binned = enriched.withColumns(bins)
    histogram = checkpoint(count_by(binned, list(bins), "trips"))
    scores = checkpoint(
        _score_cells(histogram).select(*bins, "anomaly_score", "strangest")
    )
    scored = lookup_join(binned, scores, list(bins), "left")
    return scored.select(*enriched.columns, "anomaly_score", "strangest")


def _signed_log_bin(value: Column) -> Column:
    """Map a value to a log-scale bin with the same sign; zero maps to bin 0."""
    magnitude = F.ceil(F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    return F.coalesce(
        F.when(value < 0, -magnitude).otherwise(magnitude), F.lit(_MISSING_BIN)
    )


def _score_cells(histogram: DataFrame) -> DataFrame:
    """Score each combination of bins. The row count is bounded by the bins, not by trip volume."""

    def leave_one_out_count(measures: list[str]) -> Column:
        """Count trips in the same bins, minus one so a trip can't inflate its own likelihood."""
        if not measures:
            return histogram.agg(F.sum("trips")).scalar() - 1
        return (
            F.sum("trips").over(
                Window.partitionBy(*(f"{name}_bin" for name in measures))
            )
            - 1
        )

    surprisals = {
        name: F.log2(
            (leave_one_out_count(given) + 1)
            / (leave_one_out_count([*given, name]) + _PSEUDOCOUNT)
        )
        for name, given in _CONDITIONING_MEASURES.items()
    }
    named_scores = (
        F.struct(F.col(name).alias("bits"), F.lit(name).alias("name"))
        for name in surprisals
    )
    return histogram.withColumns(surprisals).withColumns(
        {
            "anomaly_score": sum(map(F.col, surprisals)),
            "strangest": F.greatest(*named_scores)["name"],
        }
    )

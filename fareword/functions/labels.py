"""Column expressions that map numeric ranges and codes to labels."""

from collections.abc import Iterable, Mapping
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Band(NamedTuple):
    """A labelled half-open range ``[lower, upper)``, unbounded above if ``upper`` is ``None``."""

    label: str
    lower: float
    upper: float | None = None

    def holds(self, value: Column) -> Column:
        """Return whether ``value`` is within the band."""
        meets_lower = value >= self.lower
        return meets_lower if self.upper is None else meets_lower & (value < self.upper)


def validate_bands(rows: Iterable[tuple]) -> list[Band]:
    """Validate ``(label, lower, upper)`` rows and return them as bands sorted by lower bound.

    Raises ``ValueError`` for duplicate labels and for empty or overlapping bands.
    """
    bands = sorted((Band(*row) for row in rows), key=lambda band: band.lower)
    if len({band.label for band in bands}) < len(bands):
        raise ValueError("band labels must differ")
    for band in bands:
        if band.upper is not None and band.upper <= band.lower:
            raise ValueError(f"band {band.label!r} is empty")
    for band, next_band in pairwise(bands):
        if band.upper is None or band.upper > next_band.lower:
            raise ValueError(f"bands {band.label!r} and {next_band.label!r} overlap")
    return bands


def label_ranges(
    value: Column, bands: Iterable[Band], default: str | None = None
) -> Column:
    """Map ``value`` to the first matching band's label, or ``default`` if null or unmatched."""
    return _build_case_when(
        [(band.holds(value), band.label) for band in bands], default
    )


def label_values(
    code: Column, labels: Mapping[object, str], default: str | None = None
) -> Column:
    """Map ``code`` to its label, or ``default`` if null or unmatched."""
    return _build_case_when(
        [(code == key, label) for key, label in labels.items()], default
    )


def _build_case_when(cases: list[tuple[Column, str]], default: str | None) -> Column:
    fallback = F.lit(default).cast("string")
    if not cases:
        return fallback
    case_expr = F.when(*cases[0])
    for condition, label in cases[1:]:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(fallback)

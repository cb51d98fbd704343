"""Data quality rules: single-column threshold checks, evaluated together in one pass."""

import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COMPARISONS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


class Rule(NamedTuple):
    """A rule that is violated when ``column comparison limit`` is true. Nulls never violate it."""

    name: str
    column: str
    comparison: str
    limit: float

    def broken(self) -> Column:
        """Return a predicate: true for rows that violate the rule, otherwise false or null."""
        return _COMPARISONS[self.comparison](F.col(self.column), self.limit)


def violation_counts(rules: Sequence[Rule]) -> list[Column]:
    """Return one aggregate per rule that counts its violations, aliased to the rule name."""
    return [F.count_if(rule.broken()).alias(rule.name) for rule in rules]


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return a predicate: true for rows that violate any rule, otherwise false or null."""
    has_violation = F.lit(False)
    for rule in rules:
        has_violation |= rule.broken()
    return has_violation


def violation_reasons(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules a row violates, or an empty string if none."""
    return F.concat_ws(",", *(F.when(rule.broken(), rule.name) for rule in rules))


def find_violations(
    df: DataFrame, rules: Sequence[Rule], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``rule``, the ``observed`` value and ``keep_cols`` per input row and violated rule.

    This is stateless, so it also works on streaming DataFrames.
    """
    violations = (
        F.when(
            rule.broken(),
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.col(rule.column).cast("double").alias("observed"),
            ),
        )
        for rule in rules
    )
    return (
        df.where(violates_any(rules))
        .select(F.inline(F.array(*violations)), *keep_cols)
        .where(F.col("rule").isNotNull())
    )

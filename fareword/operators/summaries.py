"""Counts, means and column profiles. All use map-side aggregation, which mitigates key skew."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[Column | str], output_col: str) -> DataFrame:
    """Return the row count per key in ``output_col``. Null keys form their own group."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def mean_by(
    df: DataFrame, keys: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Return the count ``n`` of non-null values per key and their mean in ``output_col``."""
    return df.groupBy(*keys).agg(
        F.count(value_col).alias("n"), F.avg(value_col).alias(output_col)
    )


def compute_gram_matrix(df: DataFrame, terms: Sequence[Column]) -> np.ndarray:
    """Sum the pairwise products of ``terms`` over all rows into a small square matrix."""
    matrix = np.zeros((len(terms), len(terms)))
    if terms:
        values = df.select(*(term.alias(f"term_{n}") for n, term in enumerate(terms)))
        sums = (F.expr(f"sum(col * {name})") for name in values.columns)
        rows = (
            values.select("*", F.posexplode(F.array(*values.columns)))
            .groupBy("pos")
            .agg(*sums)
        )
        for row_index, *products in rows.collect():
            matrix[row_index] = products
    return np.nan_to_num(matrix)


def profile_columns(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row of summary statistics per numeric column.

    Includes non-null, null, zero and negative counts, and the min, max, mean and standard deviation.
    """

    def build_profile(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("present"),
            (F.count("*") - F.count(value)).alias("missing"),
            F.count_if(value == 0).alias("zeros"),
            F.count_if(value < 0).alias("negatives"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("std_dev"),
        )

    profiles = df.agg(F.array(*map(build_profile, measures)).alias("profiles"))
    return profiles.select(F.inline("profiles"))

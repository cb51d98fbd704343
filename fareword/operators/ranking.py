"""Top-k rows, overall or per group, without a full sort."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``. Each task keeps only its own top k."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame,
    k: int,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str = "rank",
) -> DataFrame:
    """Return each group's first ``k`` rows sorted by ``order_by``, ranked from 1 in ``rank_col``.

    Each input partition emits at most ``k`` rows per group, so no single task receives all of a
    skewed group. Spark applies this limit automatically for small ``k``; for larger values it is
    applied explicitly.
    """

    def rank_and_limit(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_source", F.spark_partition_id())
        df = rank_and_limit(with_partition_id, [*by, "_source"]).drop(
            "_source", rank_col
        )
    return rank_and_limit(df, by)


def first_row_by(
    key: Column, tiebreakers: Sequence[str], columns: Sequence[str]
) -> Column:
    """Aggregate to the ``columns`` of the first row by ``key`` then ``tiebreakers``, nulls last."""
    sort_keys = (
        part
        for value in (key, *map(F.col, tiebreakers))
        for part in (value.isNull(), value)
    )
    return F.min_by(F.struct(*columns), F.struct(*sort_keys))


def filter_extreme_rows(df: DataFrame, measures: Iterable[Column]) -> DataFrame:
    """Keep the rows that hold the minimum or maximum of any measure.

    This takes an extra pass over the measures. It is worthwhile when they are stored columns,
    because predicate pushdown then lets the second scan skip most of the files.
    """
    measures = list(measures)
    bounds = df.agg(
        *(F.array(F.min(value), F.max(value)) for value in measures)
    ).first()
    predicates = (
        value.isin(min_max) for value, min_max in zip(measures, bounds, strict=True)
    )
    return df.where(reduce(or_, predicates))


def find_extremes(
    df: DataFrame,
    measures: Mapping[str, Column],
    tiebreakers: Sequence[str],
    kinds: tuple[str, str] = ("lowest", "highest"),
) -> DataFrame:
    """Find the rows with the minimum and maximum of each measure in a single pass.

    Returns ``measure``, ``kind``, ``value`` and the selected row's ``tiebreakers`` columns. For both
    extremes, ties are broken by those columns, ascending with nulls last. Null values are ignored.
    """
    tiebreaker_fields = []
    for name in tiebreakers:
        tiebreaker_fields += [F.col(name).isNull().alias(f"_no_{name}"), F.col(name)]

    extremes = []
    for measure, value in measures.items():
        for kind, sort_key in zip(kinds, (value, -value), strict=True):
            candidate = F.struct(
                sort_key.alias("_key"), *tiebreaker_fields, value.alias("value")
            )
            best = F.min(F.when(value.isNotNull(), candidate)).alias("best")
            extremes.append(
                F.struct(
                    F.lit(measure).alias("measure"), F.lit(kind).alias("kind"), best
                )
            )

    return (
        df.agg(F.array(*extremes).alias("winners"))
        .select(F.inline("winners"))
        .where(F.col("best").isNotNull())
        .select(
            "measure",
            "kind",
            *(F.col("best")[name].alias(name) for name in ("value", *tiebreakers)),
        )
    )

"""Stratified random sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.operators.joins import lookup_join
from fareword.operators.ranking import top_k_per_group
from fareword.operators.summaries import count_by
from fareword.sources.scratch import checkpoint


def sample_per_group(
    df: DataFrame, by: str, k: int, seed: int, shortlist: float | None = None
) -> DataFrame:
    """Sample ``k`` rows per group without replacement, or all rows of a smaller group.

    Adds ``weight``, the number of input rows each sampled row represents. Null keys form a group.

    Each row gets a random sort key, and the ``k`` lowest per group are selected. Before sorting, a
    threshold on that key filters each group to about ``shortlist`` candidates. The default almost
    always leaves at least ``k``; if not, sampling is retried with a higher threshold, so the sample
    size is always exact.
    """
    shortlist = shortlist or k + 10 * math.sqrt(k) + 50
    # A struct is never null, so wrapping the key in one makes the join to group sizes null-safe.
    group_key = F.struct(by).alias("_group")
    group_sizes = checkpoint(count_by(df, [by], "_size").select(group_key, "_size"))
    with_random_key = df.select("*", group_key, F.rand(seed).alias("_ticket"))
    population = lookup_join(with_random_key, group_sizes, ["_group"])
    sample_size = F.least("_size", F.lit(k))
    expected_rows, max_size = (
        group_sizes.agg(F.sum(sample_size), F.max("_size")).fillna(0).first()
    )

    while True:
        candidates = population.where(F.col("_ticket") * F.col("_size") < shortlist)
        sample = checkpoint(top_k_per_group(candidates, k, [by], ["_ticket"], "_place"))
        if shortlist >= max_size or sample.count() == expected_rows:
            return sample.select(
                *df.columns, (F.col("_size") / sample_size).alias("weight")
            )
        shortlist *= 4

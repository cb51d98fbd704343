"""All-pairs shortest paths on an edge DataFrame with one row per ``(src, dst)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.operators.joins import lookup_join
from fareword.operators.partitioning import ensure_parallelism
from fareword.sources.scratch import checkpoint


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Find the shortest path between each pair of connected nodes in ``(src, dst, cost)`` edges.

    Costs must be positive integers. Returns ``src``, ``dst``, the total ``cost``, the fewest
    ``hops`` at that cost, and the ``direct_cost`` of the edge between the two, if there is one.

    Uses path doubling: once all shortest paths of up to h hops are known, each remaining one of up
    to 2h hops is a path of exactly h hops followed by a known path. The number of iterations is
    therefore logarithmic in the maximum hop count, and each extends only a small subset of paths.
    """
    direct_edges = edges.where(F.col("src") != F.col("dst")).select(
        "src", "dst", F.col("cost").cast("long").alias("direct_cost")
    )
    direct_edges = checkpoint(direct_edges)
    # Pack cost and hops into one integer so that a plain min breaks cost ties by fewest hops.
    radix = 2 * direct_edges.count() + 1
    paths = direct_edges.withColumn("length", F.col("direct_cost") * radix + 1)
    hops = F.col("length") % radix

    frontier_hops = 1
    while not (frontier := paths.where(hops == frontier_hops)).isEmpty():
        prefixes = frontier.select(
            "src", F.col("dst").alias("via"), F.col("length").alias("so_far")
        )
        suffixes = paths.select(F.col("src").alias("via"), "dst", "length")
        extended_paths = (
            lookup_join(ensure_parallelism(prefixes, "src"), suffixes, ["via"])
            .where(F.col("src") != F.col("dst"))
            .select("src", "dst", (F.col("so_far") + F.col("length")).alias("length"))
        )
        paths = checkpoint(
            paths.unionByName(extended_paths, allowMissingColumns=True)
            .groupBy("src", "dst")
            .agg(
                F.min("direct_cost").alias("direct_cost"),
                F.min("length").alias("length"),
            )
        )
        frontier_hops *= 2

    cost = F.call_function("div", F.col("length"), F.lit(radix))
    return paths.select(
        "src", "dst", cost.alias("cost"), hops.cast("int").alias("hops"), "direct_cost"
    )

"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareword.llm.common.workspace import Materializer
from fareword.operators.joins import summary_join


def find_component_roots(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each non-root ``vertex`` to its ``root``, the smallest vertex in its component.

    ``edges`` must have two columns of the same orderable type. The edge count never grows and no
    adjacency list is collected in a single task, so a component may span the entire graph.
    """
    vertex = F.col("vertex")
    neighbour = F.col("neighbour")
    root = F.col("root")
    edges = edges.toDF("vertex", "neighbour")
    for small_star in cycle((True, False)):
        high = F.greatest(vertex, neighbour)
        low = F.least(vertex, neighbour)
        edges = materialize(
            edges.where(high != low).select(high, low).toDF(*edges.columns).distinct()
        )
        symmetric_edges = edges.union(edges.select(neighbour, vertex))
        stars = materialize(
            symmetric_edges.groupBy(vertex).agg(
                F.min(low).alias("root"), F.count("*").alias("degree")
            )
        )
        if stars.where((root < vertex) & (F.col("degree") > 1)).isEmpty():
            return edges.toDF("vertex", "root")

        oriented_edges = (
            edges
            if small_star
            else edges.select(neighbour, vertex).toDF(*edges.columns)
        )
        joined = summary_join(oriented_edges, stars, ["vertex"], "degree")
        edges = joined.select(
            F.when(neighbour == root, vertex).otherwise(neighbour), root
        )
        edges = edges.toDF("vertex", "neighbour")

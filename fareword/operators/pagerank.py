"""Weighted PageRank on edge DataFrames with one positively weighted row per ``(src, dst)``."""

import math
from collections.abc import Callable
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareword.operators.joins import fits_broadcast, join_roles, make_joiner
from fareword.operators.ordering import with_row_id
from fareword.operators.summaries import compute_gram_matrix
from fareword.sources.scratch import checkpoint, stage

# Number of PageRank iterations that run as one query before the scores are checkpointed.
_CHECKPOINT_INTERVAL = 5
_MAX_ITERATIONS = 2_000

# ID of the virtual node that redistributes the scores of dangling nodes.
_HUB_NODE_ID = -1


def undirected_page_rank(
    edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Run weighted PageRank for a fixed number of iterations, with all scores initialised to 1.

    ``edges`` holds each undirected ``(src, dst, weight)`` edge once, in either direction. Returns
    ``node``, its degree as ``neighbours`` and its ``score``. The scores sum to the node count.
    """
    edges = stage(edges)
    nodes = _with_node_ids(
        edges.select(F.explode(F.array("src", "dst")).alias("node"), "weight")
        .groupBy("node")
        .agg(F.count("*").alias("neighbours"), F.sum("weight").alias("outflow"))
    )
    transitions = _build_transitions(
        _join_endpoints(edges, nodes),
        _edge_transition("src", "dst"),
        _edge_transition("dst", "src"),
    )
    scores = nodes.select("id", F.lit(1.0).alias("score"))
    step = _make_step_fn(transitions, damping, fits_broadcast(scores))
    for iteration in range(1, iterations + 1):
        scores = step(scores)
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = checkpoint(scores)
    return nodes.join(scores, "id").select("node", "neighbours", "score")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank over directed ``(src, dst, weight)`` edges.

    Returns ``node``, its total ``outflow`` and ``inflow`` weights, and its ``score``. Scores sum
    to 1. Iterates until the L1 error of the scores is within ``tolerance``.

    A dangling node (one without outflow) distributes its score evenly across all nodes. Routing
    this through a virtual hub needs two transitions per node rather than one per pair of nodes,
    and preserves the relative scores.
    """
    edges = stage(edges)
    weight = F.col("weight")
    endpoints = F.stack(F.lit(2), "src", weight, weight * 0, "dst", weight * 0, weight)
    nodes = _with_node_ids(
        edges.select(endpoints.alias("node", "outflow", "inflow"))
        .groupBy("node")
        .agg(F.sum("outflow").alias("outflow"), F.sum("inflow").alias("inflow"))
    )
    size = max(nodes.count(), 1)
    node = F.col("id")
    hub = F.lit(_HUB_NODE_ID).cast("long")
    hub_transitions = [(node, hub, F.col("outflow") == 0), (hub, node, F.lit(1 / size))]
    self_loops = [(node, node, F.lit(0)), (hub, hub, F.lit(0))]
    transitions = _build_transitions(
        _join_endpoints(edges, nodes), _edge_transition("src", "dst")
    ).union(_build_transitions(nodes, *hub_transitions, *self_loops))
    scores = nodes.join(
        _iterate_until_converged(transitions, nodes, size, damping, tolerance), "id"
    ).drop("id")
    return scores.withColumn(
        "score", F.col("score") / scores.agg(F.sum("score")).scalar()
    )


def _iterate_until_converged(
    transitions: DataFrame,
    nodes: DataFrame,
    size: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Iterate until the scores converge. Every node must have a zero-weight self-loop.

    The self-loop carries the node's recent score history. After each checkpoint, reduced rank
    extrapolation estimates the limit from that history, and iteration resumes from the estimate.
    """
    is_self_loop = F.col("id") == F.col("to")
    history_cols = [f"before_{n}" for n in range(_CHECKPOINT_INTERVAL)]
    iterates = [F.col(name) for name in (*history_cols[1:], "score")]
    deltas = [new - F.col(old) for old, new in zip(history_cols, iterates, strict=True)]
    scores = nodes.select("id", F.lit(1.0).alias("score"))
    broadcast = fits_broadcast(
        scores.withColumns(dict.fromkeys(history_cols, F.col("score")))
    )
    step = _make_step_fn(transitions, damping, broadcast)

    error, extrapolating = math.inf, True
    for _ in range(0, _MAX_ITERATIONS, _CHECKPOINT_INTERVAL):
        for name in history_cols:
            scores = scores.withColumn(name, F.col("score"))
            history = (
                F.max(F.when(is_self_loop, F.col(c))).alias(c)
                for c in scores.columns[2:]
            )
            scores = step(scores, *history)
        scores = checkpoint(scores.fillna(0.0))
        gram_matrix = compute_gram_matrix(scores, deltas)
        expected_error = error * damping**_CHECKPOINT_INTERVAL
        # Each iteration shrinks the error by the damping factor, so the last delta bounds the
        # remaining error.
        error = (
            2
            * math.sqrt(gram_matrix[-1, -1] * (size + 1))
            / size
            * damping
            / (1 - damping)
        )
        if error <= tolerance:
            return scores.select("id", "score")
        # Power iteration always converges, so fall back to it if extrapolation performs worse.
        extrapolating = extrapolating and error < expected_error
        next_score = (
            sum(map(mul, iterates, _compute_extrapolation_weights(gram_matrix)))
            if extrapolating
            else iterates[-1]
        )
        scores = scores.select("id", next_score.alias("score"))
    raise RuntimeError(
        f"the scores still err by {error:.1e} after {_MAX_ITERATIONS} steps"
    )


def _compute_extrapolation_weights(gram_matrix: np.ndarray) -> list[float]:
    """Solve for the weights that minimise the residual, given the Gram matrix of score deltas."""
    regularized = gram_matrix + np.eye(len(gram_matrix)) * gram_matrix.trace() * 1e-14
    weights = np.linalg.solve(regularized, np.ones(len(gram_matrix)))
    return (weights / weights.sum()).tolist()


def _with_node_ids(nodes: DataFrame) -> DataFrame:
    """Add a numeric ``id``, which is much faster to join and aggregate on than the node name."""
    return checkpoint(with_row_id(nodes, "id"))


def _join_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return join_roles(
        edges, nodes, "node", ["id", "outflow"], {"src": "src", "dst": "dst"}
    )


def _edge_transition(source: str, target: str) -> tuple[Column, Column, Column]:
    """Return the source ID, target ID and transition probability for one direction of an edge."""
    probability = F.col("weight") / F.col(f"{source}_outflow")
    return F.col(f"{source}_id"), F.col(f"{target}_id"), probability


def _build_transitions(
    df: DataFrame, *transitions: tuple[Column, Column, Column]
) -> DataFrame:
    """Emit the source ``id``, target ``to`` and probability ``share`` per row and transition."""
    structs = (
        F.struct(
            source.alias("id"),
            target.alias("to"),
            probability.cast("double").alias("share"),
        )
        for source, target, probability in transitions
    )
    return df.select(F.inline(F.array(*structs)))


def _make_step_fn(
    transitions: DataFrame, damping: float, broadcast: bool
) -> Callable[..., DataFrame]:
    """Build a function that runs one PageRank iteration, given scores and any extra aggregates."""
    # Spark would infer this filter for all but the last iteration, which then couldn't reuse the
    # shuffle.
    transitions = stage(transitions).where(F.col("to").isNotNull())
    # With either join strategy, iterations between checkpoints reuse one shuffle of the transitions.
    # When scores are broadcast, partition by target so the aggregation needs no further shuffle.
    join = make_joiner(
        transitions.repartition("to") if broadcast else transitions, ["id"], broadcast
    )
    teleport = F.when(F.col("to") != _HUB_NODE_ID, 1 - damping).otherwise(0.0)
    score = (teleport + damping * F.sum(F.col("share") * F.col("score"))).alias("score")

    def step(scores: DataFrame, *extra_aggs: Column) -> DataFrame:
        new_scores = join(scores, "inner").groupBy("to").agg(score, *extra_aggs)
        return new_scores.withColumnRenamed("to", "id")

    return step

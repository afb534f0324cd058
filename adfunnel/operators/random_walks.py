"""Random walk algorithms over weighted `source`-`target` edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, explode, expr, lit, zeroifnull

from adfunnel.functions.measures import sum_columns
from adfunnel.operators.keyed import grand_total, join_lookup
from adfunnel.scratch import materialize, materialize_as_table

_STEPS_PER_CHECKPOINT = 8
_MAX_CHECKPOINTS = 500
_MAX_DOUBLINGS = 60


def transition_probabilities(edges: DataFrame) -> DataFrame:
    """Normalize the `weight` of distinct edges per source into a transition probability, `chance`."""
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    probability = (col("weight") / col("total")).alias("chance")
    return join_lookup(edges, totals, ["source"], "inner").select(
        "source", "target", probability
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of each `node`. Dangling nodes distribute their score uniformly.

    Up to a constant factor, the scores solve `score = 1 + damping * inflow`, which needs no global sum per iteration.
    Each query plan runs several iterations. At each checkpoint, reduced rank extrapolation (Sidi, 2008) combines them
    into the next starting scores, saving most iterations. Stops when no score's relative change exceeds `tolerance`.
    """
    transitions = transition_probabilities(edges).withColumn(
        "chance", damping * col("chance")
    )
    # Self-loops with a null `chance` carry the score history, so each iteration reads the previous one only once.
    links = materialize(
        transitions.union(nodes.selectExpr("node", "node", "NULL")).withColumnRenamed(
            "source", "node"
        )
    )
    scores = nodes.select("node", lit(1.0).alias("score"))
    prev_error = np.inf
    extrapolate = True
    for _ in range(_MAX_CHECKPOINTS):
        history = materialize(_score_history(scores, links))
        max_relative_delta, error, gram_matrix = _convergence_stats(history)
        if max_relative_delta <= tolerance:
            latest = element_at("trail", -1)
            return history.select(
                "node", (latest / grand_total(history, F.sum(latest))).alias("score")
            )
        # Each plain iteration scales the error by at most `damping`; fall back to them if extrapolation does worse.
        extrapolate &= error <= prev_error * damping**_STEPS_PER_CHECKPOINT
        weights = (
            _extrapolation_weights(gram_matrix)
            if extrapolate
            else np.eye(_STEPS_PER_CHECKPOINT)[-1]
        )
        weighted_sum = " + ".join(
            f"{weight!r}D * trail[{i}]" for i, weight in enumerate(weights.tolist(), 1)
        )
        scores = history.selectExpr("node", f"{weighted_sum} AS score")
        prev_error = error
    raise RuntimeError("PageRank did not converge")


def _score_history(scores: DataFrame, links: DataFrame) -> DataFrame:
    """Return each node's initial score and its score after each iteration, as the array `trail`."""
    history = scores.selectExpr("node", "array(score) AS trail")
    for step in range(_STEPS_PER_CHECKPOINT):
        # Aggregate scalar elements instead of the whole array to avoid a sort.
        prior_scores = ", ".join(
            f"max(if(chance IS NULL, trail[{i}], NULL))" for i in range(step + 1)
        )
        extended = expr(
            f"array({prior_scores}, 1 + zeroifnull(sum(chance * trail[{step}])))"
        )
        history = (
            links.join(history, "node")
            .groupBy("target")
            .agg(extended)
            .toDF("node", "trail")
        )
    return history


def _convergence_stats(history: DataFrame) -> tuple[float, float, np.ndarray]:
    """Return the last iteration's maximum relative change and L1 change, and the Gram matrix of all score deltas."""
    deltas = [f"(trail[{i + 1}] - trail[{i}])" for i in range(_STEPS_PER_CHECKPOINT)]
    products = ", ".join(
        f"sum({min(a, b)} * {max(a, b)})" for a in deltas for b in deltas
    )
    max_relative_delta, l1_delta, gram_entries = history.selectExpr(
        f"max(abs({deltas[-1]}) / greatest(element_at(trail, -1), 1))",
        f"sum(abs({deltas[-1]}))",
        f"array({products})",
    ).first()
    return (
        max_relative_delta or 0.0,
        l1_delta,
        np.reshape(gram_entries, (len(deltas), len(deltas))),
    )


def _extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimize the norm of the weighted sum of score deltas."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    correlations = gram_matrix * np.outer(scale, scale) + 1e-13 * np.eye(len(scale))
    weights = scale * np.linalg.solve(correlations, scale)
    return weights / weights.sum()


def hitting_probabilities(edges: DataFrame, tolerance: float = 1e-13) -> DataFrame:
    """Compute the probability (`chance`) that a walk from `source` ever reaches `target`, omitting zeros.

    Every walk must terminate in a state with no outgoing edges. Self-loops do not affect hitting probabilities, so they
    are removed first. The transition matrix is then squared repeatedly, doubling the walk length over which visits are
    counted, until the probability mass of unfinished walks is at most `tolerance`.
    """
    edges = materialize_as_table(edges)
    transitions = transition_probabilities(edges.filter(col("source") != col("target")))
    walks = transitions.select(
        "source", "target", col("chance").alias("at_end"), col("chance").alias("visits")
    )
    for _ in range(_MAX_DOUBLINGS):
        walks = materialize_as_table(walks)
        if walks.select(zeroifnull(F.sum("at_end"))).first()[0] <= tolerance:
            break
        walks = _double_walk_length(walks)
    else:
        raise ValueError("some walks never end")
    states = edges.select(explode(array("source", "target")).alias("state")).distinct()
    with_identity = walks.drop("at_end").union(
        states.select("state", "state", lit(1.0))
    )
    visits = with_identity.groupBy("source", "target").agg(
        F.sum("visits").alias("visits")
    )
    diagonal = visits.filter(col("source") == col("target")).select(
        "target", col("visits").alias("once_there")
    )
    probability = (col("visits") / col("once_there")).alias("chance")
    return join_lookup(visits, diagonal, ["target"], "inner").select(
        "source", "target", probability
    )


def _double_walk_length(walks: DataFrame) -> DataFrame:
    """Extend walks from n to 2n steps, updating the end-state probability (`at_end`) and expected `visits`."""
    first_half = (
        walks.filter(col("at_end") > 0)
        .select("source", "target", "at_end")
        .toDF("source", "via", "chance")
    )
    weighted = [
        (col("chance") * col(name)).alias(name) for name in ("at_end", "visits")
    ]
    second_half = first_half.join(
        walks.withColumnRenamed("source", "via"), "via"
    ).select("source", "target", *weighted)
    combined = walks.withColumn("at_end", lit(0.0)).union(second_half)
    return combined.groupBy("source", "target").agg(*sum_columns("at_end", "visits"))

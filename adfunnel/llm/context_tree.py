"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), implemented with aggregations and joins.

A byte is encoded as eight binary decisions. Each decision has a tree of contexts, the preceding 0 to `depth` bytes, and
each node has a Krichevsky-Trofimov (KT) estimate. A node's weighted probability is the mean of its own KT probability
and the product of its children's weighted probabilities. A bottom-up pass computes each node's posterior weight, and a
top-down pass uses those weights to mix the estimates of all depths. A node has at most 256 children, so there are no
hot keys.
"""

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    inline,
    lit,
    log,
    log10,
    log1p,
    shiftleft,
    shiftright,
    struct,
    when,
)

from adfunnel.llm.frames import staged

# An n-gram at this depth has seven bytes, so it fits in a positive 64-bit integer.
MAX_DEPTH = 6


def gram_log_probabilities(grams: DataFrame, depth: int) -> DataFrame:
    """Return each `gram` with the `log10_probability` of its last byte given the preceding bytes and all counts `n`.

    Each gram is `depth + 1` bytes packed into a little-endian integer, and must be unique in `grams`. Grams with a
    count of 0 do not affect the model but are still scored.
    """
    decisions = _bit_decisions(grams, depth)
    counts = [F.sum(when(col("bit") == bit, col("n")).otherwise(0)) for bit in (0, 1)]
    leaves = staged(
        decisions.groupBy("node").agg(*counts).toDF("node", "zeros", "ones")
    )
    levels = [leaves.withColumns({"log_weighted": _log_kt(), "trust": lit(1.0)})]
    for _ in range(depth):
        levels.append(staged(_aggregate_parents(levels[-1])))

    mixture = _mix_node_estimates(
        levels.pop().withColumns(
            {"zero": lit(0.0), "one": lit(0.0), "undecided": lit(1.0)}
        )
    )
    for level in reversed(levels):
        mixture = _mix_node_estimates(
            level.join(
                mixture.withColumnRenamed("node", "parent"),
                _parent_node() == col("parent"),
            )
        )
    bit_prob = when(col("bit") == 1, col("one")).otherwise(col("zero"))
    return (
        decisions.join(mixture, "node")
        .groupBy("gram")
        .agg(F.sum(log10(bit_prob)).alias("log10_probability"))
    )


def _bit_decisions(grams: DataFrame, depth: int) -> DataFrame:
    """Explode each gram into eight rows, one per `bit` of its last byte.

    `node` is the gram with its last byte replaced by a leading 1 followed by the bits already encoded.
    """
    context = col("gram") % 256**depth
    byte = shiftright("gram", 8 * depth) + 256
    decisions = [
        struct(
            (shiftleft(shiftright(byte, bit_index + 1), 8 * depth) + context).alias(
                "node"
            ),
            (shiftright(byte, bit_index) % 2).alias("bit"),
        )
        for bit_index in range(8)
    ]
    return grams.select("gram", "n", inline(array(*decisions)))


def _parent_node() -> Column:
    """Return the parent node's key by dropping the oldest context byte."""
    return shiftright("node", 8)


def _aggregate_parents(nodes: DataFrame) -> DataFrame:
    """Aggregate nodes into their parents. `trust` is the posterior probability that a node needs no deeper context."""
    sums = [F.sum(name).alias(name) for name in ("zeros", "ones")]
    parents = nodes.groupBy(_parent_node().alias("node")).agg(
        *sums, F.sum("log_weighted").alias("split")
    )
    log_kt, log_split = col("own"), col("split")
    log_sum = greatest(log_kt, log_split) + log1p(exp(-F.abs(log_kt - log_split)))
    weighted = parents.withColumn("own", _log_kt())
    return weighted.withColumns(
        {"log_weighted": log_sum - math.log(2), "trust": exp(log_kt - log_sum)}
    ).drop(log_kt, log_split)


def _mix_node_estimates(nodes: DataFrame) -> DataFrame:
    """Mix in each node's KT estimate, weighted by `trust` times the weight left by its ancestors (`undecided`)."""
    weight = col("undecided") * col("trust") / (col("zeros") + col("ones") + 1)
    return nodes.select(
        "node",
        (col("zero") + weight * (col("zeros") + 0.5)).alias("zero"),
        (col("one") + weight * (col("ones") + 0.5)).alias("one"),
        (col("undecided") * (1 - col("trust"))).alias("undecided"),
    )


def _log_kt() -> Column:
    """Return the natural log of the KT probability of a sequence with the bit counts `zeros` and `ones`."""
    zeros, ones = col("zeros"), col("ones")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at `x + 8` where it is accurate to ten digits."""
    z = x + 8
    series = (1 / 12 - (1 / 360 - 1 / 1260 / (z * z)) / (z * z)) / z
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(reduce(mul, (x + n for n in range(8))))
    )

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from adfunnel.operators.keyed import join_lookup
from adfunnel.scratch import materialize, materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `left`-`right` edges with a representative node as its `component`.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours. This removes
    a constant fraction of the nodes regardless of topology, so even a long chain needs only O(log n) iterations, each
    on a smaller graph.
    """
    mappings = []
    edges = materialize_as_table(edges)
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_lowest_neighbours(edges, seed=len(mappings))))
        edges = materialize_as_table(_contract_edges(edges, mappings[-1]))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = join_lookup(mapping, final_labels, ["component"]).select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed = [
        struct(xxhash64(lit(seed), c).alias("hash"), col(c).alias("node"))
        for c in ("left", "right")
    ]
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), least(*hashed).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        edges = (
            edges.join(mapping.toDF(side, "merged"), side)
            .withColumn(side, col("merged"))
            .drop("merged")
        )
    canonical = edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return canonical.filter(col("left") != col("right")).distinct()

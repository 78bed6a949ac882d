"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each node is mapped
to the node with the smallest hash in its neighbourhood, and the resulting self-loops are dropped. Each iteration
removes a constant fraction of the nodes regardless of topology, so even a long chain converges in a logarithmic
number of progressively smaller iterations. Neighbours of high-degree nodes are aggregated, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirsad.sources.scratch import materialize


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    left, right = edges.columns
    ordered = edges.select(
        F.least(left, right).alias("low"), F.greatest(left, right).alias("high")
    )
    return materialize(ordered.filter(F.col("low") < F.col("high")).distinct(), "edges")


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node with an edge to the ``target`` with the smallest hash among itself and its neighbours."""
    endpoints = F.array("low", "high")
    return materialize(
        edges.withColumn("node", F.explode(endpoints))
        .withColumn("target", F.explode(endpoints))
        .groupBy("node")
        .agg(F.min_by("target", F.xxhash64(F.lit(seed), "target")).alias("target")),
        "moves",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each non-isolated ``node`` in a two-column integer edge list.

    Each label is a node ID from that component, so nodes missing from the result can use their own ID as a label.
    """
    edges = _simplify_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mapping = _min_hash_neighbours(edges, seed=len(mappings))
        mappings.append(mapping)
        edges = _simplify_edges(
            edges.join(mapping.toDF("low", "new_low"), "low")
            .join(mapping.toDF("high", "new_high"), "high")
            .select("new_low", "new_high")
        )

    # Propagate labels in reverse order so that each join is bounded by the size of its iteration.
    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        ).select("node", F.coalesce("component", "target").alias("component"))
    return labels

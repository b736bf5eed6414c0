"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows logarithmically with component size, and no step collects a node's
full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tickerloom.operators.common.keyed import lookup
from tickerloom.session import checkpoint


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Return `(node, root)` for a two-column edge list. A root is its component's minimum node.

    Roots themselves and isolated nodes are omitted.
    """
    endpoints = edge_list.toDF("one", "other").filter(col("one") != col("other"))
    edges = endpoints.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    )
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, parents, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup(edges, _min_neighbours(edges), "high")
    return joined.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()

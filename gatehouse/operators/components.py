"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is polylogarithmic in the component size, and it never collects a node's adjacency list in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.skew import null_safe_left_join
from gatehouse.sources.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`, the smallest node it is connected to."""
    oriented_edges = edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(_large_star(oriented_edges)), "components"
        )
    members = oriented_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    return members.unionByName(
        members.select(F.col("component").alias("node"), "component").distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    with_min_neighbour = null_safe_left_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return with_min_neighbour.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = null_safe_left_join(edges, _min_neighbours(edges), ["high"])
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_min_neighbour.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return nodes.where((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()

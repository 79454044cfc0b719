"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.operators.joins import lookup
from tellermart.sources.scratch import materialize


def find_connected_components(node_pairs: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id reachable from it.

    ``node_pairs`` has two columns of node ids. The smallest node of each component is omitted from
    the result. The number of iterations is logarithmic, even for long chains. Adjacency lists are
    never collected, and each iteration is materialised to shared storage.
    """
    node_cols = node_pairs.columns
    edges = node_pairs.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    while True:
        edges = materialize(edges.where(F.col("high") != F.col("low")).distinct())
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("n") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low", how="left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _min_neighbours(edges)
    rewired_edges = lookup(edges, min_neighbours, "high").select("low", "smallest")
    return min_neighbours.union(rewired_edges).toDF("high", "low")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a min aggregation followed by a join, so no task holds a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikewise.llm.tables import checkpoint_and_clean_shuffle
from strikewise.runtime import skew_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, the smallest reachable node.

    The root node of each component is omitted. Self-loops and edges with a null endpoint are
    ignored.
    """
    endpoint_columns = edge_list.columns
    oriented_edges = edge_list.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    edges = checkpoint_and_clean_shuffle(oriented_edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_and_clean_shuffle(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter("is_high = 1 AND edges > 1").count() == 0

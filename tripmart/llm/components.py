"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from tripmart.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the lowest node in its connected component.

    ``edges`` must have two bigint columns. Roots get no row of their own. A chain converges in a
    number of iterations logarithmic in its length, each materialized to shared storage. Neighbours
    are only aggregated to their minimum, so a high-degree node's are never collected in one task.
    """
    edge_cols = edges.columns
    oriented = edges.select(
        greatest(*edge_cols).alias("node"), least(*edge_cols).alias("root")
    )
    current_edges = materialize(oriented.where("node != root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's lowest neighbour.

    The result is materialized because AQE can't split a skewed join against an aggregation.
    """
    return materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its lowest neighbour, or to itself if lower."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    min_neighbours = _find_min_neighbours(edges)
    rewired = (
        edges.join(min_neighbours, "node")
        .where("root != lowest")
        .select("root", "lowest")
    )
    return min_neighbours.union(rewired).toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.where("has_root = 1 AND n > 1").isEmpty()

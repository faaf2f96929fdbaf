"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each step is an aggregation and a lookup join, so the neighbours of a high-degree node are never collected in one
task, and the edge count never grows. A chain of n nodes takes about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup
from ordermill.operators.reshape import explode_records
from ordermill.storage import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (``node``, ``root``) for a two-column edge list, where the root is the component's smallest node.

    Root nodes have no row of their own. Every iteration, including the result, is materialized in ``scratch``.
    """
    oriented = edges.dropna().select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    current_edges = scratch.store(
        oriented.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = scratch.store(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return lookup(edges, min_neighbours, "root").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    child = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup(edges, min_neighbours, "node")
        .select(child.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints = edges.select(
        explode_records(
            {"id": F.col(end), "is_node": end == "node"} for end in ("node", "root")
        )
    )
    node_stats = endpoints.groupBy("id").agg(
        F.max("is_node").alias("has_root"), F.count("*").alias("links")
    )
    return node_stats.filter(F.col("has_root") & (F.col("links") > 1)).isEmpty()

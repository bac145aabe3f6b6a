"""Distributed connected components, computed without collecting the graph on one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.frames import build_narrow_lookup, materialize, materialize_narrow
from forecourt.operators.joins import LookupTable


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
        src, dst = labels[src], labels[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return labels


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map edges (``node``, ``other``) to (``node``, ``root``), the smallest node in the component.

    Roots and isolated nodes are omitted. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until the graph is a star forest, which takes a logarithmic number of iterations in
    practice. To avoid skew, each node's minimum neighbor is computed by partial aggregation and
    joined back with a broadcast or salted join, so no single task gets all of a hub's edges.
    """
    oriented_edges = input_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    edges = materialize_narrow(oriented_edges.where("node > root").distinct())
    while not _is_star_forest(edges):
        min_neighbors = _min_neighbours(edges).subset(
            lambda df: df.toDF("root", "lowest")
        )
        large_star_df = min_neighbors.join_to(edges, ["root"])
        edges = materialize(
            large_star_df.select("node", F.coalesce("lowest", "root").alias("root"))
        )

        # Small-star: connect each node and its other smaller neighbors to its minimum neighbor.
        small_star_df = _min_neighbours(edges).join_to(edges, ["node"], "inner")
        child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        edges = materialize_narrow(
            small_star_df.select(child, "lowest").toDF("node", "root").distinct()
        )
    return edges


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself."""
    joined_df = LookupTable.of_stored(roots).join_to(df, ["node"])
    return joined_df.withColumn("root", F.coalesce("root", "node"))


def with_component_ids(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``key`` among the members whose nodes share a root."""
    members_with_roots = materialize(with_roots(members, roots))
    component_stats = members_with_roots.groupBy("root").agg(
        F.min("key").alias("smallest"), F.count("*").alias("size")
    )
    min_keys = build_narrow_lookup(component_stats.where("size > 1").drop("size"))
    return min_keys.join_to(members_with_roots, ["root"]).select(
        *members.columns, F.coalesce("smallest", "key").alias("component_id")
    )


def _min_neighbours(edges: DataFrame) -> LookupTable:
    return build_narrow_lookup(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees.where("is_upper = 1 AND n > 1").count() == 0

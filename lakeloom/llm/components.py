"""Connected components of a graph of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.joins import lookup_join
from lakeloom.plans.lineage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``root``, the smallest node in its component.

    ``edges`` has the columns ``node`` and ``other``. Alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    grows, and even a path graph converges in roughly O(log n) iterations. A node's neighbours are
    only aggregated and joined, never collected into a list.
    """
    ordered = [
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    ]
    edges = stored(
        edges.where(F.col("node") != F.col("other")).select(*ordered).distinct()
    )
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    roots = edges.select(F.col("other").alias("node"), "other").distinct()
    return edges.union(roots).toDF("node", "root")


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left``/``right`` pair in memory and return the root of every node index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "smallest")
    joined = lookup_join(edges, min_neighbours, ["other"], "left")
    return joined.select("node", F.coalesce("smallest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    new_edges = lookup_join(edges, min_neighbours, ["node"]).select(node, "smallest")
    return new_edges.toDF("node", "other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("side", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.where((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()

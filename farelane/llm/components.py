"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.operators.lookup import salted_join
from farelane.session import Materializer


def components(input_edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Compute `(id, component)` from `(id, other)` edges. Each component's smallest id is its label and has no row.

    The number of iterations is logarithmic in the component size. Each step is an aggregation and a
    salted join, so the neighbours of a high-degree node are never collected in one task.
    """
    endpoints = F.greatest("id", "other").alias("id"), F.least("id", "other").alias(
        "parent"
    )
    edges = materialize(
        input_edges.filter(F.col("id") != F.col("other")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("parent", "component")


def local_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node of an in-memory graph to the smallest node in its component, so a task can emit one edge per node."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "id")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_child") == 1) & (F.count("*") > 1)).alias("is_inner")
    )
    return not nodes.filter("is_inner").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its parent to that parent's smallest parent, if it has one."""
    grandparents = edges.groupBy("id").agg(F.min("parent")).toDF("parent", "above")
    return salted_join(edges, ["parent"], grandparents).select(
        "id", F.coalesce("above", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined = salted_join(
        edges,
        ["id"],
        edges.groupBy("id").agg(F.min("parent").alias("smallest")),
        how="inner",
    )
    child = F.when(F.col("parent") == F.col("smallest"), F.col("id")).otherwise(
        F.col("parent")
    )
    return joined.select(
        child.alias("id"), F.col("smallest").alias("parent")
    ).distinct()

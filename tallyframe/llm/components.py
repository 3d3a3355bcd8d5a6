"""Connected components for distributed edge lists and for small in-memory graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.frames import aggregate_for_skew_join, stage
from tallyframe.sources.folders import ScratchFolder


def connected_components(
    input_edges: DataFrame, scratch: ScratchFolder | None = None
) -> DataFrame:
    """Map each vertex (`child`) to the minimum vertex of its component (`parent`).

    Input edges must point from a `child` to a smaller `parent`. The algorithm alternates
    large-star and small-star steps (Kiveris et al., 2014). Each is an aggregation and a join, so
    no task collects all neighbours of a high-degree vertex. Component roots get no output row.
    """
    edges = stage(input_edges.distinct(), scratch)
    while not _is_star_forest(edges):
        min_parent = F.col("lowest")
        large_star_df = _with_min_parent(edges, "parent", "left").select(
            "child", F.coalesce(min_parent, "parent").alias("parent")
        )
        new_child = F.when(F.col("parent") == min_parent, F.col("child")).otherwise(
            F.col("parent")
        )
        small_star_df = _with_min_parent(large_star_df, "child", "inner").select(
            new_child.alias("child"), min_parent.alias("parent")
        )
        edges = stage(small_star_df.distinct(), scratch)
    return edges


def local_components(
    n_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each vertex of an in-memory graph with the minimum vertex of its component."""
    labels = np.arange(n_vertices)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        left, right = labels[left], labels[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return labels


def _with_min_parent(edges: DataFrame, join_key: str, how: str) -> DataFrame:
    """Join each edge to the minimum parent of its `join_key` endpoint."""
    min_parent_df = aggregate_for_skew_join(
        edges, "child", F.min("parent").alias("lowest")
    )
    return edges.join(min_parent_df.withColumnRenamed("child", join_key), join_key, how)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and is not itself a parent."""
    endpoints_df = edges.select(
        F.posexplode(F.array("child", "parent")).alias("is_parent", "vertex")
    )
    n_roles = F.sum(1 - F.col("is_parent")) + F.max("is_parent")
    return (
        endpoints_df.groupBy("vertex")
        .agg(n_roles.alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )

"""Connected components: local union-find for a batch of edges, and distributed graph contraction for the rest."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.skew import find_heavy_keys, salted_join
from lapsewise.sources.storage import materialize


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union node pairs in place. On entry and exit, ``roots`` maps each node to the smallest node in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a ``(node, other)`` edge list with a ``component`` id, which is one of its members.

    Each level contracts every node into the minimum of its neighbourhood under a random ordering and relabels the
    edges. This shrinks the graph by a constant factor, so even a long chain takes a logarithmic number of levels.
    Each level is materialized, and joins on high-degree nodes are salted.
    """
    symmetric_edges = input_edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    edges = materialize(symmetric_edges.filter("node != other").distinct())
    levels = []
    while not edges.isEmpty():
        targets = materialize(_contraction_targets(edges, len(levels)))
        heavy_keys = find_heavy_keys(targets, ["node"], "degree")
        for _ in ("one end", "the other end"):
            edges_with_targets = salted_join(
                edges, targets, ["node"], heavy_keys, ["other"]
            )
            edges = edges_with_targets.selectExpr(
                "other AS node", "target AS other"
            ).distinct()
        edges = materialize(edges.filter("node != other"))
        levels.append((targets, heavy_keys))

    labels = edges.selectExpr("node", "other AS component").limit(0)
    for targets, heavy_keys in reversed(levels):
        members = targets.selectExpr("node AS member", "target AS node")
        labelled = salted_join(
            members, labels, ["node"], heavy_keys, ["member"], "left"
        )
        labels = labelled.selectExpr(
            "member AS node", "coalesce(component, node) AS component"
        )
    return labels


def _contraction_targets(edges: DataFrame, level: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        """Order by node id for the first four levels, then by a hash that is reseeded every two levels.

        A star contracts in two levels under a fixed ordering, and in one under the id ordering that
        :func:`union_components` uses.
        """
        return (
            F.xxhash64(node_col, F.lit(level // 2)) if level >= 4 else F.col(node_col)
        )

    min_neighbour = F.min_by("other", sort_key("other"))
    neighbours = edges.groupBy("node").agg(
        min_neighbour.alias("first"), F.count("*").alias("degree")
    )
    target = F.when(sort_key("first") < sort_key("node"), F.col("first")).otherwise(
        F.col("node")
    )
    return neighbours.select("node", target.alias("target"), "degree")

"""Task-local and distributed connected components algorithms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.staging import StagedTable, stage


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of nodes ``a[i]`` and ``b[i]`` in place (union-find).

    On entry and on return, ``roots`` maps each node to the smallest node in its component.
    """
    while True:
        a, b = roots[a], roots[b]
        roots_differ = a != b
        if not roots_differ.any():
            return
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(input_edges: DataFrame) -> StagedTable:
    """Return ``node`` and ``root`` for each node in the edge list (``a``, ``b``). Connected nodes share a root.

    Each round uses a new hash to replace every node with the lowest-hashing member of its closed
    neighbourhood. This removes a constant fraction of the nodes on average, so even long chains need only
    O(log n) rounds (randomised contraction; Bögeholz, Brand and Todor, 2020). Each round is materialized,
    and high-degree nodes are pre-aggregated before the shuffle and broadcast in the joins.
    """
    edges = _deduplicate_edges(input_edges)
    mappings = []
    while edges.n_rows or not mappings:
        mappings.append(_find_min_neighbours(edges.frame, len(mappings)))
        contracted = edges.frame
        for endpoint in ("a", "b"):
            joined = skew_aware_join(
                contracted.withColumnRenamed(endpoint, "node"),
                mappings[-1],
                ["node"],
                "degree",
            )
            contracted = joined.drop("node", "degree").withColumnRenamed(
                "root", endpoint
            )
        edges = _deduplicate_edges(contracted)
    roots = mappings[-1].projected(mappings.pop().frame.select("node", "root"))
    for mapping in reversed(mappings):
        parents = mapping.frame.selectExpr("node AS origin", "root AS node")
        resolved = skew_aware_join(parents, roots, ["node"], how="left")
        roots = stage(
            resolved.selectExpr("origin AS node", "coalesce(root, node) AS root")
        )
    return roots


def _deduplicate_edges(edges: DataFrame) -> StagedTable:
    return stage(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> StagedTable:
    min_endpoint_sql = f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint_sql} AS offer"
    )
    min_neighbour = expr(f"min_by(offer, xxhash64(offer, {seed})) AS root")
    return stage(
        candidates.groupBy("node").agg(min_neighbour, count("*").alias("degree"))
    )

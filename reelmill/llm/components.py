"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Between steps, each task contracts its bounded partition of the edges into stars. This resolves
short chains locally, where the star steps alone would need several shuffles.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.corpus import stage, with_group_aggregates

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given ``(key, root)`` edges, set each node's ``root`` to the minimum node in its component.

    Root nodes get no row of their own. No step adds edges, and each step halves a chain's length.
    """
    edges = stage(edges)
    n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    while True:
        partitioned = edges.repartitionById(n_tasks, F.hash("key", "root"))
        edges = stage(
            partitioned.mapInArrow(_contract_partition, "key long, root long")
        )
        if n_tasks == 1 or _is_star_forest(edges):
            return edges
        edges = stage(_small_star(stage(_large_star(edges))))


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node to the minimum node reachable through this partition's edges."""
    if not (
        edge_arrays := [np.array([batch["key"], batch["root"]]) for batch in batches]
    ):
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays).ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    yield pa.record_batch(
        {"key": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "key")).alias("points", "node")
    )
    violation_flags = endpoints.groupBy("node").agg(
        ((F.max("points") == 1) & (F.count("*") > 1)).alias("is_so")
    )
    return violation_flags.filter("is_so").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = edges.selectExpr("stack(2, key, root, root, key) AS (node, neighbour)")
    with_min = with_group_aggregates(adjacency, "node", least=(F.min, "neighbour"))
    larger = with_min.filter("neighbour > node")
    return larger.select(
        F.col("neighbour").alias("key"), F.least("least", "node").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the minimum of those roots."""
    with_min = with_group_aggregates(edges, "key", least=(F.min, "root"))
    node = F.when(F.col("root") == F.col("least"), F.col("key")).otherwise(
        F.col("root")
    )
    return with_min.select(node.alias("key"), F.col("least").alias("root")).distinct()

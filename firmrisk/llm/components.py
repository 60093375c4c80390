"""Connected components for distributed edge tables and small in-memory edge lists."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from firmrisk.functions.columns import stack
from firmrisk.operators.joins import lookup_join
from firmrisk.session import materialize, row_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes to the smallest node in their component, given materialized edges from `node` to a smaller `root`.

    Each iteration makes a node's smallest neighbour its parent, shortcuts parent paths by one level,
    and redirects all other edges to the parents (Liu and Tarjan 2019). The edge count never grows, and
    the lookup table holds only nodes that have not yet converged to a star.
    """
    node, root = col("node"), col("root")
    edges = edges.select(node, root).filter(node != root)
    while row_count(parents := materialize(_unconverged_parents(edges))):
        for endpoint in ("node", "root"):
            edges = lookup_join(
                edges.withColumn("id", col(endpoint)), parents, ["id"], "left"
            )
            edges = edges.withColumnRenamed("parent", f"{endpoint}_parent")
        updated_node = when(col("node_parent") != root, col("node_parent")).otherwise(
            node
        )
        endpoints = [updated_node, coalesce("root_parent", root)]
        updated_edges = edges.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
        )
        edges = materialize(updated_edges.filter(node != root).distinct())
    return edges.distinct()


def _unconverged_parents(edges: DataFrame) -> DataFrame:
    """Return the smallest neighbour of each node with multiple smaller neighbours, or a smaller and a larger one."""
    endpoints = [
        {"id": col("node"), "smaller": col("root")},
        {"id": col("root"), "smaller": None},
    ]
    is_active = (F.min("smaller") < F.max("smaller")) | (count("smaller") < count("*"))
    nodes = (
        edges.select(stack(endpoints))
        .groupBy("id")
        .agg(F.min("smaller").alias("parent"), is_active.alias("open"))
    )
    return nodes.filter(col("open") & col("parent").isNotNull()).drop("open")


def local_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component. Node ids are zero-based."""
    roots = np.arange(n_nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, np.maximum(*edges.T), np.minimum(*edges.T))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots

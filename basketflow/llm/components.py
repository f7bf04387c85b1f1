"""Connected components of an edge list, scaling to components of any size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, lit, pmod, xxhash64

from basketflow.llm.tasks import Columns, map_groups
from basketflow.operators.joins import skew_aware_join
from basketflow.sources.scratch import materialize_with_metrics

EDGE_SCHEMA = "node long, other long"
EDGES_PER_TASK = 1 << 20


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` that is connected to a smaller one, with the smallest reachable node as its `component`.

    Two steps alternate (based on Kiveris et al., 2014). Each task contracts its partition of the edges into stars, then
    each edge is redirected to the smallest neighbor of its smaller endpoint. Edges are partitioned by their larger
    endpoint, so the center of a huge star is never a grouping key. The edge count never grows, and every iteration is
    materialized.
    """
    edges = edges.where("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges, metrics = materialize_with_metrics(edges, links=count("*"))
    while True:
        num_partitions = max(1, math.ceil(metrics["links"] / links_per_task))
        partitioned = edges.withColumn(
            "share", pmod(xxhash64("node"), lit(num_partitions))
        )
        edges, metrics = materialize_with_metrics(
            map_groups(partitioned, ["share"], _contract_partition, EDGE_SCHEMA),
            links=count("*"),
        )
        if num_partitions == 1 or _is_star_forest(edges):
            return edges.withColumnRenamed("other", "component")
        min_neighbors = (
            edges.groupBy("node").agg(F.min("other")).toDF("other", "smallest")
        )
        edges = skew_aware_join(edges, min_neighbors, "other", "left").selectExpr(
            "node", "coalesce(smallest, other) AS other"
        )


def with_components(
    nodes: DataFrame, edges: DataFrame, output_col: str = "component"
) -> DataFrame:
    """Add a column with the smallest node in each `node`'s component, which may be the node itself."""
    components = connected_components(edges).withColumnRenamed("component", output_col)
    return nodes.join(components, "node", "left").withColumn(
        output_col, coalesce(output_col, "node")
    )


def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using in-memory union-find on the `left`-`right` edges."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def _contract_partition(share: pa.Table) -> Columns:
    endpoints = np.concatenate([share["node"].to_numpy(), share["other"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_roots(len(nodes), *node_indices.reshape(2, -1))]
    return {"node": nodes[nodes != roots], "other": roots[nodes != roots]}


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, hangs)"
    ).groupBy("node")
    return (
        endpoints.agg((bool_or("hangs") & (count("*") > 1)).alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )

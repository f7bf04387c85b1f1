"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest reference points, or pivots (Chávez et al., 2008; Amato and
Savino, 2008). The vector is added to the inverted lists of its leading pivots. Two vectors in a list are candidates if
their signatures share enough pivots, and candidates are verified by exact cosine similarity.

The lists store only signatures; a vector is joined in only where it has a candidate. Identical vectors are indexed
once. A dense cluster of near-duplicates produces long lists, but its members within half the threshold angle of its
centroid form a clique, whose edges are counted without pairwise comparison. Tasks return counts and a spanning forest
rather than all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from basketflow.llm.components import EDGE_SCHEMA, with_components
from basketflow.llm.pivots import PivotIndex, PivotSettings
from basketflow.llm.tasks import (
    Columns,
    broadcast_if_small,
    map_batches,
    map_groups,
    to_schema_ddl,
    materialize_for_lookup,
)
from basketflow.llm.vectors import (
    cosine_to_unit,
    is_valid_vector,
    l2_normalize,
    to_scaled_vectors,
)
from basketflow.operators.joins import skew_aware_join, repartition_for_explode
from basketflow.sources.scratch import materialize_with_metrics, scratch_table

_TILE_KEYS = ["list", "low_block", "high_block"]
# Approximate sample size for estimating a cluster's centroid. Centroid quality affects performance, not correctness.
_CENTROID_SAMPLE_SIZE = 256
# Well above the floating-point error of a cosine similarity.
_TOLERANCE = 1e-9


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: PivotSettings = PivotSettings(),
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` per row, linking rows with cosine similarity >= `threshold`.

    `n_links` is the number of other rows linked directly, `component_id` is the smallest id in the connected component,
    and the row with that id is `kept`. An `embedding` that is null, empty or zero, or contains a null or non-finite
    value, is never linked, nor are vectors of different dimensions. Repeated rows count as ordinary duplicates. A row
    with a null id is matched but never kept. Other columns are ignored, and empty input produces empty output.
    """
    rows = embeddings.select(
        "vec_id",
        when(is_valid_vector("embedding"), col("embedding")).alias("embedding"),
    )
    distinct_vectors = rows.dropna(subset=["embedding"]).groupBy("embedding")
    distinct_vectors = distinct_vectors.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    nodes, metrics = materialize_with_metrics(
        distinct_vectors.withColumn("node", monotonically_increasing_id()),
        count=count("*"),
    )
    edges = scratch_table(
        _build_edges(nodes, PivotIndex.sized_for(metrics["count"], threshold, settings))
    )

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    labeled_nodes = nodes.select(
        "node", "first_id", "copies", _embedding_digest()
    ).join(degrees, "node", "left")
    labeled_nodes = with_components(
        labeled_nodes.where("copies > 1 OR links > 0"), edges
    )
    component_ids = labeled_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    duplicates = skew_aware_join(labeled_nodes, component_ids, "component").selectExpr(
        "digest", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
    )
    return skew_aware_join(
        rows.select("vec_id", _embedding_digest()),
        materialize_for_lookup(duplicates),
        "digest",
        "left",
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(component_id, vec_id), false) AS kept",
    )


def _embedding_digest() -> Column:
    hashes = (xxhash64(lit(seed), "embedding") for seed in range(2))
    return when(isnotnull("embedding"), array(*hashes)).alias("digest")


def _build_edges(nodes: DataFrame, index: PivotIndex) -> DataFrame:
    """Return a spanning forest as `node` and `other`, with partial `links` counts that sum to each node's linked rows."""
    schema = "node long, description array<short>, lists array<long>"
    signatures = scratch_table(
        map_batches(nodes.select("node", "embedding"), index.describe, schema)
    )
    cliques, metrics = materialize_with_metrics(
        _find_cliques(nodes, signatures, index), count=count("*")
    )
    signatures = skew_aware_join(
        signatures, broadcast_if_small(cliques, 64 * metrics["count"]), "node", "left"
    )
    # Treat a vector outside any clique as a singleton clique.
    entries = signatures.selectExpr(
        "node",
        "description",
        "coalesce(other, node) AS clique",
        "explode(lists) AS list",
    )

    tiles = _tiles(entries, index.settings.block_vectors)
    candidates = map_groups(
        repartition_for_explode(tiles, *_TILE_KEYS),
        _TILE_KEYS,
        index.shortlist,
        to_schema_ddl(tiles),
    )
    candidates = skew_aware_join(candidates, nodes.drop("first_id"), "node")
    return map_groups(
        repartition_for_explode(candidates, *_TILE_KEYS),
        _TILE_KEYS,
        index.link,
        f"{EDGE_SCHEMA}, links long",
    ).unionByName(cliques)


def _find_cliques(
    nodes: DataFrame, signatures: DataFrame, index: PivotIndex
) -> DataFrame:
    """Return each clique `node`, with the clique's smallest node as `other` and its count of `links` within the clique.

    A cluster (the `crowd` column) consists of the vectors that share the same longest list, if it exceeds one block.
    """
    entries = signatures.select("node", explode("lists").alias("list"))
    oversized_lists = materialize_for_lookup(
        entries.groupBy("list")
        .count()
        .where(col("count") > index.settings.block_vectors)
    )
    cluster_assignments = (
        skew_aware_join(entries, oversized_lists, "list")
        .groupBy("node")
        .agg(expr("max(struct(count, list)).list AS crowd"))
    )
    clustered_nodes = scratch_table(
        nodes.join(materialize_for_lookup(cluster_assignments), "node")
    )

    def estimate_centroid(sample: pa.Table) -> Columns:
        vectors = l2_normalize(to_scaled_vectors(sample["embedding"]))
        adjacency = vectors @ vectors.T >= index.threshold
        return {
            "crowd": sample["crowd"][:1],
            "centre": [
                l2_normalize(
                    vectors[adjacency[np.argmax(adjacency.sum(axis=1))]].sum(axis=0)
                )
            ],
        }

    strides = clustered_nodes.groupBy("crowd").agg(
        ceil(count("*") / _CENTROID_SAMPLE_SIZE).alias("stride")
    )
    samples = skew_aware_join(clustered_nodes, strides, "crowd").where(
        "pmod(xxhash64(embedding), stride) = 0"
    )
    centroids = map_groups(
        samples, ["crowd"], estimate_centroid, "crowd long, centre array<double>"
    )
    half_angle_cosine = math.sqrt((1 + index.threshold) / 2) + _TOLERANCE
    members = skew_aware_join(clustered_nodes, centroids, "crowd").where(
        cosine_to_unit("embedding", "centre") >= half_angle_cosine
    )
    members = scratch_table(members.select("crowd", "node", "copies"))
    clique_stats = members.groupBy("crowd").agg(
        F.min("node").alias("other"), F.sum("copies").alias("rows")
    )
    return skew_aware_join(members, clique_stats, "crowd").selectExpr(
        "node", "other", "rows - copies AS links"
    )


def _tiles(entries: DataFrame, block_vectors: int) -> DataFrame:
    """Assign inverted list entries to tiles. An oversized list is split into blocks, with one tile per pair of blocks.

    The list's largest clique gets dedicated blocks, numbered after the rest, which are never paired with each other.
    """
    largest_clique = expr("max(struct(count, clique)) FILTER (WHERE count > 1) AS main")
    list_stats = (
        entries.groupBy("list", "clique")
        .count()
        .groupBy("list")
        .agg(F.sum("count").alias("length"), largest_clique)
    )
    oversized_lists = list_stats.where(col("length") > block_vectors).selectExpr(
        "list",
        "main.clique AS main_clique",
        f"ceil(zeroifnull(main.count) / {block_vectors}) AS main_blocks",
        f"ceil((length - zeroifnull(main.count)) / {block_vectors}) AS loose_blocks",
    )
    entries = skew_aware_join(
        entries, materialize_for_lookup(oversized_lists), "list", "left"
    )
    entries = entries.fillna({"loose_blocks": 1, "main_blocks": 0})
    in_main_clique = "clique <=> main_clique"
    block_entries = entries.selectExpr(
        "list",
        "node",
        "description",
        "clique",
        f"if({in_main_clique}, loose_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), loose_blocks)) AS block",
        f"loose_blocks + if({in_main_clique}, 0, main_blocks) AS partners",
    )
    block_entries = block_entries.where("partners > 0").withColumn(
        "partner", expr("explode(sequence(0, partners - 1))")
    )
    tile_cols = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return block_entries.withColumns(tile_cols).drop("partners", "partner")

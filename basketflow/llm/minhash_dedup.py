"""Near-duplicate detection with BagMinHash signatures, LSH banding and exact similarity verification.

Two texts share an edge if they match in a band and the weighted Jaccard similarity of their word shingles meets the
threshold. Only the connected components (clusters) are needed, so candidate pairs are never materialized:

1. Identical texts are collapsed into one node. Nodes with a matching band share a bucket.
2. A passage quoted by many texts creates hot buckets. A node stays in a hot bucket only if common shingles alone could
   give it an edge; otherwise it is re-bucketed by its rarest shingles, which loses no edges.
3. Nodes connected through buckets form a neighbourhood. Each neighbourhood is verified in one tile, skipping pairs
   that the tile has already connected.
4. An oversized neighbourhood is split across tiles, and each tile also gets the first node of the largest bucket of
   each of its texts. These anchors connect a very large group of near duplicates in linear time.
5. Remaining pairs that share a bucket but not a tile or cluster are compared block by block, so no edge is missed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from basketflow.llm.arrays import get_bytes_and_offsets
from basketflow.llm.bag_minhash import compute_signatures
from basketflow.llm.components import EDGE_SCHEMA, with_components
from basketflow.llm.shingles import (
    ShingleMultisets,
    rare_shingle_buckets,
    weighted_shingles,
)
from basketflow.llm.tasks import Columns, map_groups, map_texts, materialize_for_lookup
from basketflow.operators.joins import (
    skew_aware_join,
    repartition_for_explode,
    union_all,
)
from basketflow.sources.scratch import materialize_with_metrics, scratch_table

# Fixed cost per text, added to its shingle count, to limit the number of very short texts in a tile.
_TEXT_OVERHEAD_COST = 256
# Skip exact verification if a pair's estimated similarity is this many standard deviations below the threshold.
_MARGIN_STDDEVS = 5.5


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. With the defaults, 99.99% of pairs at the threshold match in at least one band.

    A bucket with more than `crowd` texts is treated as hot, and a tile holds about `tile_shingles` shingles. These two
    settings affect performance only, not results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    crowd: int = 64
    tile_shingles: int = 1 << 20


def find_duplicate_clusters(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Assign each row to a cluster of near duplicates.

    Returns `doc_id`, `class_id` (the cluster's smallest id), `class_size` and `kept` (whether the two ids are equal).

    Words are split on ASCII whitespace and are not normalized. A text shorter than a shingle is treated as a single
    shingle, so empty and blank texts form one cluster. Each null text is its own cluster. Repeated rows count as
    duplicates, and each produces an output row. Other columns are ignored, and empty input gives empty output.
    """
    signatures = _compute_doc_signatures(docs, settings)
    rows = skew_aware_join(
        signatures.select("doc_id", "digest"),
        _build_clusters(docs, signatures, settings),
        "digest",
        "left",
    )
    rows = rows.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
    )
    return rows.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep exactly one row per `find_duplicate_clusters` cluster, with the smallest id and all input columns."""
    clusters = _build_clusters(docs, _compute_doc_signatures(docs, settings), settings)
    rows = skew_aware_join(
        docs.select(struct("*").alias("row"), _text_digest()),
        clusters,
        "digest",
        "left",
    )
    is_tied = coalesce("class_tied", lit(False))
    min_id_rows = rows.where("class_size IS NULL OR row.doc_id <=> class_id")
    if clusters.where(is_tied).isEmpty():
        return min_id_rows.select("row.*")
    return (
        min_id_rows.where(~is_tied)
        .union(min_id_rows.where(is_tied).dropDuplicates(["component"]))
        .select("row.*")
    )


def _text_digest() -> Column:
    return unhex(substring(sha2("text", 256), 1, 32)).alias("digest")


def _compute_doc_signatures(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute each document's `digest`, `cost` in shingles, and `signature` with one byte per hash value."""

    def compute_batch_signatures(texts: pa.Array) -> Columns:
        text_indices, shingles, weights = weighted_shingles(
            texts, settings.shingle_words
        )
        minhashes = compute_signatures(
            text_indices, shingles, weights, settings.bands * settings.band_rows
        )
        shingle_counts = np.bincount(text_indices, weights).astype(np.int64)
        return {
            "cost": shingle_counts + _TEXT_OVERHEAD_COST,
            "signature": [row.tobytes() for row in minhashes.astype(np.uint8)],
        }

    keyed_docs = docs.select("doc_id", "text", _text_digest())
    return scratch_table(
        map_texts(
            keyed_docs,
            compute_batch_signatures,
            "cost long, signature binary",
            keep=["doc_id", "digest"],
        )
    )


def _build_clusters(
    docs: DataFrame, signatures: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return `component`, `class_id`, `class_size` and `class_tied` for each `digest` in a multi-row cluster.

    `class_tied` is true if several rows share the cluster's smallest id.
    """
    nodes = signatures.dropna(subset=["digest"]).drop("doc_id").distinct()
    nodes = scratch_table(nodes.withColumn("node", monotonically_increasing_id()))
    components = with_components(
        nodes.select("node", "digest"), _find_verified_edges(docs, nodes, settings)
    )
    components = scratch_table(components.select("digest", "component"))

    id_counts = signatures.groupBy("digest", "doc_id").count()
    id_counts = (
        skew_aware_join(id_counts, components, "digest")
        .groupBy("component", "doc_id")
        .agg(F.sum("count").alias("rows"))
    )
    cluster_stats = id_counts.groupBy("component").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("rows").alias("class_size"),
        (coalesce(min_by("rows", "doc_id"), F.sum("rows")) > 1).alias("class_tied"),
    )
    return materialize_for_lookup(
        skew_aware_join(components, cluster_stats.where("class_size > 1"), "component")
    )


def _find_verified_edges(
    docs: DataFrame, nodes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return enough verified edges between nodes to connect every cluster."""
    members, metrics = materialize_with_metrics(
        _filter_shared_buckets(_band_buckets(nodes, settings)), largest=F.max("size")
    )
    candidate_digests = materialize_for_lookup(
        nodes.select("digest", "node").join(members.select("node").distinct(), "node")
    )
    texts = (
        skew_aware_join(
            docs.select("text", _text_digest()), candidate_digests, "digest"
        )
        .groupBy("node")
        .agg(first("text").alias("text"))
    )
    texts = scratch_table(texts.join(nodes.select("node", "signature"), "node"))
    if (metrics["largest"] or 0) > settings.crowd:
        members = scratch_table(
            _filter_shared_buckets(_refine_hot_buckets(members, texts, settings))
        )

    candidates = members.groupBy("node").agg(max_by("first", "size").alias("anchor"))
    candidates = candidates.join(nodes.select("node", "cost"), "node")
    candidates = with_components(
        candidates,
        members.selectExpr("node", "first AS other").distinct(),
        "neighbourhood",
    )
    candidates = _split_groups_by_cost(
        scratch_table(candidates), ["neighbourhood"], "tile", settings.tile_shingles
    )
    candidates, metrics = materialize_with_metrics(
        candidates, most_parts=F.max("parts")
    )

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        tiles = repartition_for_explode(
            skew_aware_join(assignments.distinct(), texts, "node"), "tile"
        )
        return map_groups(
            tiles, ["tile"], lambda tile: _find_tile_edges(tile, settings), EDGE_SCHEMA
        )

    assignments = candidates.select(
        "tile", explode(array("node", "anchor")).alias("node")
    )
    edges = verify_tiles(assignments.withColumn("component", col("node")))
    if (metrics["most_parts"] or 1) == 1:
        return edges
    edges = scratch_table(edges)
    split_nodes = scratch_table(
        with_components(candidates.where("parts > 1").drop("parts"), edges)
    )
    return edges.union(
        verify_tiles(_assign_cross_tiles(split_nodes, members, settings))
    )


def _band_buckets(nodes: DataFrame, settings: MinHashSettings) -> DataFrame:
    band_hashes = (
        xxhash64(
            lit(band),
            substring("signature", 1 + band * settings.band_rows, settings.band_rows),
        )
        for band in range(settings.bands)
    )
    return nodes.select("node", explode(array(*band_hashes)).alias("bucket"))


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets with at least two nodes, adding each bucket's `size` and `first` node."""
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("first")
    )
    return skew_aware_join(
        members, materialize_for_lookup(buckets.where("size > 1")), "bucket"
    )


def _refine_hot_buckets(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return `node` and `bucket` pairs, replacing hot buckets with small rare-shingle ones where no edge is lost."""
    is_hot = col("size") > settings.crowd
    hot_nodes = materialize_for_lookup(members.where(is_hot).select("node").distinct())
    hot_texts = scratch_table(texts.select("node", "text").join(hot_nodes, "node"))
    rare_buckets = scratch_table(
        rare_shingle_buckets(
            hot_texts, settings.shingle_words, settings.threshold, settings.crowd
        )
    )
    retained_members = members.where(is_hot).join(
        rare_buckets.where("bucket IS NULL"), "node", "left_semi"
    )
    return union_all(
        [members.where(~is_hot), retained_members, rare_buckets.dropna()]
    ).select("node", "bucket")


def _split_groups_by_cost(
    nodes: DataFrame, group_cols: Sequence[str], output_col: str, target_cost: int
) -> DataFrame:
    """Hash-partition each group into `parts` of about `target_cost`, writing each node's part id to `output_col`."""
    part_counts = nodes.groupBy(*group_cols).agg(
        ceil(F.sum("cost") / target_cost).alias("parts")
    )
    part_id = xxhash64(*group_cols, pmod(xxhash64("node"), "parts"))
    return skew_aware_join(nodes, part_counts, group_cols).withColumn(
        output_col, part_id
    )


def _assign_cross_tiles(
    nodes: DataFrame, members: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Assign nodes to two-block tiles covering every pair that shares a bucket but not yet a tile or component.

    A large component gets dedicated blocks. These need not be compared with each other in a bucket that the component
    dominates, so the work scales with the number of nodes still outside it.
    """
    component_costs = nodes.groupBy("component").agg(F.sum("cost").alias("mass"))
    nodes = skew_aware_join(nodes, component_costs, "component")
    block_group = when(
        col("mass") > settings.tile_shingles // 4, col("component")
    ).otherwise(-1)
    nodes = scratch_table(nodes.withColumn("own_blocks", block_group))
    nodes = _split_groups_by_cost(
        nodes, ["neighbourhood", "own_blocks"], "block", settings.tile_shingles // 2
    )
    assignments = skew_aware_join(members.select("bucket", "node"), nodes, "node")
    assignments = scratch_table(
        assignments.select("bucket", "node", "tile", "block", "component", "mass")
    )

    is_unresolved = (F.min("component") < F.max("component")) & (
        F.min("tile") < F.max("tile")
    )
    buckets = assignments.groupBy("bucket").agg(
        is_unresolved.alias("open"), max_by("component", "mass").alias("dominant")
    )
    blocks = skew_aware_join(assignments, buckets.where("open"), "bucket").groupBy(
        "bucket", "block"
    )
    blocks = scratch_table(
        blocks.agg(bool_or(col("component") != col("dominant")).alias("has_outsider"))
    )
    block_pairs = skew_aware_join(
        blocks.where("has_outsider"),
        blocks.selectExpr("bucket", "block AS partner"),
        "bucket",
    )
    tile_id = xxhash64(least("block", "partner"), greatest("block", "partner")).alias(
        "tile"
    )
    block_pairs = block_pairs.select(
        "bucket", tile_id, explode(array("block", "partner")).alias("block")
    ).distinct()
    return skew_aware_join(
        assignments.drop("tile"), block_pairs, ["bucket", "block"]
    ).select("tile", "node", "component")


def _find_tile_edges(tile: pa.Table, settings: MinHashSettings) -> Columns:
    """Return edges that merge a tile's components wherever two texts match in a band and meet the threshold."""
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy().copy()
    signatures = get_bytes_and_offsets(tile["signature"])[0].reshape(len(tile), -1)
    standard_error = math.sqrt(
        settings.threshold * (1 - settings.threshold) / signatures.shape[1]
    )
    min_matches = (
        settings.threshold - _MARGIN_STDDEVS * standard_error
    ) * signatures.shape[1]
    multisets = ShingleMultisets(tile["text"], settings.shingle_words)
    edges: list[tuple[int, int]] = []
    for row in range(len(tile) - 1):
        candidates = row + 1 + np.flatnonzero(components[row + 1 :] != components[row])
        matches = signatures[candidates] == signatures[row]
        is_likely = np.count_nonzero(matches, axis=1) >= min_matches
        candidates = candidates[is_likely][
            matches[is_likely]
            .reshape(-1, settings.bands, settings.band_rows)
            .all(axis=2)
            .any(axis=1)
        ]
        if len(candidates):
            merged_components = np.unique(
                components[
                    candidates[
                        multisets.similarities(row, candidates) >= settings.threshold
                    ]
                ]
            )
            components[np.isin(components, merged_components)] = components[row]
            edges += [(nodes[row], component) for component in merged_components]
    return dict(zip(("node", "other"), np.array(edges, np.int64).reshape(-1, 2).T))

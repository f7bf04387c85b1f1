"""Approximate nearest neighbour search by cosine similarity over balanced posting lists (after Chen et al., 2021).

Centroids are fitted on a bounded sample, and each vector is added to the posting lists of its nearest centroids. A
query finds centroids by graph search, prunes those much farther than the nearest, and scans their lists exactly.

The number of lists to probe depends on the data, so a sample of queries is first answered by brute force, and the
probe limits are widened until they meet the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from basketflow.llm.arrays import to_list_array
from basketflow.llm.centroids import NO_LIST, CentroidGraph, ProbeLimits
from basketflow.llm.tasks import Columns, broadcast_if_small, map_batches, map_cogroups
from basketflow.llm.vectors import (
    paired_cosines,
    is_valid_vector,
    l2_normalize,
    to_scaled_vectors,
)
from basketflow.operators.joins import repartition_for_explode, union_all
from basketflow.operators.ordering import top_k
from basketflow.sources.scratch import (
    materialize_with_metrics,
    scratch_table,
    create_small_df,
)

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_TILE_KEYS = ["list", "vector_block", "query_block"]
# Well above the floating-point error of a matrix product of unit vectors.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Centroids are fitted on at most `sample_vectors` vectors, with one centroid per `list_vectors` indexed vectors. Each
    centroid needs `min_sample_per_list` sampled vectors, which caps their number. `replication` limits the lists a
    vector is added to. Probe limits are calibrated on `trial_queries` queries. A task holds two blocks of
    `block_vectors` vectors.
    """

    sample_vectors: int = 1 << 15
    list_vectors: int = 48
    min_sample_per_list: int = 8
    replication: ProbeLimits = ProbeLimits(lists=8, ratio=1.6)
    target_recall: float = 0.97
    trial_queries: int = 256
    block_vectors: int = 2048
    seed: int = 0


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id, and ties are
    broken by the smaller id. If there are at most `k` candidates, all are returned. Rows are skipped if the id is null,
    or the vector is null, empty, zero or contains a null or non-finite value. Only vectors of the same dimension are
    compared. Duplicate ids count once, with their best score. If either input is empty, so is the result.
    """
    embeddings = _filter_valid_vectors(embeddings)
    queries = scratch_table(_filter_valid_vectors(queries).distinct())
    results = [
        create_small_df(
            queries.sparkSession,
            [],
            "query_id: long, rank: int, vec_id: long, score: double",
        )
    ]
    for (dimension,) in queries.select(size("embedding")).distinct().collect():
        has_dimension = size("embedding") == dimension
        if index := PostingIndex.build(embeddings.where(has_dimension), k, settings):
            results.append(index.search(queries.where(has_dimension)))
    return union_all(results)


@dataclass(frozen=True)
class PostingIndex:
    """An inverted file index: a centroid graph, and `postings` holding each vector with its posting `lists`."""

    graph: Broadcast[CentroidGraph]
    postings: DataFrame
    k: int
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, k: int, settings: IndexSettings
    ) -> PostingIndex | None:
        """Index vectors of one dimension for searches of up to `k` neighbours. Return None if there are no vectors."""
        # Identical vectors tie, so only their k + 1 smallest ids can ever be among the k nearest.
        vectors = top_k(vectors.distinct(), ["embedding"], ["vec_id"], k + 1).drop(
            "rank"
        )
        vectors, metrics = materialize_with_metrics(vectors, count=count("*"))
        if not metrics["count"]:
            return None
        sample = to_scaled_vectors(
            _sample_vectors(vectors, settings.sample_vectors, metrics["count"])[
                "embedding"
            ]
        )
        list_count = max(
            1,
            min(
                metrics["count"] // settings.list_vectors,
                len(sample) // settings.min_sample_per_list,
            ),
        )
        graph = vectors.sparkSession.sparkContext.broadcast(
            CentroidGraph.fit(sample, list_count, settings.seed)
        )
        return cls(
            graph,
            _assign_posting_lists(
                vectors, lambda batch: graph.value.homes(batch, settings.replication)
            ),
            k,
            settings,
        )

    def search(
        self, queries: DataFrame, probe_limits: ProbeLimits | None = None
    ) -> DataFrame:
        """Return each query's ranked neighbours, retrying with wider probe limits if it has fewer than `k`."""
        probe_limits = probe_limits or self.calibrated_reach(queries)[0]
        completed_results = []
        for limits in (
            probe_limits,
            *(wider for wider in self._reaches() if wider.lists > probe_limits.lists),
        ):
            matches = scratch_table(
                self._best(
                    queries,
                    (
                        limits
                        if limits is probe_limits
                        else ProbeLimits(limits.lists, math.inf)
                    ),
                )
            )
            completed_ids = matches.where(col("rank") == self.k).select(
                col("query_id").alias("vec_id")
            )
            queries, metrics = materialize_with_metrics(
                queries.join(completed_ids, "vec_id", "left_anti"), count=count("*")
            )
            if not metrics["count"] or limits.lists > len(self.graph.value.centroids):
                break
            completed_results.append(
                matches.join(completed_ids.toDF("query_id"), "query_id", "left_semi")
            )
        return union_all([*completed_results, matches])

    def calibrated_reach(self, queries: DataFrame) -> tuple[ProbeLimits, float]:
        """Return the narrowest probe limits that meet the target recall on the trial queries, and that recall."""
        trial_queries = _sample_vectors(
            queries, self.settings.trial_queries, queries.count()
        )
        ids = trial_queries["vec_id"].to_numpy()
        vectors = to_scaled_vectors(trial_queries["embedding"])
        k = self.k

        def brute_force_search(batch: pa.RecordBatch) -> Iterator[Columns]:
            trial_rows, candidate_rows, scores = _top_k_matches(ids, vectors, batch, k)
            matches = batch.take(candidate_rows)
            yield {
                "trial": trial_rows,
                "score": scores,
                "vec_id": matches["vec_id"],
                "lists": matches["lists"],
            }

        scored = map_batches(
            self.postings,
            brute_force_search,
            "trial long, score double, vec_id long, lists array<long>",
        )
        ground_truth = (
            top_k(scored, ["trial"], [desc("score"), "vec_id"], k)
            .select("trial", "lists")
            .collect()
        )
        for probe_limits in self._reaches():
            probed_lists = [
                set(lists)
                for lists in self.graph.value.probes(vectors, probe_limits).tolist()
            ]
            recall = np.mean(
                [
                    not probed_lists[trial].isdisjoint(lists)
                    for trial, lists in ground_truth
                ]
                or [True]
            )
            if recall >= self.settings.target_recall:
                break
        return probe_limits, float(recall)

    def _reaches(self) -> Iterator[ProbeLimits]:
        """Yield increasingly wide probe limits. The last one covers all posting lists."""
        limits = ProbeLimits(8, 1.5)
        list_count = len(self.graph.value.centroids)
        while limits.lists <= list_count:
            yield limits
            limits = ProbeLimits(math.ceil(1.4 * limits.lists), 1.15 * limits.ratio)
        yield ProbeLimits(limits.lists, math.inf)

    def _best(self, queries: DataFrame, probe_limits: ProbeLimits) -> DataFrame:
        """Return each query's top `k` matches within the probe limits.

        Each tile pairs one query block with one vector block, so long or frequently probed lists do not cause skew.
        """
        graph, k = self.graph, self.k
        probes = _assign_posting_lists(
            queries, lambda batch: graph.value.probes(batch, probe_limits)
        )
        query_df, vector_df = (
            df.withColumn("list", explode("lists")).drop("lists")
            for df in (probes, self.postings)
        )
        num_blocks = ceil(count("*") / self.settings.block_vectors)
        block_counts = query_df.groupBy("list").agg(num_blocks.alias("query_blocks"))
        block_counts = scratch_table(
            block_counts.join(
                vector_df.groupBy("list").agg(num_blocks.alias("vector_blocks")), "list"
            )
        )
        block_counts = broadcast_if_small(block_counts, 64 * len(graph.value.centroids))

        def assign_tiles(
            df: DataFrame, block_col: str, other_block_col: str
        ) -> DataFrame:
            block = pmod(xxhash64("vec_id", "embedding"), f"{block_col}s").alias(
                block_col
            )
            other_blocks = explode(
                sequence(lit(0), col(f"{other_block_col}s") - 1)
            ).alias(other_block_col)
            return repartition_for_explode(
                df.join(block_counts, "list").select(
                    "vec_id", "embedding", "list", block, other_blocks
                ),
                *_TILE_KEYS,
            )

        def score_tile(query_block: pa.Table, vector_block: pa.Table) -> Columns:
            if not len(query_block) or not len(vector_block):
                return {"query_id": [], "vec_id": [], "score": []}
            query_rows, vector_rows, scores = _top_k_matches(
                query_block["vec_id"].to_numpy(),
                to_scaled_vectors(query_block["embedding"]),
                vector_block,
                k,
            )
            return {
                "query_id": query_block["vec_id"].take(query_rows),
                "vec_id": vector_block["vec_id"].take(vector_rows),
                "score": scores,
            }

        query_df = assign_tiles(query_df, "query_block", "vector_block")
        vector_df = assign_tiles(vector_df, "vector_block", "query_block")
        matches = map_cogroups(
            query_df, vector_df, _TILE_KEYS, score_tile, _MATCH_SCHEMA
        )
        matches = matches.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked = top_k(matches, ["query_id"], [desc("score"), "vec_id"], k)
        return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    return df.where(col("vec_id").isNotNull() & is_valid_vector("embedding"))


def _sample_vectors(vectors: DataFrame, sample_size: int, total_rows: int) -> pa.Table:
    """Sample at most `sample_size` rows by hash, so the result is deterministic for a given table."""
    hash_fraction = pmod(xxhash64("vec_id", "embedding"), lit(1 << 53)) / (1 << 53)
    return (
        vectors.where(hash_fraction < (1.1 * sample_size + 32) / total_rows)
        .orderBy(hash_fraction)
        .limit(sample_size)
        .toArrow()
    )


def _assign_posting_lists(
    vectors: DataFrame, select_lists: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Materialize the vectors with the posting `lists` that `select_lists` returns for them."""

    def assign_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start in range(0, len(batch), 1024):
            chunk = batch.slice(start, 1024)
            list_ids = select_lists(to_scaled_vectors(chunk["embedding"]))
            assigned_lists = to_list_array(
                (list_ids != NO_LIST).sum(axis=1), list_ids[list_ids != NO_LIST]
            )
            yield {
                "vec_id": chunk["vec_id"],
                "embedding": chunk["embedding"],
                "lists": assigned_lists,
            }

    vector_type = vectors.schema["embedding"].dataType.simpleString()
    return scratch_table(
        map_batches(
            vectors,
            assign_batch,
            f"vec_id long, embedding {vector_type}, lists array<long>",
        )
    )


def _top_k_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: pa.Table | pa.RecordBatch,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top `k` candidates as query row indices, candidate row indices and exact cosine scores."""
    ids = candidates["vec_id"].to_numpy()
    vectors = to_scaled_vectors(candidates["embedding"])
    # Duplicate ids are collapsed later, so keep one extra match for each duplicate row.
    k = min(k + len(ids) - len(np.unique(ids)), len(ids))
    is_eligible = query_ids[:, None] != ids
    approx_scores = np.where(
        is_eligible, l2_normalize(queries) @ l2_normalize(vectors).T, -np.inf
    )
    query_rows, candidate_rows = np.nonzero(
        is_eligible
        & (
            approx_scores
            >= np.partition(approx_scores, -k, axis=1)[:, [-k]] - _TOLERANCE
        )
    )
    scores = paired_cosines(queries, vectors, query_rows, candidate_rows)
    order = np.lexsort((ids[candidate_rows], -scores, query_rows))
    top_indices = order[
        np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows) < k
    ]
    return query_rows[top_indices], candidate_rows[top_indices], scores[top_indices]

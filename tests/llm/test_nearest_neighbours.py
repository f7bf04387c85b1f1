"""Tests for nearest-neighbour search with the posting-list index, checked against brute-force search."""

import math

import numpy as np
import pytest

from basketflow.llm.centroids import NO_LIST, CentroidGraph, ProbeLimits
from basketflow.llm.nearest_neighbours import (
    IndexSettings,
    PostingIndex,
    find_nearest_neighbours,
)
from basketflow.llm.vectors import nearest_points
from tests.llm.corpora import (
    EMBEDDING_SCHEMA,
    INVALID_VECTORS,
    pairwise_cosine_similarity,
)
from tests.support import assert_same_rows, collect_rows

VECTORS = np.random.default_rng(0).normal(size=(6000, 24)).astype("f4")


@pytest.fixture(scope="module")
def graph():
    return CentroidGraph.fit(VECTORS, 300)


def test_posting_lists_are_balanced_and_boundary_vectors_are_replicated(graph):
    assignments = graph.homes(VECTORS, ProbeLimits(8, 1.2))
    assert np.bincount(assignments[:, 0]).max() <= 2.5 * len(VECTORS) / 300
    replica_counts = (assignments != NO_LIST).sum(axis=1)
    assert replica_counts.min() == 1 and replica_counts.max() > 2


def test_probes_find_nearest_centroids_and_prune_by_distance_ratio(graph):
    approximate = graph.probes(VECTORS[:200], ProbeLimits(10, math.inf))
    exact = nearest_points(VECTORS[:200], graph.centroids, 10)
    assert (
        np.mean(
            [
                len(set(approximate_ids) & set(exact_ids))
                for approximate_ids, exact_ids in zip(approximate, exact)
            ]
        )
        >= 9.5
    )
    assert (
        graph.probes(graph.centroids[:5], ProbeLimits(10, 2))[:, 1:] == NO_LIST
    ).all()


def test_recall_and_exact_scores_on_skewed_data(frame):
    vectors = np.vstack([VECTORS[:2000], VECTORS[0] + 0.05 * VECTORS[2000:3000]])
    df = frame(EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    settings = IndexSettings(sample_vectors=1000, trial_queries=60, block_vectors=256)
    neighbours = sorted(
        collect_rows(
            find_nearest_neighbours(df, df.where("vec_id % 5 = 0"), 5, settings)
        )
    )
    exact_scores = pairwise_cosine_similarity(vectors)
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in range(0, 3000, 5) for rank in range(1, 6)
    ]
    assert all(
        score == pytest.approx(exact_scores[query_id, vec_id], abs=1e-14)
        for query_id, _, vec_id, score in neighbours
    )
    fifth_best_scores = np.sort(exact_scores, axis=1)[:, -5]
    assert (
        np.mean(
            [
                exact_scores[query_id, vec_id] >= fifth_best_scores[query_id]
                for query_id, _, vec_id, _ in neighbours
            ]
        )
        >= 0.9
    )


def test_search_expands_when_probed_lists_have_too_few_candidates(frame):
    df = frame(EMBEDDING_SCHEMA, enumerate(VECTORS[:40].tolist()))
    index = PostingIndex.build(
        df, 12, IndexSettings(list_vectors=8, replication=ProbeLimits(1, 1))
    )
    assert (
        len(collect_rows(index.search(df.where("vec_id < 3"), ProbeLimits(1, 1))))
        == 3 * 12
    )


def test_handles_ties_edge_cases_and_column_name_collisions(frame):
    rows = [(vec_id, [3.0, 4.0]) for vec_id in (9, 8, 7, 6, 5, 5, None)] + [
        (20, [1.0, 0, 0]),
        (21, [0, 2.0, 0]),
    ]
    rows += [(30 + i, vector) for i, vector in enumerate(INVALID_VECTORS)]
    df = frame(EMBEDDING_SCHEMA, rows).selectExpr(
        "*", "1 AS rank", "2 AS list", "3 AS score"
    )
    expected = [
        (5, 1, 6, 1.0),
        (5, 2, 7, 1.0),
        (9, 1, 5, 1.0),
        (9, 2, 6, 1.0),
        (20, 1, 21, 0.0),
    ]
    assert_same_rows(
        find_nearest_neighbours(
            df, df.where("vec_id IN (5, 9, 20) OR vec_id >= 30"), 2
        ),
        expected,
    )


def test_handles_empty_and_single_row_input(frame):
    empty_df = frame(EMBEDDING_SCHEMA, [])
    single_row_df = frame(EMBEDDING_SCHEMA, [(1, [1.0])])
    assert (
        collect_rows(find_nearest_neighbours(empty_df, single_row_df))
        == collect_rows(find_nearest_neighbours(single_row_df, empty_df))
        == []
    )
    assert collect_rows(find_nearest_neighbours(single_row_df, single_row_df)) == []

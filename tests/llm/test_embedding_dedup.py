"""Tests for embedding deduplication with the pivot-permutation index, checked against brute-force comparison."""

import numpy as np
import pytest

from basketflow.llm import embedding_dedup
from basketflow.llm.embedding_dedup import find_embedding_duplicates
from basketflow.llm.pivots import PivotSettings, count_shared_pivots
from tests.llm.corpora import (
    EMBEDDING_SCHEMA,
    INVALID_VECTORS,
    pairwise_cosine_similarity,
    connected_component_labels,
)
from tests.support import assert_same_rows, collect_rows


def test_counts_shared_pivots():
    counts = count_shared_pivots(
        np.array([[1, 2, 3], [7, 8, 9]]), np.array([[3, 1, 5], [4, 5, 6], [2, 7, 0]])
    )
    assert counts.tolist() == [[2, 0, 1], [0, 0, 1]]


@pytest.mark.parametrize(
    "settings", [PivotSettings(), PivotSettings(max_pivots=64, block_vectors=48)]
)
def test_edges_and_components_match_brute_force_on_skewed_data(frame, settings):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(300, 32))
    # About a third of all rows. Some are close enough to the centre to form a clique; others are too far to have any edges.
    dense_cluster = random_vectors[0] + np.linspace(0.02, 0.3, 170)[
        :, None
    ] * rng.normal(size=(170, 32))
    angles = 0.2 * np.arange(12)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    vectors = rng.permutation(
        np.vstack(
            [
                random_vectors,
                dense_cluster,
                chain,
                dense_cluster[:5],
                [random_vectors[1]] * 9,
            ]
        )
    ).astype("f4")

    adjacency = pairwise_cosine_similarity(vectors) >= 0.95
    component_ids = connected_component_labels(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum().item(),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(len(vectors))
    ]
    assert_same_rows(
        find_embedding_duplicates(
            frame(EMBEDDING_SCHEMA, enumerate(vectors.tolist())), settings=settings
        ),
        expected,
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(frame, monkeypatch):
    rng = np.random.default_rng(3)
    random_vectors = rng.normal(size=(1000, 32))
    vectors = np.vstack(
        [random_vectors[0] + 0.03 * rng.normal(size=(10_000, 32)), random_vectors[1:]]
    )
    original_tiles = embedding_dedup._tiles
    captured_tiles = []
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles(*args)) or captured_tiles[0],
    )

    result_df = find_embedding_duplicates(
        frame(EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    )
    expected = [
        (vec_id, 9999, 0, vec_id == 0) if vec_id < 10_000 else (vec_id, 0, vec_id, True)
        for vec_id in range(len(vectors))
    ]
    assert_same_rows(result_df, expected)
    assert captured_tiles[0].count() < 10 * len(vectors)


def test_finds_pairs_just_above_threshold_but_not_below(frame):
    rng = np.random.default_rng(2)
    base, orthogonal = np.linalg.qr(rng.normal(size=(1000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cosine = np.where(np.arange(1000) < 800, 0.9501, 0.9499)[:, None]
    vectors = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])
    edge_counts = dict(
        collect_rows(
            find_embedding_duplicates(
                frame(EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
            ).select("vec_id", "n_links")
        )
    )
    assert sum(edge_counts[vec_id] for vec_id in range(800)) >= 0.99 * 800
    assert not any(edge_counts[vec_id] for vec_id in range(800, 1000))


def test_handles_edge_cases_and_column_name_collisions(frame):
    rows = [(10 + i, vector) for i, vector in enumerate(INVALID_VECTORS * 2)]
    rows += [
        (1, [1e300, 2e300]),
        (1, [1e300, 2e300]),
        (2, [1e-300, 2e-300]),
        (None, [1.0, 2.0]),
        (3, [1.0, 2.0, 0.0]),
    ]
    df = frame("vec_id long, embedding array<double>", rows).selectExpr(
        "*", "'x' AS node", "0 AS n_links"
    )
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id in (3, *range(10, 22))]
    expected_duplicates = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    assert_same_rows(
        find_embedding_duplicates(df), expected_singletons + expected_duplicates
    )


def test_handles_empty_input(frame):
    assert collect_rows(find_embedding_duplicates(frame(EMBEDDING_SCHEMA, []))) == []

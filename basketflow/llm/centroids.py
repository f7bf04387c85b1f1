"""In-memory part of the nearest-neighbor index: balanced centroids and a proximity graph for searching them.

Distances are cosine distances (1 - cosine similarity), equal to half the squared Euclidean distance of unit vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from basketflow.llm.vectors import nearest_points, l2_normalize

NO_LIST = -1

_NEAR_EDGES = 24
_FAR_EDGES = 8
_ENTRY_POINTS = 64
_SPLIT_STEPS = 5
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class ProbeLimits:
    """Limits a query to at most `lists` posting lists, each within `ratio` times the distance to the nearest."""

    lists: int
    ratio: float


@dataclass(frozen=True)
class CentroidGraph:
    """Unit-length centroids and their adjacency lists."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, seed: int = 0
    ) -> CentroidGraph:
        """Fit centroids to equal-sized clusters of the sample, linking each to its nearest neighbors and a few random ones."""
        rng = np.random.default_rng(seed)
        centroids = np.array(
            _fit_balanced_centroids(
                l2_normalize(sample).astype(np.float32), num_centroids, rng
            )
        )
        # The offset of 1 forms a ring, which guarantees that every centroid is reachable.
        offsets = np.append(rng.integers(num_centroids, size=_FAR_EDGES - 1), 1)
        far_edges = (np.arange(num_centroids)[:, None] + offsets) % num_centroids
        return cls(
            centroids,
            np.sort(
                np.hstack(
                    [nearest_points(centroids, centroids, _NEAR_EDGES + 1), far_edges]
                ),
                axis=1,
            ),
        )

    def homes(self, vectors: np.ndarray, limits: ProbeLimits) -> np.ndarray:
        """Return the posting lists that each vector is assigned to, padded with `NO_LIST`.

        A vector goes to its nearest list and, near a boundary, is replicated to others within `limits`. A centroid is
        skipped if it is closer to an already selected one than to the vector, since the same queries would probe both.
        """
        vectors = l2_normalize(vectors).astype(np.float32)
        nearest = nearest_points(vectors, self.centroids, limits.lists)
        centroids = self.centroids[nearest]
        distances = 1 - np.einsum("vcd,vd->vc", centroids, vectors)
        centroid_distances = 1 - centroids @ centroids.transpose(0, 2, 1)
        selected = _within_distance_ratio(distances, limits.ratio)
        for rank in range(1, nearest.shape[1]):
            selected[:, rank] &= ~(
                selected[:, :rank]
                & (centroid_distances[:, rank, :rank] < distances[:, [rank]])
            ).any(axis=1)
        return np.where(selected, nearest, NO_LIST)

    def probes(self, queries: np.ndarray, limits: ProbeLimits) -> np.ndarray:
        """Return the posting lists to probe for each query, nearest first, padded with `NO_LIST`."""
        queries = l2_normalize(queries).astype(np.float32)
        probe_batches = []
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            list_ids, distances = self._search(
                queries[start : start + _QUERY_BATCH_SIZE],
                max(limits.lists, _NEAR_EDGES),
            )
            probe_batches.append(
                np.where(
                    _within_distance_ratio(distances, limits.ratio), list_ids, NO_LIST
                )[:, : limits.lists]
            )
        return np.vstack(probe_batches)

    def _search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched best-first search and return the `beam_width` nearest centroids found, with their distances."""
        num_centroids = len(self.centroids)
        rows = np.arange(len(queries))[:, None]
        beam_width = min(beam_width, num_centroids)
        visited, expanded = np.zeros((2, len(queries), num_centroids), bool)
        beam = np.zeros((len(queries), beam_width), np.int64)
        distances = np.full((len(queries), beam_width), np.inf, np.float32)
        candidates = np.tile(
            np.linspace(0, num_centroids - 1, _ENTRY_POINTS).astype(np.int64),
            (len(queries), 1),
        )
        while True:
            is_new = ~visited[rows, candidates] & (
                np.diff(candidates, axis=1, prepend=-1) != 0
            )
            visited[rows, candidates] = True
            candidate_distances = np.where(
                is_new,
                1 - np.einsum("qcd,qd->qc", self.centroids[candidates], queries),
                np.inf,
            )
            beam = np.hstack([beam, candidates])
            distances = np.hstack([distances, candidate_distances])
            best = np.argsort(distances, axis=1, kind="stable")[:, :beam_width]
            beam = beam[rows, best]
            distances = distances[rows, best]
            unexpanded = ~expanded[rows, beam] & np.isfinite(distances)
            if not unexpanded.any():
                return beam, distances
            nearest = beam[rows, unexpanded.argmax(axis=1, keepdims=True)]
            expanded[rows, nearest] = True
            candidates = self.edges[nearest[:, 0]]


def _within_distance_ratio(distances: np.ndarray, ratio: float) -> np.ndarray:
    """Return a mask of the distances that are at most `ratio` times the first in their row. Rows must be ascending."""
    return np.isfinite(distances) & (
        distances <= ratio * np.maximum(distances[:, :1], 1e-6)
    )


def _fit_balanced_centroids(
    vectors: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Recursively bisect the vectors with 2-means, sizing each side in proportion to its number of centroids."""
    if num_centroids == 1:
        return [l2_normalize(vectors.sum(axis=0))]
    split_idx = len(vectors) * (num_centroids // 2) // num_centroids
    direction = rng.standard_normal(vectors.shape[1], np.float32)
    for _ in range(_SPLIT_STEPS):
        left, right = np.split(
            vectors[np.argpartition(vectors @ direction, split_idx)], [split_idx]
        )
        direction = l2_normalize(right.sum(axis=0)) - l2_normalize(left.sum(axis=0))
    return _fit_balanced_centroids(
        left, num_centroids // 2, rng
    ) + _fit_balanced_centroids(right, num_centroids - num_centroids // 2, rng)

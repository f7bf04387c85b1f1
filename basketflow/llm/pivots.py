"""Executor-side logic for the pivot-permutation index: compute descriptors, generate candidate pairs and verify them.

Pivots are random Gaussian vectors ranked by inner product, so the probability of finding a pair depends only on its
cosine similarity, not on the dimension or the other vectors. Pivots sampled from the data would concentrate in a large
group of near duplicates and separate its members by noise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketflow.llm.arrays import (
    to_list_array,
    to_matrix,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from basketflow.llm.components import find_roots
from basketflow.llm.tasks import Columns, to_column_dict
from basketflow.llm.vectors import paired_cosines, nearest_points, to_scaled_vectors

_DESCRIPTOR_BATCH_SIZE = 64


@dataclass(frozen=True)
class PivotSettings:
    """Settings for the pivot-permutation index.

    A vector's descriptor is its `described` nearest pivots, of which the first `posted` are indexed. A candidate pair
    shares at least `min_shared` descriptor pivots, including two indexed ones.

    The defaults give over 99% recall at a cosine similarity of 0.95, and more above it; a lower threshold needs a higher
    `posted` and a lower `min_shared`. A task compares two blocks of about `block_vectors` vectors at a time.
    """

    described: int = 48
    posted: int = 10
    min_shared: int = 16
    max_pivots: int = 1 << 15
    block_vectors: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not 2 <= self.posted <= self.described <= self.max_pivots <= 1 << 15:
            raise ValueError(
                "the posted, described and all pivots must rise from 2 to at most 32768"
            )


@dataclass(frozen=True)
class PivotIndex:
    """An inverted index from pivots to vectors.

    Each pivot's posting list is partitioned into `sections` by a second pivot, so lists stay short as the table grows.
    A list id encodes the vector dimension, the pivot and the section.
    """

    pivot_count: int
    sections: int
    threshold: float
    settings: PivotSettings

    @classmethod
    def sized_for(
        cls, vector_count: int, threshold: float, settings: PivotSettings
    ) -> PivotIndex:
        """Create an index whose posting lists hold less than one block on average."""
        pivot_count = min(max(1024, 8 * math.isqrt(vector_count)), settings.max_pivots)
        blocks_per_pivot = (
            vector_count * settings.posted / pivot_count / settings.block_vectors
        )
        sections = (
            1
            if blocks_per_pivot <= 1
            else min(pivot_count, math.ceil(blocks_per_pivot * settings.posted))
        )
        return cls(pivot_count, sections, threshold, settings)

    def describe(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each `node` with its `description` (nearest pivot first) and the `lists` of its indexed pivot pairs."""
        dimensions = pc.list_value_length(batch["embedding"]).to_numpy()
        for dimension in np.unique(dimensions).tolist():
            sub_batch = batch.filter(dimensions == dimension)
            pivots = _generate_pivots(self.pivot_count, dimension, self.settings.seed)
            descriptors = nearest_points(
                to_scaled_vectors(sub_batch["embedding"]),
                pivots,
                self.settings.described,
            )
            indexed_pivots = np.sort(descriptors[:, : self.settings.posted], axis=1)
            first_pivot, second_pivot = (
                indexed_pivots[:, indices]
                for indices in np.triu_indices(indexed_pivots.shape[1], 1)
            )
            list_ids = np.sort(
                (dimension * self.pivot_count + first_pivot) * self.sections
                + second_pivot % self.sections,
                axis=1,
            )
            is_distinct = np.diff(list_ids, axis=1, prepend=-1) != 0
            yield {
                "node": sub_batch["node"],
                "description": to_list_array(
                    np.full(len(sub_batch), descriptors.shape[1]),
                    descriptors.astype("i2").ravel(),
                ),
                "lists": to_list_array(is_distinct.sum(axis=1), list_ids[is_distinct]),
            }

    def shortlist(self, tile: pa.Table) -> Columns:
        """Return the rows of a tile that belong to at least one candidate pair."""
        return to_column_dict(tile.take(np.union1d(*self._candidates(tile))))

    def link(self, tile: pa.Table) -> Columns:
        """Verify a tile's candidate pairs.

        Returns each matched `node`, its component's root as `other`, and the number of rows it matches as `links`.
        """
        left, right = self._candidates(tile)
        vectors = to_scaled_vectors(tile["embedding"])
        is_similar = paired_cosines(vectors, vectors, left, right) >= self.threshold
        left, right = left[is_similar], right[is_similar]

        nodes = tile["node"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        match_counts = np.zeros(len(tile), np.int64)
        np.add.at(
            match_counts,
            np.concatenate([left, right]),
            copy_counts[np.concatenate([right, left])],
        )
        has_match = match_counts > 0
        return {
            "node": nodes[has_match],
            "other": nodes[find_roots(len(tile), left, right)[has_match]],
            "links": match_counts[has_match],
        }

    def _candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs owned by this tile that share enough pivots and are in different cliques."""
        pivot, section = divmod(
            tile["list"][0].as_py() % (self.pivot_count * self.sections), self.sections
        )
        low_block = tile["low_block"][0].as_py()
        high_block = tile["high_block"][0].as_py()
        blocks = tile["block"].to_numpy()
        cliques = tile["clique"].to_numpy()
        low_rows = np.flatnonzero(blocks == low_block)
        high_rows = np.flatnonzero(blocks == high_block)
        descriptors = to_matrix(tile["description"]).astype(np.int64)
        other_pivots = descriptors[descriptors != pivot].reshape(len(tile), -1)
        low_idx, high_idx = np.nonzero(
            1 + count_shared_pivots(other_pivots[low_rows], other_pivots[high_rows])
            >= self.settings.min_shared
        )
        is_candidate = ((low_idx < high_idx) | (low_block < high_block)) & (
            cliques[low_rows[low_idx]] != cliques[high_rows[high_idx]]
        )
        left = low_rows[low_idx[is_candidate]]
        right = high_rows[high_idx[is_candidate]]

        # A pair can occur in several lists. Deduplicate by assigning it to the list of its two lowest shared indexed pivots.
        first_pivot, second_pivot = self._lowest_common(
            descriptors[:, : self.settings.posted], left, right
        )
        is_owned = (
            (first_pivot == pivot)
            & (second_pivot < self.pivot_count)
            & (second_pivot % self.sections == section)
        )
        return left[is_owned], right[is_owned]

    def _lowest_common(
        self, indexed_pivots: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the two lowest pivot ids that each pair shares, padded with `pivot_count` if there are fewer."""
        unique_pivots, pivot_codes = np.unique(indexed_pivots, return_inverse=True)
        has_pivot = np.zeros((len(indexed_pivots), len(unique_pivots)), bool)
        np.put_along_axis(has_pivot, pivot_codes, True, axis=1)
        shared_pivots = np.where(
            has_pivot[right[:, None], pivot_codes[left]],
            indexed_pivots[left],
            self.pivot_count,
        )
        return np.sort(shared_pivots, axis=1)[:, :2].T


def count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of left and right descriptors, using an inverted index of `right`."""
    postings = np.argsort(right, axis=None) // right.shape[1]
    list_lengths = np.bincount(right.ravel(), minlength=left.max(initial=0) + 1)
    offsets = sizes_to_offsets(list_lengths)

    def count_batch(batch: np.ndarray) -> np.ndarray:
        sizes = list_lengths[batch]
        pair_ids = (
            sizes_to_segment_ids(sizes.sum(axis=1)) * len(right)
            + postings[concat_ranges(offsets[batch.ravel()], sizes.ravel())]
        )
        return np.bincount(pair_ids, minlength=len(batch) * len(right)).reshape(
            len(batch), len(right)
        )

    return np.vstack(
        [
            count_batch(batch)
            for batch in np.array_split(left, 1 + len(left) // _DESCRIPTOR_BATCH_SIZE)
        ]
    )


@lru_cache(maxsize=1)
def _generate_pivots(count: int, dimension: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((count, dimension), np.float32)

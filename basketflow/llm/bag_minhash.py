"""BagMinHash signatures (Ertl, 2018), an unbiased estimator of the weighted Jaccard similarity of two multisets.

Each unit of an element's weight generates a Poisson process. Every point is assigned to a random signature component,
and each component keeps its earliest point. Two bags match in a component if and only if that point came from weight
that they share.

The processes form a hierarchy over the weights: (0, 1], (1, 2], (2, 4], (4, 8] and so on each run as one process, and
binary splitting assigns a point to its unit. The cost per element is therefore logarithmic in its weight. A process
stops once it passes the largest of the bag's minima, so a large bag needs little more than one point per element.
"""

from __future__ import annotations

import numpy as np

from basketflow.llm.arrays import (
    combined,
    hash_to_exponential,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)

# Times are fixed-point integers, so a point gets exactly the same time in every bag.
_TIME_SCALE = 2.0**44
_MAX_TIME = np.iinfo(np.int64).max


def compute_signatures(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return `num_hashes` minima per bag. Bag `bag_ids[i]` contains the 64-bit `elements[i]` with weight `weights[i]`."""
    total_weights = np.bincount(bag_ids, weights)
    level_counts = np.frexp(weights - 1)[1] + 1
    element_idx = sizes_to_segment_ids(level_counts)
    level = concat_ranges(0, level_counts)
    lower_bound = (1 << level) >> 1
    level_width = np.maximum(lower_bound, 1)
    bag_id = bag_ids[element_idx]
    seed = combined(elements[element_idx], level)
    remaining_weight = weights[element_idx] - lower_bound
    # Each iteration generates about two points per component for a bag, no matter how few elements it has.
    points_per_iteration = np.ceil(
        2 * num_hashes * level_width / total_weights[bag_id]
    ).astype(np.int64)

    minima = np.full(len(total_weights) * num_hashes, _MAX_TIME)
    last_time = np.zeros(len(seed), np.int64)
    active = np.arange(len(seed))
    iteration = 0
    while len(active):
        point_counts = points_per_iteration[active]
        process_idx = np.repeat(active, point_counts)
        offsets = sizes_to_offsets(point_counts)
        hashes = combined(
            seed[process_idx], concat_ranges(iteration * point_counts, point_counts)
        )
        width = level_width[process_idx]
        elapsed = sizes_to_offsets(
            (hash_to_exponential(hashes) * _TIME_SCALE / width).astype(np.int64)
        )
        times = elapsed[1:] + np.repeat(
            last_time[active] - elapsed[offsets[:-1]], point_counts
        )

        # Rehash: the high 32 bits select the component, and each low bit decides one binary split of the level.
        hashes = combined(hashes, 0)
        component = (
            (hashes >> np.uint64(32)) * np.uint64(num_hashes) >> np.uint64(32)
        ).view(np.int64)
        is_in_bag = (hashes.view(np.int64) & (width - 1)) < remaining_weight[
            process_idx
        ]
        np.minimum.at(
            minima,
            bag_id[process_idx] * num_hashes + component,
            np.where(is_in_bag, times, _MAX_TIME),
        )

        last_time[active] = times[offsets[1:] - 1]
        active = active[
            last_time[active]
            < minima.reshape(-1, num_hashes).max(axis=1)[bag_id[active]]
        ]
        iteration += 1
    return minima.reshape(-1, num_hashes)

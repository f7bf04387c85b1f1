"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

Most word windows occur only once, so grouping them all would be wasteful and a count-min sketch is used as a prefilter.
The documents are partitioned into blocks and processed in three steps:

1. Each block sketches its windows, and the sketches are merged. The merged sketch grows with the corpus, so it is
   sharded by hash and no machine holds all of it. A block touches few counters, so it sends its sketch in sparse form
   and receives a count estimate for each window. The sketch never underestimates, so no repeated window is missed.
2. Only windows estimated to occur at least twice are counted exactly, by a 128-bit fingerprint of their words.
3. Each block removes the confirmed duplicate windows.

Both exchanges go through a `MergeTree`. The texts are shuffled once, and all three steps reuse that shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from basketflow.llm.arrays import (
    combined,
    to_list_array,
    sizes_to_segment_ids,
    segment_sums,
)
from basketflow.llm.merge_tree import (
    REQUEST_SCHEMA,
    BlockLayout,
    KeyBatch,
    MergeTree,
    exact_counts,
    unpack_responses,
)
from basketflow.llm.tasks import Columns, to_schema_ddl
from basketflow.llm.words import Words

# Number of hash bits that select a window's counters within its sketch shard.
_CELL_BITS = 30
_RESULT_SCHEMA = "n_words long, n_removed long, text string, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class SketchLayout(BlockLayout):
    """Partitioning and sketch size settings. They affect performance only, never the results."""

    depth: int = 3
    cells_per_window: float = 4.0


def remove_repeated_passages(
    docs: DataFrame, width: int = 35, layout: SketchLayout = SketchLayout()
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_removed`, remaining `text` and `removed` word ranges.

    A word is removed if it lies in a window of `width` words that also occurs elsewhere, in the same document or
    another. The first occurrence is removed too. The remaining words are joined by a single space. Ranges are
    zero-based, end-exclusive word offsets.

    Null text has no words and is returned as an empty string. A text shorter than `width` words loses none. Every row
    is a separate document, even if its id is null or duplicated, so duplicate rows count as repeats of each other.
    Other columns are ignored.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    docs = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    tree = MergeTree.over(docs, limit=2, layout=layout)
    tasks = _DedupTasks(width, tree, layout)
    estimates = tree.answered(
        tree.map_blocks(docs, tasks.sketch, REQUEST_SCHEMA), tasks.estimate
    )
    counts = tree.answered(
        tree.map_blocks(
            docs, tasks.report, f"{REQUEST_SCHEMA}, windows binary", estimates
        ),
        exact_counts,
    )
    return tree.map_blocks(
        docs, tasks.cut, f"{to_schema_ddl(docs.drop('text'))}, {_RESULT_SCHEMA}", counts
    )


def count_min_estimates(keys: np.ndarray, depth: int, cells: int) -> np.ndarray:
    """Estimate the count of each key using a count-min sketch with `depth` rows of `cells` counters."""
    estimates = np.full(len(keys), len(keys))
    for row in range(depth):
        cell_indices = (combined(keys, row) % np.uint64(cells)).view(np.int64)
        np.minimum(estimates, np.bincount(cell_indices)[cell_indices], out=estimates)
    return estimates


@dataclass(frozen=True)
class _DedupTasks:
    """Task functions for a single block or shard. Windows are indexed within their block, after sorting it by text."""

    width: int
    tree: MergeTree
    layout: SketchLayout

    def sketch(self, block: pa.Table) -> Columns:
        """Return the block's sketch in sparse form: the truncated hashes that select the counters to increment."""
        keys = self._sketch_keys(Words.of(block["text"]).window_hashes(self.width))
        return keys.questions(block["sender"][0].as_py())

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Merge one shard of all block sketches and return a count estimate for each key."""
        cells = math.ceil(self.layout.cells_per_window * len(keys))
        return count_min_estimates(keys[:, 0], self.layout.depth, cells)

    def report(self, block: pa.Table, estimates: pa.Table) -> Columns:
        """Return the fingerprints of the block's candidate windows, each tagged with `2 * window index + is_sent`."""
        words = Words.of(block.sort_by("text")["text"])
        hashes = words.window_hashes(self.width)
        candidates = np.flatnonzero(self._sketch_keys(hashes).counts(estimates) > 1)
        fingerprints = KeyBatch(
            np.column_stack(
                [
                    hashes[candidates],
                    words.window_hashes(self.width, seed=1)[candidates],
                ]
            ),
            self.tree,
        )
        window_tags = 2 * candidates[fingerprints.order] + fingerprints.is_sent
        return fingerprints.questions(block["sender"][0].as_py(), windows=window_tags)

    def cut(self, block: pa.Table, responses: pa.Table) -> Columns:
        """Remove the windows that were confirmed as duplicates or were too frequent within the block to be sent."""
        block = block.sort_by("text")
        words = Words.of(block["text"])
        windows, was_sent = np.divmod(unpack_responses(responses, "windows"), 2)
        duplicate_windows = np.concatenate(
            [
                windows[was_sent == 0],
                windows[was_sent == 1][unpack_responses(responses, "counts") > 1],
            ]
        )
        starts = words.window_starts(self.width)[duplicate_windows]
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.width] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0
        return {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_removed": segment_sums(is_removed, words.offsets),
            "text": words.joined(~is_removed),
            "removed": _word_ranges(words, is_removed),
        }

    def _sketch_keys(self, hashes: np.ndarray) -> KeyBatch:
        unused_bits = np.uint64(
            max(0, 64 - _CELL_BITS - self.tree.shard_counts[-1].bit_length())
        )
        return KeyBatch((hashes >> unused_bits << unused_bits)[:, None], self.tree)


def _word_ranges(words: Words, mask: np.ndarray) -> pa.Array:
    """Return, for each text, the maximal ranges of consecutive words selected by `mask`."""
    text_indices = sizes_to_segment_ids(words.counts)
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1] & (text_indices[1:] == text_indices[:-1])
    first_indices = np.flatnonzero(mask & ~continues_run[:-1])
    last_indices = np.flatnonzero(mask & ~continues_run[1:])
    text_offsets = words.offsets[text_indices[first_indices]]
    spans = pa.StructArray.from_arrays(
        [first_indices - text_offsets, last_indices + 1 - text_offsets],
        ["start", "end"],
    )
    return to_list_array(
        np.bincount(text_indices[first_indices], minlength=len(words.counts)), spans
    )

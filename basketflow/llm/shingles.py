"""Word shingling, prefix filtering and weighted Jaccard similarity for near-duplicate detection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    sort_array,
    when,
    xxhash64,
)

from basketflow.llm.arrays import (
    combined,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
    unique_counts,
)
from basketflow.llm.merge_tree import (
    REQUEST_SCHEMA,
    BlockLayout,
    KeyBatch,
    MergeTree,
    exact_counts,
)
from basketflow.llm.tasks import MAX_SLICE_ROWS, Columns, slice_text_batch
from basketflow.llm.words import Words

_LAYOUT = BlockLayout(block_bytes=2 << 20, shard_bytes=4 << 20)


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle count of each text (at least 1) and the 64-bit shingle hashes, concatenated in text order."""
    words = Words.of(texts)
    is_short = words.counts < width
    sizes = np.maximum(words.window_counts(width), 1)
    from_short_text = np.repeat(is_short, sizes)
    hashes = np.empty(len(from_short_text), np.uint64)
    hashes[~from_short_text] = words.window_hashes(width)
    short_text_words = Words.of(texts.filter(is_short))
    hashes[from_short_text] = segment_sums(
        combined(short_text_words.hashes(), concat_ranges(0, short_text_words.counts)),
        short_text_words.offsets,
    )
    return sizes, hashes


def weighted_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and occurrence count of each distinct shingle of each text in a slice."""
    sizes, hashes = hash_shingles(texts, width)
    index_bits = np.uint64(MAX_SLICE_ROWS.bit_length())
    keys, weights = unique_counts(
        sizes_to_segment_ids(sizes).astype(np.uint64) << (64 - index_bits)
        | hashes >> index_bits
    )
    return (keys >> (64 - index_bits)).view(np.int64), keys << index_bits, weights


def rare_shingle_buckets(
    texts: DataFrame, width: int, threshold: float, max_doc_freq: int
) -> DataFrame:
    """Assign each `node` to `bucket`s by its `text`, so that any pair meeting the similarity threshold shares one.

    Uses prefix filtering (Bayardo et al., 2007). With shingles ordered from rare to common, at least a `threshold`
    fraction of each text in such a pair lies at or after their first shared shingle. A text with enough unique content
    alongside a common passage therefore gets no bucket. Shingles that group the same texts are merged into one bucket,
    and all shingles that occur in more than `max_doc_freq` texts map to the null bucket.
    """
    texts = texts.select("node", "text")
    tree = MergeTree.over(texts, limit=max_doc_freq + 1, layout=_LAYOUT)

    def build_requests(block: pa.Table) -> Columns:
        return KeyBatch(_block_shingles(block, width)[1][:, None], tree).questions(
            block["sender"][0].as_py()
        )

    def build_prefix_entries(block: pa.Table, responses: pa.Table) -> Columns:
        nodes, hashes, weights = _block_shingles(block, width)
        doc_freqs = KeyBatch(hashes[:, None], tree).counts(responses)
        order = np.lexsort((hashes, doc_freqs, nodes))
        nodes = nodes[order]
        hashes = hashes[order].view(np.int64)
        weights = weights[order]
        doc_freqs = doc_freqs[order]
        distinct_counts = unique_counts(nodes)[1]
        sizes = segment_sums(weights, sizes_to_offsets(distinct_counts))
        suffix_weights = (
            np.repeat(np.cumsum(sizes), distinct_counts)
            - sizes_to_offsets(weights)[:-1]
        )
        in_prefix = suffix_weights / np.repeat(sizes, distinct_counts) >= threshold
        is_rare = in_prefix & (doc_freqs > 1) & (doc_freqs <= max_doc_freq)
        null_bucket_nodes = np.unique(nodes[in_prefix & (doc_freqs > max_doc_freq)])
        buckets = pa.concat_arrays(
            [pa.array(hashes[is_rare]), pa.nulls(len(null_bucket_nodes), pa.int64())]
        )
        return {
            "node": np.concatenate([nodes[is_rare], null_bucket_nodes]),
            "bucket": buckets,
        }

    doc_freq_responses = tree.answered(
        tree.map_blocks(texts, build_requests, REQUEST_SCHEMA), exact_counts
    )
    entries = tree.map_blocks(
        texts, build_prefix_entries, "node long, bucket long", doc_freq_responses
    )
    groups = entries.groupBy("bucket", when(isnull("bucket"), col("node")))
    groups = groups.agg(sort_array(collect_list("node")).alias("nodes")).where(
        "size(nodes) > 1 OR bucket IS NULL"
    )
    groups = groups.select(
        "nodes", when(isnotnull("bucket"), xxhash64("nodes")).alias("bucket")
    ).distinct()
    return groups.select(explode("nodes").alias("node"), "bucket")


def _block_shingles(block: pa.Table, width: int) -> list[np.ndarray]:
    """Compute `weighted_shingles` for a block of any size, replacing each text index with the text's `node`."""
    results = []
    for batch_slice in slice_text_batch(block.combine_chunks().to_batches()[0]):
        text_indices, hashes, weights = weighted_shingles(batch_slice["text"], width)
        results.append((batch_slice["node"].to_numpy()[text_indices], hashes, weights))
    return [np.concatenate(column) for column in zip(*results)]


class ShingleMultisets:
    """Shingle multisets, represented as sets by numbering each shingle's occurrences within its text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, width: int):
        self._sizes, hashes = hash_shingles(texts, width)
        self._starts = sizes_to_offsets(self._sizes)[:-1]
        hashes = np.concatenate(
            [np.sort(text_hashes) for text_hashes in np.split(hashes, self._starts[1:])]
        )
        is_first = np.append(True, hashes[1:] != hashes[:-1])
        is_first[self._starts] = True
        occurrence_indices = concat_ranges(
            0, np.diff(np.flatnonzero(is_first), append=len(hashes))
        )
        members = pa.array(combined(hashes, occurrence_indices)).dictionary_encode()
        self._members = members.indices.to_numpy()
        self._marked = np.zeros(len(members.dictionary), bool)

    def similarities(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the weighted Jaccard similarity between the multiset at `index` and each one at `other_indices`."""
        members = self._members[self._starts[index] :][: self._sizes[index]]
        other_sizes = self._sizes[other_indices]
        self._marked[members] = True
        overlaps = segment_sums(
            self._marked[
                self._members[concat_ranges(self._starts[other_indices], other_sizes)]
            ],
            sizes_to_offsets(other_sizes),
        )
        self._marked[members] = False
        return overlaps / (len(members) + other_sizes - overlaps)

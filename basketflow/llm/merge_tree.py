"""Count hash occurrences across all blocks of a corpus and return to each block the counts of its own hashes.

One row per hash would be several times larger than the texts. Instead, hashes are shuffled as sorted, compressed runs,
with one request per hash range, and responses carry counts capped at a small limit. If every block wrote to every
range, the runs would shrink to single hashes as the corpus grows. Each sender therefore writes to a bounded number of
wide ranges, where relays merge the runs of many senders and forward requests to narrower ranges.

A sender emits each hash at most `limit` times, so even one that makes up a third of the corpus is not a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from basketflow.llm.arrays import sizes_to_offsets, unique_counts
from basketflow.llm.tasks import (
    Columns,
    to_column_dict,
    map_cogroups,
    map_groups,
    to_schema_ddl,
)
from basketflow.operators.joins import get_parallelism

REQUEST_SCHEMA = "sender int, shard int, size long, keys binary"


@dataclass(frozen=True)
class BlockLayout:
    """Target bytes of text per block and per hash shard, and the maximum number of requests per task."""

    block_bytes: int = 8 << 20
    shard_bytes: int = 16 << 20
    fan_out: int = 4096


@dataclass(frozen=True)
class MergeTree:
    """Aggregation tree defined by its block count, its shard count per level (first to last) and the `limit` on counts."""

    block_count: int
    shard_counts: tuple[int, ...]
    limit: int

    @classmethod
    def over(
        cls, texts: DataFrame, limit: int, layout: BlockLayout = BlockLayout()
    ) -> MergeTree:
        """Build the shallowest tree for the measured size of the `text` column, with at least one block and shard per core."""
        total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
        num_cores = texts.sparkSession.sparkContext.defaultParallelism
        num_blocks, num_shards = (
            max(num_cores, math.ceil(total_bytes / target_bytes))
            for target_bytes in (layout.block_bytes, layout.shard_bytes)
        )
        num_levels = max(1, math.ceil(math.log(num_shards, layout.fan_out)))
        return cls(
            num_blocks,
            tuple(
                math.ceil(num_shards ** (1 / num_levels)) ** level
                for level in range(1, num_levels + 1)
            ),
            limit,
        )

    def map_blocks(
        self,
        texts: DataFrame,
        func: Callable[..., Columns],
        schema: str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `func` to each block of `texts`, identified by `sender`, cogrouped with its `responses` if given.

        All calls within one query plan reuse the same shuffle of the texts.
        """
        keyed_texts = texts.withColumn(
            "sender", pmod(F.hash(*texts.columns), lit(self.block_count))
        )
        blocks = _partition_round_robin(keyed_texts, "sender", self.block_count)
        if responses is None:
            return map_groups(blocks, ["sender"], func, schema)
        return map_cogroups(
            blocks,
            _partition_round_robin(responses, "sender", self.block_count),
            ["sender"],
            func,
            schema,
        )

    def answered(
        self,
        requests: DataFrame,
        count_keys: Callable[[np.ndarray], np.ndarray],
        level: int = 0,
    ) -> DataFrame:
        """Return the requests with `keys` replaced by `counts`. `count_keys` is called with all the keys of a shard."""
        schema = f"{to_schema_ddl(requests.drop('keys'))}, counts binary"

        def count_shard(group: pa.Table) -> Columns:
            return _build_responses(
                group, np.minimum(count_keys(_unpack_request_keys(group)), self.limit)
            )

        if level + 1 == len(self.shard_counts):
            return map_groups(
                _partition_round_robin(requests, "shard", self.shard_counts[level]),
                ["shard"],
                count_shard,
                schema,
            )

        def forward_requests(group: pa.Table) -> Columns:
            return KeyBatch(_unpack_request_keys(group), self).questions(
                group["relay"][0].as_py(), level + 1
            )

        def route_responses(group: pa.Table, responses: pa.Table) -> Columns:
            return _build_responses(
                group, KeyBatch(_unpack_request_keys(group), self).counts(responses)
            )

        relays_per_shard = math.ceil(self.block_count / self.shard_counts[level])
        relay_requests = requests.withColumn(
            "relay", col("shard") * relays_per_shard + col("sender") % relays_per_shard
        )
        responses = self.answered(
            map_groups(relay_requests, ["relay"], forward_requests, REQUEST_SCHEMA),
            count_keys,
            level + 1,
        )
        return map_cogroups(
            relay_requests,
            responses.withColumnRenamed("sender", "relay"),
            ["relay"],
            route_responses,
            schema,
        )


class KeyBatch:
    """One sender's keys, each a row of 64-bit hashes. `order` sorts them, and `is_sent` marks the sorted keys to send."""

    def __init__(self, keys: np.ndarray, tree: MergeTree):
        self.order = _argsort_keys(keys)
        self._sorted, self._tree = keys[self.order], tree
        self.is_sent = np.ones(len(keys), bool)
        self.is_sent[tree.limit :] = (
            self._sorted[tree.limit :] != self._sorted[: -tree.limit]
        ).any(axis=1)

    def questions(self, sender: int, level: int = 0, **metadata: np.ndarray) -> Columns:
        """Build one request per non-empty shard. `metadata`, one integer per sorted key, is echoed in the response."""
        shard_count = np.uint64(self._tree.shard_counts[level])
        shards, counts = unique_counts(
            (self._sorted[:, 0] >> np.uint64(32)) * shard_count >> np.uint64(32)
        )
        shard_slices = [
            slice(end - count, end) for end, count in zip(np.cumsum(counts), counts)
        ]
        runs = [
            self._sorted[shard_slice][self.is_sent[shard_slice]]
            for shard_slice in shard_slices
        ]
        return {
            "sender": np.full(len(shards), sender, np.int32),
            "shard": shards.astype(np.int32),
            "size": [len(run) for run in runs],
            "keys": [
                _compress_rows(np.diff(run, axis=0, prepend=np.uint64(0)))
                for run in runs
            ],
            **{
                name: [
                    _compress_rows(values[shard_slice, None])
                    for shard_slice in shard_slices
                ]
                for name, values in metadata.items()
            },
        }

    def counts(self, responses: pa.Table) -> np.ndarray:
        """Return each key's count in the original key order, given the responses to all of this batch's requests."""
        counts = np.empty(len(self.order), np.int64)
        counts[self.order] = unpack_responses(responses.sort_by("shard"), "counts")[
            np.cumsum(self.is_sent) - 1
        ]
        return counts


def exact_counts(keys: np.ndarray) -> np.ndarray:
    """Return the number of times each key occurs in the shard."""
    order = _argsort_keys(keys)
    group_ids = sizes_to_offsets((keys[order[1:]] != keys[order[:-1]]).any(axis=1))
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.bincount(group_ids)[group_ids]
    return counts


def unpack_responses(responses: pa.Table, column: str) -> np.ndarray:
    """Decompress and concatenate a response column: either the `counts` of the sent keys or a metadata column."""
    runs = (
        _decompress_rows(value, lanes=1).ravel()
        for value in responses[column].to_pylist()
    )
    return np.concatenate([np.zeros(0, np.uint64), *runs]).view(np.int64)


def _partition_round_robin(df: DataFrame, id_col: str, num_groups: int) -> DataFrame:
    """Assign large groups to partitions round-robin by `id_col`. Hash partitioning would leave the tasks skewed."""
    return df.repartitionById(
        min(num_groups, get_parallelism(df.sparkSession)), col(id_col)
    )


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    return np.argsort(keys[:, 0]) if keys.shape[1] == 1 else np.lexsort(keys.T[::-1])


def _unpack_request_keys(requests: pa.Table) -> np.ndarray:
    runs = requests["keys"].to_pylist()
    lanes = zstandard.frame_content_size(runs[0]) // (8 * requests["size"][0].as_py())
    return np.concatenate(
        [np.cumsum(_decompress_rows(run, lanes), axis=0) for run in runs]
    )


def _build_responses(requests: pa.Table, counts: np.ndarray) -> Columns:
    runs = np.split(counts, sizes_to_offsets(requests["size"].to_numpy())[1:-1])
    return {
        **to_column_dict(requests),
        "counts": [_compress_rows(run[:, None]) for run in runs],
    }


def _compress_rows(rows: np.ndarray) -> bytes:
    """Compress rows of 64-bit integers with zstd, after a byte shuffle that groups bytes of equal significance."""
    return zstandard.compress(
        np.ascontiguousarray(rows, "<u8").view(np.uint8).T.tobytes(), 1
    )


def _decompress_rows(compressed: bytes, lanes: int) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(8 * lanes, -1)
        .T.copy()
        .view("<u8")
    )

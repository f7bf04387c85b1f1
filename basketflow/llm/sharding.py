"""Shard assignment using hierarchical weighted rendezvous hashing.

A key is routed from region to rack to shard. At each level, every child gets an exponentially distributed score from
the key's hash, divided by the child's total capacity, and the lowest score wins (Weil et al., 2006). For a given key, a
child's score depends only on its own name and capacity, so a layout change moves keys only into or out of the subtrees
whose capacity changed.

A shard's weight may be below its capacity. It then rejects the corresponding share of its keys, which are retried with
a new draw added to the region's score. Raising a shard's weight within its capacity therefore moves keys only to that
shard.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from basketflow.llm.arrays import combined, hash_to_exponential, hash_to_uniform
from basketflow.llm.tasks import (
    make_arrow_udf,
    materialize_for_lookup,
    unpack_row_struct,
)
from basketflow.operators.joins import skew_aware_join
from basketflow.sources.scratch import scratch_table

_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A shard that receives keys in proportion to its `weight`, which can grow in place up to `capacity`."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    capacity: float = 1.0


@dataclass(frozen=True)
class HashTree:
    """A node in the shard hierarchy: the root, a region, a rack or a shard."""

    salt: int
    capacity: float
    children: tuple[HashTree, ...] = ()
    shard: Shard | None = None

    @classmethod
    def of(cls, shards: Iterable[Shard]) -> HashTree:
        """Build a tree from `shards`. Their order does not matter."""
        shards = sorted(shards, key=attrgetter(*_LEVELS))
        if len({shard.number for shard in shards}) < len(shards):
            raise ValueError("shard numbers must be unique")
        if not all(
            0 <= shard.weight <= shard.capacity and shard.capacity > 0
            for shard in shards
        ):
            raise ValueError(
                "a shard needs a positive capacity, and a weight between 0 and that"
            )
        if not any(shard.weight for shard in shards):
            raise ValueError("at least one shard needs a weight")
        return cls._subtree(shards, ())

    @classmethod
    def even(
        cls, shard_count: int, shards_per_rack: int = 5, racks_per_region: int = 4
    ) -> HashTree:
        """Build a tree of equal shards, filling racks and regions in order. Adding a shard moves keys only to it."""
        shards_per_region = shards_per_rack * racks_per_region
        return cls.of(
            Shard(
                index,
                f"region-{index // shards_per_region}",
                f"rack-{index // shards_per_rack}",
                int(index < shard_count),
            )
            for index in range(
                math.ceil(shard_count / shards_per_region) * shards_per_region
            )
        )

    @classmethod
    def _subtree(cls, shards: Sequence[Shard], path: tuple) -> HashTree:
        salt = int.from_bytes(
            hashlib.blake2b(repr(path).encode(), digest_size=8).digest()
        )
        capacity = sum(shard.capacity for shard in shards)
        if len(path) == len(_LEVELS):
            return cls(salt, capacity, shard=shards[0])
        child_groups = groupby(shards, attrgetter(_LEVELS[len(path)]))
        return cls(
            salt,
            capacity,
            tuple(
                cls._subtree(list(group), (*path, name)) for name, group in child_groups
            ),
        )

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard number for each unsigned 64-bit key."""
        shards = np.full(len(keys), -1, np.int32)
        hashes, scores = self._race(keys)
        unassigned = np.arange(len(keys))
        while len(unassigned):
            best_regions = scores[unassigned].argmin(axis=1)
            for index, region in enumerate(self.children):
                selected = unassigned[best_regions == index]
                shards[selected] = region._descend(hashes[selected, index])
                hashes[selected, index] = combined(hashes[selected, index], region.salt)
                scores[selected, index] += (
                    hash_to_exponential(hashes[selected, index]) / region.capacity
                )
            unassigned = unassigned[shards[unassigned] < 0]
        return shards

    def _descend(self, keys: np.ndarray) -> np.ndarray:
        """Route each key to a shard in this subtree and return its number, or -1 if the shard rejects the key."""
        if self.shard:
            accepted = (
                hash_to_uniform(combined(keys, self.salt ^ 1)) * self.capacity
                < self.shard.weight
            )
            return np.where(accepted, self.shard.number, -1)
        shards = np.empty(len(keys), np.int32)
        best_children = self._race(keys)[1].argmin(axis=1)
        for index, child in enumerate(self.children):
            shards[best_children == index] = child._descend(
                keys[best_children == index]
            )
        return shards

    def _race(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the salted hashes and rendezvous scores, with one row per key and one column per child."""
        hashes = combined(
            keys[:, None], np.array([child.salt for child in self.children], np.uint64)
        )
        return hashes, hash_to_exponential(hashes) / [
            child.capacity for child in self.children
        ]


def with_shard(
    df: DataFrame, tree: HashTree, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add or replace the column `name` with the shard of each row's `key`, without a shuffle.

    The assignment depends only on the key and the tree, so equal keys share a shard. Null is treated as a regular key.
    """

    def hashes_to_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(tree.place(hashes.to_numpy().view(np.uint64)))

    shard_udf = make_arrow_udf(df.sparkSession, hashes_to_shards, "int")
    return df.withColumn(name, shard_udf(xxhash64(col(key).cast("string"))))


def assign_shards(df: DataFrame, tree: HashTree, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and `slot`, its zero-based position in the shard by ascending key, with nulls first.

    Duplicate keys and rows each get their own slot, with ties broken by a row hash. Texts of any length, or null, pass
    through unchanged. Existing `shard` and `slot` columns are replaced, and empty input gives empty output.

    The rows are sorted once into balanced range partitions, so no task has to hold a whole shard. A row's slot is its
    position among its shard's rows in the partition plus that shard's row count in earlier partitions.
    """
    row_struct = struct("*")
    packed = df.select(
        col(key).alias("key"),
        xxhash64(to_json(row_struct)).alias("tie"),
        row_struct.alias("row"),
    )
    sorted_df = with_shard(packed, tree, "key").orderBy("shard", "key", "tie")
    position_cols = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    sorted_df = scratch_table(sorted_df.withColumns(position_cols).drop("key", "tie"))

    partition_stats = sorted_df.groupBy("shard", "range").agg(
        F.min("place").alias("first"), count("*").alias("rows")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("rows")
    offsets = materialize_for_lookup(
        partition_stats.select(
            "shard", "range", (preceding_rows - col("first")).alias("shift")
        )
    )
    return unpack_row_struct(
        skew_aware_join(sorted_df, offsets, ["shard", "range"]),
        shard=col("shard"),
        slot=expr("place + shift"),
    )


def write_shards(df: DataFrame, tree: HashTree, path: str, key: str = "doc_id") -> None:
    """Write the rows and their slots as Parquet to a new directory, partitioned into `shard=N` subdirectories."""
    assign_shards(df, tree, key).sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def find_moved_rows(
    df: DataFrame, old_tree: HashTree, new_tree: HashTree, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that change shard between two layouts, with their `shard` and `new_shard`, without a shuffle."""
    return with_shard(with_shard(df, old_tree, key), new_tree, key, "new_shard").where(
        "shard <> new_shard"
    )

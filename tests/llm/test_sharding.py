"""Tests for hash tree load balancing, key movement on resharding, and slot assignment."""

import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from basketflow.llm.queries import document_shards
from basketflow.llm.sharding import (
    HashTree,
    Shard,
    assign_shards,
    find_moved_rows,
    write_shards,
)
from tests.llm.corpora import DOCUMENT_SCHEMA
from tests.support import assert_same_rows, collect_rows

KEYS = np.random.default_rng(0).integers(1 << 63, size=60_000).astype(np.uint64)
LAYOUT = [
    Shard(number, f"region {number // 4}", f"rack {number // 2}", 1 + number % 3, 3)
    for number in range(12)
]


def test_shard_sizes_are_proportional_to_weights():
    weights = np.array([shard.weight for shard in LAYOUT])
    assert np.bincount(HashTree.of(LAYOUT).place(KEYS)) / len(KEYS) == pytest.approx(
        weights / weights.sum(), rel=0.07
    )


@pytest.mark.parametrize("count", [1, 4, 5, 19, 20, 40, 41, 47])
def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(count):
    before = HashTree.even(count).place(KEYS)
    after = HashTree.even(count + 1).place(KEYS)
    assert set(before) == set(range(count)) and set(after[before != after]) == {count}
    assert np.mean(before != after) == pytest.approx(1 / (count + 1), rel=0.1)


def test_capacity_change_moves_keys_only_into_expanded_subtrees():
    before = HashTree.of(LAYOUT).place(KEYS)
    after = HashTree.of(
        [*LAYOUT[:0:-1], replace(LAYOUT[0], weight=9, capacity=9)]
    ).place(KEYS)
    in_other_region = before >= 4
    assert (before != after).any() and (
        after[in_other_region & (before != after)] < 4
    ).all()

    full_shards = [replace(shard, weight=3) for shard in LAYOUT]
    before, after = (
        HashTree.of(shards).place(KEYS)
        for shards in (full_shards, [*full_shards, Shard(12, "region 0", "rack 0")])
    )
    assert set(after[(before < 4) & (before != after)]) <= {0, 1, 12}
    assert set(after[(before < 2) & (before != after)]) == {12}


@pytest.mark.parametrize(
    "shards",
    [[], [LAYOUT[0]] * 2, *([replace(LAYOUT[0], weight=weight)] for weight in (0, 4))],
)
def test_rejects_invalid_layout(shards):
    with pytest.raises(ValueError):
        HashTree.of(shards)


def test_slots_are_contiguous_with_edge_cases_hot_key_and_column_collisions(
    frame, many_partitions
):
    rows = (
        [(key, "text") for key in range(600)]
        + [(7, "text")] * 300
        + [(None, None), (None, ""), (8, "x" * 10**6)]
    )
    docs_df = frame(DOCUMENT_SCHEMA, rows).selectExpr(
        "*", "'old' AS shard", "1 AS key", "2 AS row", "3 AS _run"
    )
    sharded_df = assign_shards(docs_df, HashTree.even(6))
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for doc_id, shard, slot in collect_rows(
        sharded_df.select("doc_id", "shard", "slot")
    ):
        slots_by_shard[shard].append(slot)
        shards_by_doc[doc_id].add(shard)
    assert sum(map(len, slots_by_shard.values())) == len(rows) and all(
        len(shards) == 1 for shards in shards_by_doc.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert collect_rows(assign_shards(docs_df.limit(0), HashTree.even(6))) == []


def test_applying_moves_to_written_shards_matches_new_layout(spark, frame, tmp_path):
    docs_df, old_tree, new_tree = frame(
        DOCUMENT_SCHEMA, [(key, f"text {key}") for key in range(200)]
    ), *map(HashTree.even, (3, 4))
    write_shards(docs_df, old_tree, str(tmp_path / "shards"))
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select(*docs_df.columns), docs_df)

    shard_by_doc = dict(collect_rows(written_df.select("doc_id", "shard")))
    moves = dict(
        collect_rows(
            find_moved_rows(written_df, old_tree, new_tree).select(
                "doc_id", "new_shard"
            )
        )
    )
    assert set(moves.values()) == {3}
    assert shard_by_doc | moves == dict(
        collect_rows(assign_shards(docs_df, new_tree).select("doc_id", "shard"))
    )


def test_query_returns_shard_metadata_for_every_document(spark, sample_tables):
    folder = str(sample_tables / "sf0.01")
    texts = dict(
        collect_rows(
            spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
        )
    )
    for doc_id, size, checksum, strategy, shard, _, new_shard in collect_rows(
        document_shards(spark, folder)
    ):
        data = texts.pop(doc_id).encode()
        assert (size, checksum, strategy) == (len(data) + 16, zlib.crc32(data), "key")
        assert 0 <= shard < 40 and new_shard in (shard, 40)
    assert not texts

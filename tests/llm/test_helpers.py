"""Tests for the word hashing, batching, broadcast, sampling and connected components helpers."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from basketflow.llm.components import EDGE_SCHEMA, connected_components
from basketflow.llm.sampling import bounded_sample
from basketflow.llm.tasks import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    MAX_BROADCAST_BYTES,
    MAX_SLICE_ROWS,
    broadcast_if_small,
    map_batches,
    slice_text_batch,
)
from basketflow.llm.words import Words
from tests.llm.corpora import connected_component_labels, split_words
from tests.support import assert_same_rows, collect_rows


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab \t\n\x0b\x1c\xa0\x00é😀", max_size=60), max_size=6
    ),
    st.integers(1, 7),
)
def test_window_hashes_match_iff_words_match(texts, window_size):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    assert words.joined(np.ones(len(words.starts), bool)).to_pylist() == [
        " ".join(doc_words) for doc_words in expected
    ]
    windows = [
        tuple(doc_words[start : start + window_size])
        for doc_words in expected
        for start in range(len(doc_words) - window_size + 1)
    ]
    hashes = words.window_hashes(window_size).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" * size for size in range(1, 42)
    ]
    assert len(set(Words.of(pa.array(variants)).hashes().tolist())) == len(variants)


def test_slices_cover_all_rows_within_row_limit():
    batch = pa.record_batch({"text": [""] * 20_000 + ["x" * 2_000_000, None, "y"]})
    sizes = [len(batch_slice) for batch_slice in slice_text_batch(batch)]
    assert sum(sizes) == len(batch) and max(sizes) <= MAX_SLICE_ROWS


def test_map_batches_limits_batch_size_unless_overridden(spark, configure):
    df = spark.range(1000, numPartitions=1).selectExpr("repeat('x', 10000) AS text")

    def get_max_batch_bytes():
        return max(
            collect_rows(
                map_batches(df, lambda batch: [{"bytes": [batch.nbytes]}], "bytes long")
            )
        )[0]

    assert get_max_batch_bytes() < 1.1 * BATCH_BYTES
    configure({BATCH_BYTES_SETTING: "64m"})
    assert get_max_batch_bytes() > 10_000_000


def test_broadcasts_only_small_tables(spark):
    df = spark.range(1)
    assert broadcast_if_small(df, MAX_BROADCAST_BYTES + 1) is df
    assert broadcast_if_small(df, MAX_BROADCAST_BYTES) is not df


def test_bounded_sample_keeps_lowest_hashes_per_group_of_any_size(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id < 5, NULL, 'hot') AS key", "xxhash64(id) AS luck"
    )
    rows_by_hash = sorted(collect_rows(df), key=lambda row: row[2])
    assert_same_rows(bounded_sample(df, col("luck"), 20), rows_by_hash[:20])
    expected = [row for row in rows_by_hash if row[1]][:20] + [
        row for row in rows_by_hash if not row[1]
    ]
    assert_same_rows(bounded_sample(df, col("luck"), 20, by=["key"]), expected)


def test_connected_components_with_edges_split_across_tasks(frame):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 700) for leaf in range(500, 900)),
        (1000, 1001),
        (1001, 1000),
        (7, 7),
    ]
    expected = connected_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(
        collect_rows(
            connected_components(frame(EDGE_SCHEMA, edges), links_per_task=250)
        )
    )
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }

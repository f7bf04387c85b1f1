"""Tests for BagMinHash signatures and near-duplicate clustering, checked against brute-force comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, isnull, sort_array

from basketflow.llm.arrays import combined
from basketflow.llm.bag_minhash import compute_signatures
from basketflow.llm.minhash_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from basketflow.llm.shingles import rare_shingle_buckets
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    generate_words,
    count_shingles,
    connected_component_labels,
    weighted_jaccard,
)
from tests.support import assert_same_rows, collect_rows


def signatures_of(bags: list[dict[int, int]], signature_size: int) -> np.ndarray:
    bag_indices, elements, weights = np.array(
        [(i, *entry) for i, bag in enumerate(bags) for entry in bag.items()]
    ).T
    return compute_signatures(
        bag_indices, combined(elements.astype(np.uint64), 0), weights, signature_size
    )


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 1}, {1: 7, 3: 2}),
        ({1: 100_000, 2: 9}, {1: 70_001}),
        (
            dict.fromkeys(range(900), 1),
            {element: 1 + element % 3 for element in range(200, 1000)},
        ),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(left, right):
    left_signature, right_signature = signatures_of([left, right], 20_000)
    assert np.mean(left_signature == right_signature) == pytest.approx(
        weighted_jaccard(Counter(left), Counter(right)), abs=0.015
    )


def test_signature_is_independent_of_other_bags():
    bag = {4: 2, 5: 1}
    assert (
        signatures_of([bag], 64)[0]
        == signatures_of([dict.fromkeys(range(500), 3), bag], 64)[1]
    ).all()


@pytest.mark.parametrize(
    "settings",
    [MinHashSettings(crowd=3), MinHashSettings(crowd=1000, tile_shingles=12_000)],
)
def test_clusters_match_brute_force_regardless_of_partitioning(frame, settings):
    texts = [
        replace_random_words(generate_words(1, 200), 1 + seed % 7, seed)
        for seed in range(1, 150)
    ]
    chain = [generate_words(2, 150)]
    for seed in range(1, 25):
        chain.append(replace_random_words(chain[-1], 2, seed))
    texts += (
        chain
        + [generate_words(3, 60) + generate_words(seed, 25) for seed in range(100, 160)]
        + [generate_words(4, 30)] * 5
    )
    # These have identical shingle sets, but only the last two are similar as multisets.
    texts += [generate_words(5, 10) * repeats for repeats in (2, 20, 22)]
    texts = [" ".join(words) for words in texts]

    bags = [count_shingles(text) for text in texts]
    edges = [
        pair
        for pair in combinations(range(len(bags)), 2)
        if weighted_jaccard(*(bags[i] for i in pair)) >= 0.8
    ]
    cluster_ids = connected_component_labels(range(len(texts)), edges)
    cluster_sizes = Counter(cluster_ids.values())
    result_df = find_duplicate_clusters(
        frame(DOCUMENT_SCHEMA, enumerate(texts)), settings
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, cluster_id, cluster_sizes[cluster_id], doc_id == cluster_id)
            for doc_id, cluster_id in cluster_ids.items()
        ],
    )


def test_shared_boilerplate_buckets_only_near_duplicate_candidates(frame):
    boilerplate = generate_words(1, 80)
    texts = [boilerplate + generate_words(seed, 30) for seed in range(100, 400)]
    texts += [
        replace_random_words(texts[0], 1, 1),
        boilerplate + ["one"],
        boilerplate + ["two"],
    ]
    result_df = rare_shingle_buckets(
        frame("node long, text string", enumerate(map(" ".join, texts))), 5, 0.8, 10
    )
    buckets_df = result_df.groupBy("bucket").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert_same_rows(
        buckets_df.select(isnull("bucket"), "nodes"),
        [(False, [0, 300]), (True, [301, 302])],
    )


def test_handles_edge_cases_and_column_name_collisions(frame):
    long_doc_words = generate_words(6, 150_000)
    # These two share 8 of 10 shingles, which is exactly the threshold.
    threshold_pair = generate_words(7, 14), generate_words(7, 14)[:12]
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "a b"),
        (6, "a\tb"),
        (7, "b a"),
        (8, "same"),
        (8, "same"),
    ]
    rows += [
        (8, "other"),
        (None, "no id"),
        (None, "no id"),
        (9, " ".join(long_doc_words)),
        (10, " ".join(replace_random_words(long_doc_words, 99, 1))),
    ]
    rows += [(11, " ".join(threshold_pair[0])), (12, " ".join(threshold_pair[1]))]
    docs = frame(DOCUMENT_SCHEMA, rows).selectExpr(
        "*", "1 AS digest", "2 AS row", "3 AS class_id"
    )

    cluster_ids = [1, 2, 3, 3, 5, 5, 7, 8, 8, 8, None, None, 9, 9, 11, 11]
    assert_same_rows(
        find_duplicate_clusters(docs).select("doc_id", "class_id"),
        zip((row[0] for row in rows), cluster_ids),
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        [(*rows[i], 1, 2, 3) for i in (0, 1, 2, 4, 6, 7, 9, 10, 12, 14)],
    )


def test_handles_empty_input(frame):
    assert collect_rows(find_duplicate_clusters(frame(DOCUMENT_SCHEMA, []))) == []

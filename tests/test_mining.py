"""Tests of the mining operators against brute force, using small blocks and many partitions to cover every path."""

import random
import unicodedata
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from basketflow.mining import network, tallies
from basketflow.mining.baskets import OVERSIZED_BLOCK_THRESHOLD, Baskets
from basketflow.mining.rules import mine_rules
from basketflow.mining.similarity import (
    find_duplicate_products,
    find_similar_items_by_buyers,
)
from basketflow.mining.suggestions import RuleIndex
from basketflow.mining.vocabulary import Vocabulary
from basketflow.operators.joins import union_all
from basketflow.queries import patterns, streams
from basketflow.queries.rules import association_rules, incremental_rule_refresh
from basketflow.sources.scratch import scratch_table
from tests import odd_tables
from tests.support import assert_same_rows, run_sql_definition, collect_rows

LINES_SCHEMA = "shop int, order_id bigint, item bigint"


def random_baskets(
    seed: int, large: tuple[int, ...] = (90, 70, 15)
) -> dict[tuple[int, int], set[int]]:
    """Generate baskets keyed by (shop, order ID). Each shop gets one per size in `large`, plus many small ones."""
    rng = random.Random(seed)
    sizes = [*large, *(rng.randint(1, 5) for _ in range(150))]
    return {
        (shop, order_id): set(rng.sample(range(100), size))
        for shop in (1, 2)
        for order_id, size in enumerate(sizes)
    }


def baskets_to_lines(baskets) -> list[tuple]:
    return [(*key, item) for key, items in baskets.items() for item in items] * 2


def count_pairs(baskets) -> Counter:
    return Counter(
        (shop, *pair)
        for (shop, _), items in baskets.items()
        for pair in combinations(sorted(items), 2)
    )


def test_counts_are_exact_when_baskets_are_split_into_blocks(frame, many_partitions):
    basket_items = random_baskets(1)
    baskets = Baskets.of(
        frame(LINES_SCHEMA, baskets_to_lines(basket_items)), by=["shop"], block_size=4
    )
    assert baskets.most_blocks >= OVERSIZED_BLOCK_THRESHOLD
    assert baskets.blocks.agg(F.max(F.size("items"))).first()[0] < 20
    for min_count in (1, 2, 3):
        expected = [
            (*pair, count)
            for pair, count in count_pairs(basket_items).items()
            if count >= min_count
        ]
        assert_same_rows(baskets.pair_counts(min_count), expected)
    multi_item_baskets = {
        key: items for key, items in basket_items.items() if len(items) > 1
    }
    assert_same_rows(
        baskets.multi_item().totals(),
        Counter(shop for shop, _ in multi_item_baskets).items(),
    )
    item_counts = Counter(
        (shop, item)
        for (shop, _), items in multi_item_baskets.items()
        for item in items
    )
    assert_same_rows(
        baskets.multi_item().item_counts(),
        [(*key, count) for key, count in item_counts.items()],
    )


def test_candidate_pair_counts_include_oversized_baskets(frame):
    basket_items = random_baskets(2)
    candidate_pairs = [
        (shop, *pair) for shop in (1, 2, 3) for pair in combinations(range(30), 2)
    ]
    baskets = Baskets.of(
        frame(LINES_SCHEMA, baskets_to_lines(basket_items)), by=["shop"], block_size=4
    )
    expected_counts = count_pairs(basket_items)
    counts_df = baskets.with_pair_counts(
        frame("shop int, item_a bigint, item_b bigint", candidate_pairs)
    )
    assert_same_rows(
        counts_df, [(*pair, expected_counts[pair]) for pair in candidate_pairs]
    )


def test_order_containing_entire_catalogue_avoids_pair_explosion(spark):
    oversized_order_df = spark.range(300_000).selectExpr("0L AS order_id", "id AS item")
    small_orders_df = spark.range(100).selectExpr(
        "1 + id DIV 2 AS order_id", "id AS item"
    )
    rules_df = mine_rules(Baskets.of(oversized_order_df.union(small_orders_df)))
    expected = [(item, item ^ 1, 2) for item in range(100)]
    assert_same_rows(
        rules_df.select("antecedent", "consequent", "pair_count"), expected
    )


def test_oversized_baskets_generate_pairs_only_for_shared_items(spark, monkeypatch):
    pair_dfs, original_pairs = [], Baskets.pairs
    monkeypatch.setattr(
        Baskets,
        "pairs",
        lambda self: pair_dfs.append(original_pairs(self)) or pair_dfs[-1],
    )
    overlapping_orders_df = spark.range(12_000).selectExpr(
        "id DIV 4000 AS order_id", "id - 10 * (id DIV 4000) AS item"
    )
    assert Baskets.of(overlapping_orders_df).pair_counts(2).count() == 2 * 45
    assert sum(df.count() for df in pair_dfs) == 45 + 190 + 45


def test_rule_jobs_are_exact_with_three_oversized_orders(spark, pool, tmp_path):
    size = 100_000
    baskets = {
        order_id: [0, 1, *range(order_id * size, (order_id + 1) * size - 2)]
        for order_id in (1, 2, 3)
    }
    baskets |= {4: [size, size + 1, 2 * size], 5: [2 * size + 1]}
    tables = {
        "produtos": [
            (item, str(item), None, None) for item in set().union(*baskets.values())
        ],
        "pedidos": [
            (order_id, 1, f"{order_id}/1/{2023 + order_id // 3}", None, "Entregue")
            for order_id in baskets
        ],
        "itens_pedido": [
            (order_id, item, None, None)
            for order_id, items in baskets.items()
            for item in items
        ],
    }
    folder = odd_tables.write(tmp_path, tables)
    jobs = (
        association_rules,
        streams.stream_association_rules,
        incremental_rule_refresh,
        patterns.next_order_rules,
    )
    batch_rules, stream_rules, incremental_rules, sequential_rules = pool.map(
        lambda job: collect_rows(job(spark, folder)), jobs
    )

    expected = [("0", "1", 3, 75.0, 100.0), ("1", "0", 3, 75.0, 100.0)]
    expected += [
        ("100000", "100001", 2, 50.0, 100.0),
        ("100001", "100000", 2, 50.0, 100.0),
    ]
    assert_same_rows(batch_rules, expected)
    assert_same_rows(stream_rules, expected)
    expected_first_year = [("2023", *pair, 2, 100.0, 100.0) for pair in ("01", "10")]
    assert_same_rows(
        incremental_rules, expected_first_year + [("2024", *rule) for rule in expected]
    )
    expected_transitions = [(*pair, 2) for pair in product("01", ["0", "1", "200000"])]
    expected_transitions += [("100000", "200001", 2), ("100001", "200001", 2)]
    assert_same_rows([rule[:3] for rule in sequential_rules], expected_transitions)


def test_incremental_counts_are_exact_at_any_min_support_as_baskets_become_oversized(
    frame, monkeypatch
):
    monkeypatch.setattr(tallies, "GIANT_SIZE", 45)
    schema = "order_id bigint, item bigint"
    rng = random.Random(9)
    lines = [
        (order_id, item)
        for (shop, order_id), items in random_baskets(9).items()
        if shop == 1
        for item in items
    ]
    rng.shuffle(lines)
    delta_dfs, loaded_lines = [], []
    for load_index in range(3):
        delta_dfs.append(
            tallies.compute_count_deltas(
                frame(schema, lines[load_index::3]), frame(schema, loaded_lines)
            )
        )
        loaded_lines += lines[load_index::3]
    totals_df = scratch_table(tallies.summed(union_all(delta_dfs)))
    assert {row.giant for row in totals_df.collect()} == {0, 1, None}
    baskets = Baskets.of(frame(schema, lines))
    for min_support in (1, 2, 3):
        assert_same_rows(
            tallies.rules_from_tallies(totals_df, min_support),
            mine_rules(baskets, min_support),
        )


def test_pairs_across_two_basket_sets(frame):
    left_items = random_baskets(3, large=(30,))
    right_items = random_baskets(4, large=(20, 20))
    left, right = (
        Baskets.of(
            frame(LINES_SCHEMA, baskets_to_lines(side)), by=["shop"], block_size=4
        )
        for side in (left_items, right_items)
    )
    expected = [
        (key[0], *pair)
        for key in left_items
        for pair in product(left_items[key], right_items[key])
    ]
    assert_same_rows(left.pairs_with(right), expected)


def test_pair_counts_across_two_basket_sets_are_exact_with_oversized_baskets(frame):
    left_items = random_baskets(3, large=(80, 70, 3))
    right_items = random_baskets(4, large=(75, 4, 60, 65))
    left, right = (
        Baskets.of(
            frame(LINES_SCHEMA, baskets_to_lines(side)), by=["shop"], block_size=4
        )
        for side in (left_items, right_items)
    )
    counts = Counter(
        (key[0], *pair)
        for key in left_items
        for pair in product(left_items[key], right_items[key])
    )
    assert_same_rows(
        left.pair_counts_with(right, 2),
        [(*pair, count) for pair, count in counts.items() if count > 1],
    )


def test_skewed_owner_requests_only_existing_pages_across_multiple_partitions(spark):
    rules_df = spark.range(50_000 * 7).selectExpr(
        "id DIV 7 AS antecedent", "id AS priority", "id % 7 AS place"
    )
    owned_df = spark.range(50_000, numPartitions=1).selectExpr(
        "1 AS owner", "id AS antecedent"
    )
    empty_suggestions_df = spark.range(0).selectExpr(
        "1 AS owner", "id AS rank", "id AS priority"
    )
    requests_df = RuleIndex(rules_df)._page_requests(
        owned_df, empty_suggestions_df, "owner", 10
    )
    partition_sizes = [
        count
        for _, count in collect_rows(requests_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) < 50_000 / 4


@pytest.mark.parametrize("k", [1, 5])
def test_suggestions_are_exact_at_any_page_depth(frame, many_partitions, k):
    rules_df = mine_rules(
        Baskets.of(
            frame(
                LINES_SCHEMA, baskets_to_lines(random_baskets(5, large=(60, 50)))
            ).where("shop = 1")
        )
    )
    items_by_owner = {
        order_id: items
        for (shop, order_id), items in random_baskets(
            6, large=(100, 97, 60, 20)
        ).items()
        if shop == 1
    }
    rules = collect_rows(
        rules_df.select("antecedent", "consequent", "pair_count", "antecedent_count")
    )
    expected = []
    for owner, items in items_by_owner.items():
        best_antecedents = {}
        for _, consequent, antecedent in sorted(
            (-Fraction(n, total), c, a) for a, c, n, total in rules if a in items
        ):
            if consequent not in items:
                best_antecedents.setdefault(consequent, antecedent)
        expected += [
            (owner, rank, *rule)
            for rank, rule in enumerate(list(best_antecedents.items())[:k], 1)
        ]
    owned_df = frame(
        "owner bigint, item bigint",
        [(owner, item) for owner, items in items_by_owner.items() for item in items],
    )
    assert_same_rows(
        RuleIndex.of(rules_df, page_size=2)
        .suggest(owned_df, "owner", k)
        .drop("confidence_pct"),
        expected,
    )


def test_connected_components_handle_long_chains_and_high_degree_hubs(frame):
    chain = random.Random(7).sample(range(300), 300)
    edges = (
        [sorted(edge) for edge in zip(chain, chain[1:])]
        + [(item, 999) for item in range(500, 700)]
        + [(800, 801)]
    )
    degrees = Counter(item for edge in edges for item in edge)
    components = {0: chain, 500: [*range(500, 700), 999], 800: [800, 801]}
    expected = [
        (item, component_id, len(items), degrees[item])
        for component_id, items in components.items()
        for item in items
    ]
    assert_same_rows(
        network.find_item_families(frame("item_a bigint, item_b bigint", edges)),
        expected,
    )


def test_centrality_matches_closed_form_pagerank(spark, tmp_path):
    tables = odd_tables.rows()
    # Add a disconnected chain, where plain power iteration oscillates and converges most slowly.
    tables["produtos"] += [(900 + i, f"Ilha {i}", None, None) for i in range(3)]
    tables["pedidos"] += [
        (order_id, None, None, None, "Entregue") for order_id in range(5)
    ]
    tables["itens_pedido"] += [
        (order_id, item, None, None)
        for order_id in range(5)
        for item in (901, 900 + order_id % 2 * 2)
    ]
    folder = odd_tables.write(tmp_path, tables)
    rules = collect_rows(run_sql_definition(folder, "association_rules"))
    names = sorted({rule[0] for rule in rules})
    weights = np.zeros((len(names), len(names)))
    for antecedent, consequent, pair_count, *_ in rules:
        weights[names.index(consequent), names.index(antecedent)] = pair_count
    teleport_probs = np.full(len(names), 0.15 / len(names))
    expected_scores = np.linalg.solve(
        np.eye(len(names)) - 0.85 * weights / weights.sum(0), teleport_probs
    )
    actual = sorted(collect_rows(patterns.product_centrality(spark, folder)))
    assert [row[:2] for row in actual] == list(zip(names, (weights > 0).sum(0)))
    assert [row[2] for row in actual] == pytest.approx(expected_scores, rel=1e-8)


@pytest.mark.parametrize(
    ("threshold", "min_buyers"), [(Fraction(3, 10), 5), (Fraction(1, 2), 1)]
)
def test_jaccard_similarity_join_has_no_false_negatives(
    frame, many_partitions, threshold, min_buyers
):
    rng = random.Random(8)
    buyers = {
        item: {0, *rng.sample(range(item % 4 * 10, 60), rng.randint(0, 20))}
        for item in range(150)
    }
    expected = [
        (a, b, len(buyers[a] & buyers[b]), float(similarity))
        for a, b in combinations(
            [item for item in buyers if len(buyers[item]) >= min_buyers], 2
        )
        if (
            similarity := Fraction(
                len(buyers[a] & buyers[b]), len(buyers[a] | buyers[b])
            )
        )
        >= threshold
    ]
    purchases = [
        (customer_id, item)
        for item, customer_ids in buyers.items()
        for customer_id in [None, 0, *customer_ids]
    ]
    assert len(expected) > 50
    assert_same_rows(
        find_similar_items_by_buyers(
            frame("customer_id bigint, item bigint", purchases), threshold, min_buyers
        ),
        expected,
    )


def test_article_rules_merge_spelling_variants(spark, tmp_path):
    names = [
        "Leite integral caixa 1L",
        "LEITE  integral caixa 1L",
        "Leite integral caixa 1L.",
        "Pão",
        None,
    ]
    baskets = {1: [0, 3], 2: [1, 3, 3], 3: [2, 3, 4], 4: [0, 1], None: [0, 3]}
    tables = {
        "produtos": [
            (product_id, name, None, None) for product_id, name in enumerate(names)
        ],
        "pedidos": [(order_id, None, None, None, "Entregue") for order_id in baskets],
        "itens_pedido": [
            (order_id, item, None, None)
            for order_id, items in baskets.items()
            for item in items
        ],
    }
    rules_df = patterns.article_rules(spark, odd_tables.write(tmp_path, tables))
    assert_same_rows(
        rules_df,
        [(names[1], "Pão", 3, 100.0, 100.0), ("Pão", names[1], 3, 100.0, 100.0)],
    )


def test_different_pack_sizes_are_not_duplicates(frame):
    names = [
        f"Arroz agulhinha tipo especial da fazenda {size}"
        for size in ("500g", "5kg", "5 KG", "5g")
    ]
    vocabulary = Vocabulary.of(frame("product_name string", zip(names)))
    duplicates_df = vocabulary.decode(
        find_duplicate_products(vocabulary, Fraction(4, 5)), "item_a", "item_b"
    )
    assert collect_rows(duplicates_df) == [(names[2], names[1])]

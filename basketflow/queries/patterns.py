"""Queries beyond pairwise rules: frequent itemsets, sequential patterns, graph analysis and similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from basketflow.mining import itemsets, network, sequences, similarity
from basketflow.mining.baskets import Baskets
from basketflow.mining.purchases import purchases
from basketflow.mining.rules import MIN_SUPPORT, RULE_KEYS, RULE_COLUMNS, mine_rules
from basketflow.mining.vocabulary import Vocabulary
from basketflow.queries.inputs import Inputs

BUNDLE_MIN_SHARE = Fraction(1, 1000)
BUNDLE_MIN_BASKETS = 10
MIN_NAME_SIMILARITY = Fraction(4, 5)


def frequent_itemsets(
    spark: SparkSession,
    folder: str,
    min_share: Fraction = BUNDLE_MIN_SHARE,
    min_baskets: int = BUNDLE_MIN_BASKETS,
) -> DataFrame:
    """Return frequent itemsets of any size with their support."""
    inputs = Inputs(spark, folder)
    itemsets_df = inputs.catalogue.vocabulary.decode_lists(
        itemsets.frequent_itemsets(inputs.baskets, min_share, min_baskets), "items"
    )
    return itemsets_df.selectExpr(
        "items AS products",
        "size(items) AS itemset_size",
        "basket_count",
        "support_pct",
        "maximal",
    )


def multi_item_rules(
    spark: SparkSession,
    folder: str,
    min_share: Fraction = BUNDLE_MIN_SHARE,
    min_baskets: int = BUNDLE_MIN_BASKETS,
    min_confidence: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Return rules with multi-item antecedents, flagging those that improve on every simpler rule."""
    inputs = Inputs(spark, folder)
    itemsets_df = itemsets.frequent_itemsets(inputs.baskets, min_share, min_baskets)
    rules_df = itemsets.multi_item_rules(itemsets_df, min_confidence)
    return inputs.named(
        inputs.catalogue.vocabulary.decode_lists(rules_df, "antecedents"), "consequent"
    )


def next_order_rules(
    spark: SparkSession, folder: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return sequential rules linking a purchase to the products in the customer's next order."""
    inputs = Inputs(spark, folder)
    return inputs.named(
        sequences.next_order_rules(inputs.purchases, min_support), *RULE_KEYS
    )


def repurchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return repeat buyer counts and repurchase intervals per product, for scheduling reminders."""
    inputs = Inputs(spark, folder)
    return inputs.named(
        sequences.compute_repurchase_intervals(inputs.purchases), item="product_name"
    )


def purchase_sequences(
    spark: SparkSession,
    folder: str,
    min_share: Fraction = Fraction(1, 20),
    min_customers: int = 10,
) -> DataFrame:
    """Return frequent purchase sequences of length two and three."""
    inputs = Inputs(spark, folder)
    sequences_df = sequences.mine_purchase_sequences(
        inputs.purchases, min_share, min_customers
    )
    return inputs.catalogue.vocabulary.decode_lists(
        sequences_df, "items"
    ).withColumnRenamed("items", "products")


def product_families(
    spark: SparkSession, folder: str, min_confidence: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Group products connected by strong bidirectional rules into families, for bundling and shelf layout."""
    inputs = Inputs(spark, folder)
    edges_df = network.find_strong_edges(mine_rules(inputs.baskets), min_confidence)
    return inputs.named(
        network.find_item_families(edges_df), "family", item="product_name"
    )


def product_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph, for choosing anchor products."""
    inputs = Inputs(spark, folder)
    return inputs.named(
        network.compute_pagerank(mine_rules(inputs.baskets)), item="product_name"
    )


def similar_products(
    spark: SparkSession,
    folder: str,
    min_similarity: Fraction = Fraction(3, 10),
    min_buyers: int = 5,
) -> DataFrame:
    """Return product pairs with high buyer overlap, whether or not they were bought in the same order."""
    inputs = Inputs(spark, folder)
    pairs_df = similarity.find_similar_items_by_buyers(
        inputs.purchases, min_similarity, min_buyers
    )
    return inputs.named(
        pairs_df.withColumnRenamed("shared", "shared_buyers"),
        item_a="product_a",
        item_b="product_b",
    )


def near_duplicate_names(
    spark: SparkSession, folder: str, min_similarity: Fraction = MIN_NAME_SIMILARITY
) -> DataFrame:
    """Return pairs of near-duplicate product names, which split one product's rules across spellings."""
    vocabulary = Vocabulary.of(Inputs(spark, folder).products)
    pairs_df = similarity.find_similar_names(vocabulary, min_similarity).toDF(
        "name_a", "name_b", "similarity"
    )
    return vocabulary.decode(pairs_df, "name_a", "name_b")


def article_rules(
    spark: SparkSession,
    folder: str,
    min_similarity: Fraction = MIN_NAME_SIMILARITY,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Return association rules after merging near-duplicate product names under their first spelling."""
    inputs = Inputs(spark, folder)
    duplicates_df = similarity.find_duplicate_products(
        inputs.catalogue.vocabulary, min_similarity
    )
    merged_catalogue = inputs.catalogue.merged(
        network.find_item_families(duplicates_df)
    )
    rules_df = mine_rules(
        Baskets.of(purchases(inputs.orders, inputs.items, merged_catalogue)),
        min_support,
    )
    return inputs.named(rules_df.select(*RULE_COLUMNS), *RULE_KEYS)

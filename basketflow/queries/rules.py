"""Queries for baskets, pairwise association rules and rule-based product suggestions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from basketflow.mining import rules
from basketflow.mining.baskets import Baskets
from basketflow.mining.purchases import (
    Catalogue,
    build_named_baskets,
    build_encoded_sides,
    purchases,
    build_selection_baskets,
)
from basketflow.mining.rules import MIN_SUPPORT, RULE_KEYS, RULE_COLUMNS, mine_rules
from basketflow.mining.suggestions import RuleIndex
from basketflow.mining.tuning import evaluate_support_thresholds
from basketflow.operators.cleaning import standardize_columns
from basketflow.operators.joins import skew_aware_join
from basketflow.operators.model import SalesJoinInputs
from basketflow.operators.selections import SelectedSales
from basketflow.plans.report import MATRIX_CELL_COUNT, TOP_RULE_COUNT
from basketflow.plans.rule_refresh import RuleCountStore, load_by_year
from basketflow.queries.inputs import CUTOFF_DATE, Inputs
from basketflow.schema import CART_ADDITIONS
from basketflow.sources.store import Store

BOUGHT_TOGETHER_TABLE = "bought_together"


def order_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct product names of each order that has a status."""
    inputs = Inputs(spark, folder)
    return build_named_baskets(inputs.orders, inputs.items, inputs.products)


def basket_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count baskets and generated pairs per basket size, to show the impact of bulk orders."""
    return Inputs(spark, folder).baskets.size_counts()


def item_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count the multi-item baskets that contain each product."""
    inputs = Inputs(spark, folder)
    return inputs.named(rules.compute_item_support(inputs.baskets), item="product_name")


def pair_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count the baskets that contain each product pair, with no support threshold."""
    inputs = Inputs(spark, folder)
    return inputs.named(
        inputs.baskets.pair_counts(), item_a="product_a", item_b="product_b"
    )


def approx_frequent_pairs(
    spark: SparkSession, folder: str, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return the most frequent pairs without counting all pairs. The reported estimates are in fact exact."""
    inputs = Inputs(spark, folder)
    pairs_df = rules.frequent_pairs(inputs.baskets, min_share).withColumnRenamed(
        "pair_count", "count_estimate"
    )
    return inputs.named(pairs_df, item_a="product_a", item_b="product_b")


def association_rules(
    spark: SparkSession, folder: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return all pairwise association rules (A -> B), sorted by descending confidence."""
    inputs = Inputs(spark, folder)
    rules_df = inputs.named(mine_rules(inputs.baskets, min_support), *RULE_KEYS)
    return rules_df.orderBy(*rules.confidence_sort_keys()).select(*RULE_COLUMNS)


def ranked_rules(
    spark: SparkSession, folder: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return all rules with their confidence rank, so a stored copy can be paginated."""
    inputs = Inputs(spark, folder)
    ranked_df = rules.with_ranks(mine_rules(inputs.baskets, min_support))
    return inputs.named(ranked_df.select("rank", *RULE_COLUMNS), *RULE_KEYS)


def cross_sell_matrix(
    spark: SparkSession, folder: str, k: int = MATRIX_CELL_COUNT
) -> DataFrame:
    """Return the top `k` rules by confidence as the cells of a sparse antecedent-by-consequent matrix."""
    inputs = Inputs(spark, folder)
    cells_df = rules.top_k_rules(mine_rules(inputs.baskets), k).select(
        *RULE_KEYS, "rank", "pair_count", "confidence_pct"
    )
    return inputs.named(cells_df, *RULE_KEYS)


def top_rules(spark: SparkSession, folder: str, k: int = TOP_RULE_COUNT) -> DataFrame:
    """Return the top `k` rules by confidence for each saved selection, mined from that selection's order lines."""
    inputs = Inputs(spark, folder)
    join_inputs, vocabulary = build_encoded_sides(inputs.for_reports)
    baskets = build_selection_baskets(
        SelectedSales.over(join_inputs, inputs.selections)
    )
    top_df = rules.top_k_rules(mine_rules(baskets), k, ["filter_id"])
    return vocabulary.decode(
        top_df.select(
            "filter_id", "rank", *RULE_KEYS, "confidence_pct", "confidence_text"
        ),
        *RULE_KEYS,
    )


def rules_by_state(
    spark: SparkSession, folder: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Mine association rules for every customer state in a single run."""
    inputs = Inputs(spark, folder)
    order_states_df = SalesJoinInputs.of(inputs.with_status, "state").orders
    lines_df = inputs.catalogue.items_of(
        inputs.silver.items.where("order_id IS NOT NULL")
    )
    baskets = Baskets.of(lines_df).multi_item().grouped_by("state", order_states_df)
    return inputs.named(
        mine_rules(baskets, min_support).select("state", *RULE_COLUMNS), *RULE_KEYS
    )


def category_rules(
    spark: SparkSession, folder: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Mine association rules between categories instead of products."""
    inputs = Inputs(spark, folder)
    category_catalogue = Catalogue.of(inputs.products, "category")
    rules_df = mine_rules(
        Baskets.of(purchases(inputs.orders, inputs.items, category_catalogue)),
        min_support,
    )
    return category_catalogue.vocabulary.decode(
        rules_df.select(*RULE_COLUMNS), *RULE_KEYS
    )


def rule_lift(
    spark: SparkSession, folder: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return rules with their lift, which shows when confidence only reflects a product's overall popularity."""
    inputs = Inputs(spark, folder)
    return inputs.named(
        rules.rules_with_lift(inputs.baskets, min_support).select(
            *RULE_COLUMNS, "lift"
        ),
        *RULE_KEYS,
    )


def significant_rules(
    spark: SparkSession, folder: str, risk: float = 0.05
) -> DataFrame:
    """Return statistically significant rules. Most pairs that co-occur only twice can be explained by chance."""
    inputs = Inputs(spark, folder)
    rules_df = rules.significant_rules(inputs.baskets, risk)
    return inputs.named(
        rules_df.select(*RULE_KEYS, "pair_count", "confidence_pct", "lift", "evidence"),
        *RULE_KEYS,
    )


def rule_drift(
    spark: SparkSession, folder: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Report which rules appear, persist or disappear between consecutive quarters."""
    inputs = Inputs(spark, folder)
    return inputs.named(rules.rule_drift(inputs.purchases, min_support), *RULE_KEYS)


def rule_backtest(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Backtest rules mined from earlier orders against later orders, splitting at `cutoff`."""
    inputs = Inputs(spark, folder)
    return inputs.named(rules.rule_backtest(inputs.purchases, cutoff), *RULE_KEYS)


def sampled_rules(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Mine rules from a reproducible random sample of orders, for a quick preview."""
    inputs = Inputs(spark, folder)
    orders_df, items_df = (
        rules.sample_orders(df, fraction, seed) for df in (inputs.orders, inputs.items)
    )
    rules_df = mine_rules(
        Baskets.of(purchases(orders_df, items_df, inputs.catalogue))
    ).selectExpr(
        *RULE_KEYS,
        "pair_count AS sample_pair_count",
        "antecedent_count AS sample_antecedent_count",
        "total_baskets AS sample_baskets",
        "confidence_pct",
    )
    return inputs.named(rules_df, *RULE_KEYS)


def incremental_rule_refresh(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load orders into the stored counts one year at a time and return the rules published after each load."""
    inputs = Inputs(spark, folder)
    return load_by_year(
        RuleCountStore(Store.at(spark, target), inputs.products),
        inputs.orders,
        inputs.items,
    )


def product_cross_sell(
    spark: SparkSession, folder: str, target: str | None = None, k: int = 10
) -> DataFrame:
    """Write the top `k` 'bought together' products for each product and return the stored table."""
    inputs = Inputs(spark, folder)
    store = Store.at(spark, target)
    cross_sell_df = rules.bought_together(mine_rules(inputs.baskets), k)
    cross_sell_df = cross_sell_df.select(
        "antecedent", "rank", "consequent", "pair_count", "confidence_pct"
    )
    store.replace(BOUGHT_TOGETHER_TABLE, inputs.named(cross_sell_df, *RULE_KEYS))
    return store.read(BOUGHT_TOGETHER_TABLE)


def cart_suggestions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Suggest additional products for each open cart, with the cart item that triggered each suggestion."""
    inputs = Inputs(spark, folder)
    cart_items_df = inputs.catalogue.items_of(
        standardize_columns(inputs.table(CART_ADDITIONS)), "cart_id"
    )
    return inputs.named(
        RuleIndex.of(mine_rules(inputs.baskets)).suggest(cart_items_df, "cart_id", k),
        *RULE_KEYS,
    )


def support_tuning(
    spark: SparkSession,
    folder: str,
    thresholds: Sequence[int] = (2, 5, 20, 100),
    k: int = 10,
) -> DataFrame:
    """Compare the suggestion hit rate on each cart's last-added product with a best-seller baseline, per threshold."""
    inputs = Inputs(spark, folder)
    additions_df = skew_aware_join(
        standardize_columns(inputs.table(CART_ADDITIONS)),
        inputs.catalogue.entries,
        "product_id",
    )
    return evaluate_support_thresholds(inputs.baskets, additions_df, thresholds, k)


def customer_suggestions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Suggest products each customer has never bought, using the rules that match their purchase history."""
    inputs = Inputs(spark, folder)
    purchases_df = inputs.purchases.where("customer_id IS NOT NULL")
    suggestions_df = RuleIndex.of(mine_rules(inputs.baskets)).suggest(
        purchases_df, "customer_id", k
    )
    return inputs.named(suggestions_df.drop("antecedent"), consequent="product_name")

"""Streaming jobs that update association rules, trending pairs and suggestions as items are added to baskets.

A basket can receive items at any time and has no size limit. Its items are therefore stored one per row
in a table, rather than as one value in Spark's state store, and each micro-batch reads back only the
baskets that it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc
from pyspark.sql.streaming import StreamingQuery

from basketflow.functions.dates import truncate_to_day
from basketflow.mining import tallies
from basketflow.mining.baskets import PAIR_COLUMNS, with_ordered_pair
from basketflow.mining.purchases import Catalogue, get_placed_orders
from basketflow.mining.rules import MIN_SUPPORT
from basketflow.mining.suggestions import RuleIndex
from basketflow.mining.vocabulary import Vocabulary
from basketflow.operators.cleaning import standardize_columns
from basketflow.operators.joins import skew_aware_join, union_all
from basketflow.operators.ordering import top_k
from basketflow.plans.rule_refresh import RULE_SCHEMA, RULES_TABLE, RuleCountStore
from basketflow.sources.scratch import scratch_table
from basketflow.sources.store import Store
from basketflow.streaming import runner

ORDER_BASKET_ITEMS = "rule_baskets"
CART_CONTENTS = "cart_contents"
CART_SUGGESTIONS = "cart_suggestions"
TRENDING_ITEMS = "trending_items"
DAILY_COUNTS = "trending_counts"
DAILY_CART_ITEMS = "trending_carts"
TRENDING_PAIRS = "trending_pairs"


def start_rules_stream(
    items: DataFrame,
    orders: DataFrame,
    count_store: RuleCountStore,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate a stream of raw order lines into `count_store`, which publishes the rules after each micro-batch."""
    store = count_store.store
    store.create(RULES_TABLE, RULE_SCHEMA)
    placed_orders = get_placed_orders(orders).select("order_id")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_orders = runner.filter_by_batch_keys(batch_df, placed_orders, "order_id")
        lines = skew_aware_join(
            count_store.catalogue.items_of(batch_df),
            batch_orders,
            "order_id",
            "left_semi",
        )
        new_items, existing_items = _get_new_and_existing_items(
            lines.select("order_id", "item"),
            batch_df,
            store,
            ORDER_BASKET_ITEMS,
            "order_id",
        )
        count_store.add(label, new_items, existing_items)
        runner.append_history(store, ORDER_BASKET_ITEMS, new_items, "order_id", label)

    return runner.start(
        "rules",
        standardize_columns(items).select("order_id", "product_id"),
        store,
        process_batch,
        every,
    )


def start_suggestions_stream(
    additions: DataFrame,
    catalogue: Catalogue,
    rule_index: RuleIndex,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each cart's size and top suggestion into `CART_SUGGESTIONS` from a stream of raw cart additions."""
    store.create(
        CART_SUGGESTIONS,
        "cart_id bigint, cart_size int, consequent string, confidence_pct double",
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        products = union_all(
            [
                batch_df,
                runner.read_batch_history(
                    batch_df, store, CART_CONTENTS, "cart_id", batch_df
                ),
            ]
        )
        cart_items = scratch_table(catalogue.items_of(products, "cart_id").distinct())
        cart_sizes = cart_items.groupBy("cart_id").agg(
            count("*").cast("int").alias("cart_size")
        )
        top_suggestions = rule_index.suggest(cart_items, "cart_id", 1).select(
            "cart_id", "consequent", "confidence_pct"
        )
        carts = (
            batch_df.select("cart_id")
            .distinct()
            .join(cart_sizes, "cart_id", "left")
            .fillna(0, ["cart_size"])
        )
        suggestions = catalogue.vocabulary.decode(
            carts.join(top_suggestions, "cart_id", "left"), "consequent"
        )
        store.upsert(CART_SUGGESTIONS, suggestions, "cart_id", label)
        runner.append_history(
            store, CART_CONTENTS, batch_df.distinct(), "cart_id", label
        )

    return runner.start(
        "cart_suggestions",
        standardize_columns(additions).select("cart_id", "product_id"),
        store,
        process_batch,
        every,
    )


def start_trending_pairs_stream(
    additions: DataFrame,
    products: DataFrame,
    store: Store,
    k: int = 10,
    min_carts: int = MIN_SUPPORT,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each day's top `k` pairs of product names, ranked by cart count, in `TRENDING_PAIRS`.

    Each micro-batch counts only the pairs that its own rows create, then recomputes the rankings of the affected days.
    """
    store.create(
        TRENDING_PAIRS,
        "day date, rank int, product_a string, product_b string, cart_count bigint",
    )
    catalogue = Catalogue.of(
        products, vocabulary=Vocabulary.stored(store, TRENDING_ITEMS, products)
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        cart_items = skew_aware_join(
            batch_df.distinct(), catalogue.entries, "product_id"
        ).drop("product_id")
        new_items, existing_items = _get_new_and_existing_items(
            cart_items, batch_df, store, DAILY_CART_ITEMS, "cart_id"
        )
        deltas = tallies.compute_count_deltas(
            new_items, existing_items, "cart_id", ["day"]
        )
        store.append(
            DAILY_COUNTS,
            deltas,
            label,
            compact=lambda df: tallies.summed(df).orderBy("day"),
        )
        counts = tallies.pair_counts(
            runner.filter_by_batch_keys(batch_df, store.read(DAILY_COUNTS), "day"),
            min_carts,
            ["day"],
        )
        decoded_pairs = with_ordered_pair(
            catalogue.vocabulary.decode(counts, *PAIR_COLUMNS)
        )
        top_pairs = top_k(
            decoded_pairs, ["day"], [desc("pair_count"), *PAIR_COLUMNS], k
        ).selectExpr(
            "day",
            "rank",
            "item_a AS product_a",
            "item_b AS product_b",
            "pair_count AS cart_count",
        )
        store.upsert(TRENDING_PAIRS, top_pairs, "day", label)
        runner.append_history(store, DAILY_CART_ITEMS, new_items, "cart_id", label)

    daily_additions = (
        standardize_columns(additions)
        .select(truncate_to_day("added_at").alias("day"), "cart_id", "product_id")
        .dropna()
    )
    return runner.start("trending_pairs", daily_additions, store, process_batch, every)


def _get_new_and_existing_items(
    basket_items: DataFrame,
    batch_df: DataFrame,
    store: Store,
    table_name: str,
    key: str,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the distinct `basket_items` not yet in the table, and the existing items of the batch's baskets.

    The existing items are None if the table does not exist.
    """
    new_items = basket_items.distinct()
    existing_items = None
    if store.has(table_name):
        existing_items = scratch_table(
            runner.filter_by_batch_keys(batch_df, store.read(table_name), key)
        )
        new_items = new_items.join(existing_items, new_items.columns, "left_anti")
    return scratch_table(new_items), existing_items

"""Tune `min_support` by measuring how often suggestions predict the last item added to a cart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
    zeroifnull,
)

from basketflow.functions.numbers import ratio
from basketflow.mining.baskets import Baskets
from basketflow.mining.rules import mine_rules
from basketflow.mining.suggestions import RuleIndex
from basketflow.operators.joins import skew_aware_join, union_all
from basketflow.operators.ordering import RangePartitionedRows
from basketflow.session import map_concurrently
from basketflow.sources.scratch import materialize_with_metrics, scratch_table


def evaluate_support_thresholds(
    baskets: Baskets, cart_additions: DataFrame, thresholds: Sequence[int], k: int
) -> DataFrame:
    """Return one row of evaluation metrics per threshold, given `cart_additions` of an `item` at `added_at`.

    For each cart with two or more items, the latest item is held out and `k` suggestions are generated from the rest.
    """
    if not thresholds:
        raise ValueError("give at least one threshold")
    cart_items = scratch_table(
        cart_additions.groupBy("cart_id", "item").agg(
            F.min("added_at").alias("added_at")
        )
    )
    held_out_item = F.max(struct("added_at", "item"))["item"].alias("hidden")
    carts = (
        cart_items.groupBy("cart_id")
        .agg(held_out_item, count("*").alias("size"))
        .where("size > 1")
        .drop("size")
    )
    carts, cart_metrics = materialize_with_metrics(carts, count=count("*"))
    cart_items = scratch_table(skew_aware_join(cart_items, carts, "cart_id"))
    baseline_hits = _count_best_seller_hits(baskets, cart_items, k)
    all_rules = scratch_table(mine_rules(baskets, min(thresholds)))

    def evaluate_threshold(threshold: int) -> DataFrame:
        rules = all_rules.where(col("pair_count") >= threshold)
        suggestions = RuleIndex.of(rules).suggest(
            cart_items.where("item <> hidden"), "cart_id", k
        )
        is_hit = col("consequent") == col("hidden")
        reciprocal_rank_sum = zeroifnull(F.sum(when(is_hit, 1 / col("rank"))))
        return suggestions.join(carts, "cart_id").agg(
            lit(threshold).alias("min_support"),
            lit(rules.count()).cast("long").alias("rule_count"),
            lit(cart_metrics["count"]).cast("long").alias("tested_carts"),
            count_if(col("rank") == 1).alias("served_carts"),
            count_if(is_hit).alias("hits"),
            ratio(reciprocal_rank_sum, lit(cart_metrics["count"])).alias(
                "mean_reciprocal_rank"
            ),
            lit(baseline_hits).cast("long").alias("baseline_hits"),
        )

    return union_all(
        map_concurrently(
            cart_items.sparkSession, evaluate_threshold, sorted(set(thresholds))
        )
    )


def _count_best_seller_hits(baskets: Baskets, cart_items: DataFrame, k: int) -> int:
    """Count the carts whose held-out item is in the top `k` best sellers, excluding the cart's other items."""
    by_sales = RangePartitionedRows.of(
        baskets.multi_item().item_counts(), [], [desc("basket_count"), "item"]
    )
    ranks = by_sales.with_running_sums(place=lit(1)).rows.select("item", "place")
    ranked_items = skew_aware_join(
        skew_aware_join(cart_items, ranks, "item"),
        ranks.toDF("hidden", "hidden_place"),
        "hidden",
    )
    higher_ranked_count = count_if(col("place") < col("hidden_place")).alias("struck")
    return (
        ranked_items.groupBy("cart_id", "hidden_place")
        .agg(higher_ranked_count)
        .where(f"hidden_place - struck <= {k}")
        .count()
    )

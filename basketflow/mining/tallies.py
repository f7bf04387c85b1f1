"""Counts for association rules, stored as additive deltas so that an incremental load writes only the affected counts.

All counts share one table so that they are updated atomically. `baskets` is the basket count of a pair when `item_a`
and `item_b` are set, of a single item when only `item_a` is set, and the overall total when both are null.

Pairs in oversized baskets are not stored, and are retracted when a basket becomes oversized. Instead, the basket's
item rows carry its key in `giant`. Its pairs are derived from those rows at read time, for any support threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from basketflow.mining.baskets import (
    BLOCK_SIZE,
    OVERSIZED_BLOCK_THRESHOLD,
    PAIR_COLUMNS,
    Baskets,
    OversizedBaskets,
    with_ordered_pair,
)
from basketflow.mining.rules import rules_from_counts
from basketflow.operators.joins import skew_aware_join, union_all
from basketflow.operators.sizing import repartition_by_size
from basketflow.sources.scratch import materialize_with_metrics

GIANT_SIZE = BLOCK_SIZE * OVERSIZED_BLOCK_THRESHOLD


def compute_count_deltas(
    new_items: DataFrame,
    existing_items: DataFrame | None,
    key: str = "order_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the count deltas from adding `new_items` (distinct `key`, `item` rows) to baskets with `existing_items`."""
    basket_keys = [*by, key]
    inputs = [new_items] if existing_items is None else [new_items, existing_items]
    basket_items = union_all(
        df.select(*basket_keys, "item", lit(df is new_items).alias("is_new"))
        for df in inputs
    )
    sizes = basket_items.groupBy(*basket_keys).agg(
        count("*").alias("size"), count_if(~col("is_new")).alias("before")
    )
    is_oversized, was_oversized = (
        col(size_col) >= GIANT_SIZE for size_col in ("size", "before")
    )
    needs_retraction = is_oversized & ~was_oversized & ~col("is_new")
    basket_items, metrics = materialize_with_metrics(
        skew_aware_join(basket_items, sizes.where("size > 1"), basket_keys),
        outgrown=count_if(needs_retraction),
        partners=F.sum(when(~is_oversized & col("is_new"), col("size"))),
    )
    basket_items = basket_items.withColumn("is_bulk", col("size") > BLOCK_SIZE)

    additions = Baskets.of(basket_items.where(~is_oversized & col("is_new")), key, by)
    pairs = [additions.pairs().withColumn("baskets", lit(1))]
    if existing_items is not None:
        existing_baskets = Baskets.of(
            basket_items.where(~is_oversized & ~col("is_new")), key, by
        )
        pairs.append(
            with_ordered_pair(additions.pairs_with(existing_baskets)).withColumn(
                "baskets", lit(1)
            )
        )
    if metrics["outgrown"]:
        pairs.append(
            Baskets.of(basket_items.where(needs_retraction), key, by)
            .pairs()
            .withColumn("baskets", lit(-1))
        )

    # A basket and its items are only counted once the basket has at least two items.
    is_newly_counted = expr("is_new OR before < 2")
    item_deltas = basket_items.where(is_newly_counted | needs_retraction).select(
        *by,
        col("item").alias("item_a"),
        is_newly_counted.cast("int").alias("baskets"),
        when(is_oversized, col(key)).alias("giant"),
    )
    total_deltas = sizes.where("size > 1 AND before < 2").select(
        *by, lit(1).alias("baskets")
    )
    pair_deltas = summed(
        repartition_by_size(
            union_all(pairs), (metrics["partners"] or 0) // 2, *by, *PAIR_COLUMNS
        )
    )
    return union_all([pair_deltas, summed(union_all([item_deltas, total_deltas]))])


def summed(tallies: DataFrame) -> DataFrame:
    """Compact the deltas by summing `baskets`, grouped by all other columns."""
    return tallies.groupBy(*tallies.drop("baskets").columns).agg(
        F.sum("baskets").alias("baskets")
    )


def pair_counts(
    tallies: DataFrame, min_count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute pair counts from the deltas, equivalent to `Baskets.pair_counts` over all loaded baskets."""
    pairs = tallies.where("item_b IS NOT NULL").selectExpr(
        *by, *PAIR_COLUMNS, "baskets AS pair_count"
    )
    oversized_items = tallies.where("giant IS NOT NULL").selectExpr(
        *by, "giant", "item_a AS item"
    )
    if not oversized_items.isEmpty():
        return OversizedBaskets.of(oversized_items, "giant", by, min_count).added_to(
            pairs, counters=tallies.count()
        )
    pairs = repartition_by_size(pairs, tallies.count(), *by, *PAIR_COLUMNS)
    return (
        pairs.groupBy(*by, *PAIR_COLUMNS)
        .agg(F.sum("pair_count").alias("pair_count"))
        .where(f"pair_count >= {min_count}")
    )


def rules_from_tallies(tallies: DataFrame, min_support: int) -> DataFrame:
    """Build association rules from the deltas, equivalent to `mine_rules` over all loaded baskets."""
    items = tallies.where("item_a IS NOT NULL AND item_b IS NULL").groupBy(
        col("item_a").alias("item")
    )
    return rules_from_counts(
        pair_counts(tallies, min_support),
        items.agg(F.sum("baskets").alias("basket_count")),
        tallies.where("item_a IS NULL").agg(F.sum("baskets").alias("total_baskets")),
    )

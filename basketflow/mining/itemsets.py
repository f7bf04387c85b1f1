"""Frequent itemset and association rule mining for itemsets of any size.

Itemsets are grown one item at a time from projected baskets (Zaki, 2000; Han, Pei and Yin, 2000): each
row holds a frequent `prefix` and the `tail` of later items in its basket that can still extend it.
Duplicate rows are merged and all counting is plain aggregation. MLlib's FP-Growth would instead build
a tree of all the baskets containing an item in a single task.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from basketflow.functions.numbers import meets_min_share, fraction_sort_keys, percent
from basketflow.mining.baskets import Baskets
from basketflow.operators.joins import skew_aware_join, union_all
from basketflow.sources.scratch import materialize_with_metrics, scratch_table


def frequent_itemsets(
    baskets: Baskets, min_support: Fraction, min_baskets: int
) -> DataFrame:
    """Return the itemsets that meet both `min_support` (a fraction) and `min_baskets` among multi-item baskets.

    Each row has the sorted `items`, `basket_count`, `support_pct`, and `maximal` (true if no superset is frequent).
    Tails contain only frequent items, so their length is bounded by the mean basket size divided by `min_support`.
    """
    multi_item_baskets = baskets.multi_item()
    total_baskets = multi_item_baskets.totals().first().total_baskets
    is_frequent = col("basket_count") >= max(
        min_baskets, ceil(total_baskets * min_support)
    )
    frequent_items = scratch_table(multi_item_baskets.item_counts().where(is_frequent))
    levels = [frequent_items.select(array("item").alias("items"), "basket_count")]
    projected = (
        skew_aware_join(
            multi_item_baskets.members(),
            frequent_items.select("item"),
            "item",
            "left_semi",
        )
        .groupBy(baskets.key)
        .agg(sort_array(collect_list("item")).alias("tail"))
        .selectExpr("slice(tail, 1, 0) AS prefix", "tail", "1 AS copies")
    )
    while True:
        projected = scratch_table(_extend_prefixes(projected))
        candidates = projected.select(
            "prefix", explode("tail").alias("item"), "copies"
        ).groupBy("prefix", "item")
        extensions, metrics = materialize_with_metrics(
            candidates.agg(F.sum("copies").alias("basket_count")).where(is_frequent),
            sets=count("*"),
        )
        if not metrics["sets"]:
            break
        levels.append(
            extensions.selectExpr("array_append(prefix, item) AS items", "basket_count")
        )
        extendable_prefixes = (
            extensions.groupBy("prefix")
            .agg(collect_list("item").alias("viable"))
            .where("size(viable) > 1")
        )
        projected = skew_aware_join(
            projected.where("size(tail) > 1"), extendable_prefixes, "prefix"
        )
        projected = projected.withColumn(
            "tail", expr("filter(tail, item -> array_contains(viable, item))")
        )

    itemsets = union_all(levels)
    non_maximal = (
        _split_into_rules(itemsets)
        .selectExpr("antecedents AS items", "true AS contained")
        .distinct()
    )
    return itemsets.join(non_maximal, "items", "left").select(
        "items",
        "basket_count",
        percent("basket_count", lit(total_baskets)).alias("support_pct"),
        isnull("contained").alias("maximal"),
    )


def multi_item_rules(itemsets: DataFrame, min_confidence: Fraction) -> DataFrame:
    """Return the rules with multiple `antecedents` and one `consequent` that meet `min_confidence`.

    `itemsets` is the output of `frequent_itemsets`. `improves` is true if a rule has higher confidence
    than every rule with the same consequent and a non-empty proper subset of its antecedents.
    """
    antecedent_counts = itemsets.selectExpr(
        "items AS antecedents", "basket_count AS antecedent_count"
    )
    rules = skew_aware_join(
        _split_into_rules(itemsets), antecedent_counts, "antecedents"
    )
    rules = scratch_table(
        rules.withColumn(
            "confidence",
            struct(*fraction_sort_keys("basket_count", "antecedent_count")),
        )
    )
    confident_rules = rules.where(
        (size("antecedents") > 1)
        & meets_min_share("basket_count", "antecedent_count", min_confidence)
    )
    proper_subsets = confident_rules.withColumn(
        "chosen", explode(expr("sequence(1L, shiftleft(1L, size(antecedents)) - 2)"))
    ).withColumn(
        "subset",
        expr("filter(antecedents, (item, place) -> bit_get(chosen, place) = 1)"),
    )
    subset_rules = rules.selectExpr(
        "antecedents AS subset", "consequent", "confidence AS simpler_confidence"
    )
    return (
        skew_aware_join(proper_subsets, subset_rules, ["subset", "consequent"], "left")
        .withColumn("confidence_pct", percent("basket_count", "antecedent_count"))
        .groupBy(
            "antecedents", "consequent", "basket_count", "support_pct", "confidence_pct"
        )
        .agg(bool_and(col("confidence") > col("simpler_confidence")).alias("improves"))
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item in turn, keeping the items after it as the new tail."""
    all_but_last = expr("slice(tail, 1, greatest(size(tail) - 1, 0))")
    return (
        projected.select("*", posexplode(all_but_last).alias("place", "item"))
        .selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(tail, place + 2, size(tail)) AS tail",
            "copies",
        )
        .groupBy("prefix", "tail")
        .agg(F.sum("copies").alias("copies"))
    )


def _split_into_rules(itemsets: DataFrame) -> DataFrame:
    """Explode each itemset into one row per item, with that item as `consequent` and the rest as `antecedents`."""
    exploded = itemsets.withColumn("consequent", explode("items"))
    return exploded.withColumn(
        "antecedents", expr("array_remove(items, consequent)")
    ).drop("items")

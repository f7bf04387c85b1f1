"""Sequential purchase patterns. Guest orders and undated orders cannot be sequenced and are excluded."""

from __future__ import annotations

from dataclasses import replace
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
    sort_array,
)

from basketflow.functions.dates import truncate_to_day
from basketflow.functions.numbers import percent, ratio
from basketflow.mining.baskets import Baskets
from basketflow.mining.rules import MIN_SUPPORT, RULE_KEYS
from basketflow.operators.joins import (
    skew_aware_join,
    repartition_for_explode,
    union_all,
)
from basketflow.operators.ordering import RangePartitionedRows
from basketflow.sources.scratch import scratch_table


def next_order_rules(purchases: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Mine rules from an item in one order to an item, possibly the same one, in the customer's next order."""
    dated_purchases = scratch_table(
        purchases.dropna(subset=["customer_id", "ordered_at"])
    )
    orders = dated_purchases.select("customer_id", "ordered_at", "order_id").distinct()
    sequenced_orders = RangePartitionedRows.of(
        orders, ["customer_id"], ["ordered_at", "order_id"]
    ).with_next("order_id", "next_order")
    baskets = Baskets.of(dated_purchases)
    blocks_with_next = skew_aware_join(
        baskets.blocks,
        sequenced_orders.rows.select("order_id", "next_order").dropna(),
        "order_id",
    )
    previous_baskets = replace(
        baskets,
        blocks=scratch_table(
            blocks_with_next.withColumn("order_id", col("next_order"))
        ),
    )
    transition_counts = previous_baskets.pair_counts_with(baskets, min_support).toDF(
        *RULE_KEYS, "transition_count"
    )
    rules = skew_aware_join(
        transition_counts,
        previous_baskets.item_counts().withColumnRenamed("item", "antecedent"),
        "antecedent",
        "left",
    )
    return rules.select(
        *RULE_KEYS,
        "transition_count",
        percent("transition_count", "basket_count").alias("confidence_pct"),
    )


def compute_repurchase_intervals(purchases: DataFrame) -> DataFrame:
    """Count each item's buyers and repeat buyers, and compute the mean days between purchases.

    Only a purchase on a later day counts as a repurchase.
    """
    histories = (
        purchases.dropna(subset=["customer_id", "ordered_at"])
        .withColumn("day", truncate_to_day("ordered_at"))
        .groupBy("item", "customer_id")
        .agg(
            (count_distinct("day") - 1).alias("returns"),
            datediff(F.max("day"), F.min("day")).alias("span"),
        )
    )
    return histories.groupBy("item").agg(
        count("*").alias("buyers"),
        count_if(col("returns") > 0).alias("repeat_buyers"),
        F.sum("returns").alias("repurchases"),
        ratio(F.sum("span"), F.sum("returns")).alias("mean_days_between"),
    )


def mine_purchase_sequences(
    purchases: DataFrame, min_share: Fraction, min_customers: int
) -> DataFrame:
    """Mine frequent sequences of two or three `items` bought on strictly increasing days.

    A sequence is frequent if it is supported by at least `min_share` of the customers and at least
    `min_customers`. It can contain only items that meet the same threshold, and the number of such
    items does not grow with the data. Each customer history holds only those items and their
    purchase days, so its size is bounded.
    """
    dated_purchases = purchases.dropna(subset=["customer_id", "ordered_at"])
    purchase_days = sort_array(collect_set(truncate_to_day("ordered_at"))).alias("days")
    customer_items = scratch_table(
        dated_purchases.groupBy("customer_id", "item").agg(purchase_days)
    )
    total_customers = customer_items.select("customer_id").distinct().count()
    is_frequent = col("customer_count") >= max(
        min_customers, ceil(total_customers * min_share)
    )

    def find_frequent(occurrences: DataFrame, *item_columns: str) -> DataFrame:
        return scratch_table(
            occurrences.groupBy(*item_columns)
            .agg(count("*").alias("customer_count"))
            .where(is_frequent)
        )

    history = expr(
        "collect_list(struct(item, days[0] AS first_day, element_at(days, -1) AS last_day, days))"
    )
    frequent_purchases = skew_aware_join(
        customer_items,
        find_frequent(customer_items, "item").select("item"),
        "item",
        "left_semi",
    )
    histories = (
        repartition_for_explode(frequent_purchases, "customer_id")
        .groupBy("customer_id")
        .agg(history.alias("history"))
    )
    candidate_pairs = (
        histories.selectExpr("history", "explode(history) AS one")
        .selectExpr(
            "history",
            "one.item AS first",
            "one.first_day AS started",
            "explode(history) AS two",
        )
        .where("two.last_day > started")
        .withColumn("second", col("two.item"))
    )
    frequent_pairs = find_frequent(candidate_pairs, "first", "second")
    second_item_day_expr = "if(two.first_day > started, two.first_day, array_min(filter(two.days, day -> day > started)))"
    candidate_triples = (
        skew_aware_join(
            candidate_pairs,
            frequent_pairs.select("first", "second"),
            ["first", "second"],
            "left_semi",
        )
        .selectExpr(
            "first", "second", f"{second_item_day_expr} AS continued", "history"
        )
        .selectExpr("first", "second", "continued", "inline(history)")
        .where("last_day > continued")
    )
    sequences = union_all(
        counts.select(array(*counts.columns[:-1]).alias("items"), "customer_count")
        for counts in (
            frequent_pairs,
            find_frequent(candidate_triples, "first", "second", "item"),
        )
    )
    return sequences.withColumn(
        "support_pct", percent("customer_count", lit(total_customers))
    )

"""Pairwise association rules: baskets that contain the antecedent also tend to contain the consequent.

Support and confidence count only baskets with two or more items, since single-item baskets carry
no co-occurrence information. `rules_with_lift` is the exception and counts all baskets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnull,
    lit,
    log,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from basketflow.functions.dates import truncate_to_day, truncate_to_quarter
from basketflow.functions.display import percent_text
from basketflow.functions.numbers import fraction_sort_keys, percent, ratio
from basketflow.mining.baskets import Baskets, with_ordered_pair
from basketflow.mining.shared_baskets import SharedBaskets
from basketflow.operators.joins import skew_aware_join, join_group_totals
from basketflow.operators.ordering import RangePartitionedRows, top_k
from basketflow.sources.scratch import scratch_table

MIN_SUPPORT = 2
RULE_KEYS = ("antecedent", "consequent")
RULE_COLUMNS = (*RULE_KEYS, "pair_count", "support_pct", "confidence_pct")

_SAMPLE_BUCKETS = 2**32


def mine_rules(
    baskets: Baskets | SharedBaskets, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Mine rules in both directions for every pair that occurs in at least `min_support` baskets of a group.

    In addition to `RULE_COLUMNS`, each rule includes the denominators `antecedent_count` and `total_baskets`.
    """
    multi_item = baskets.multi_item()
    if isinstance(multi_item, SharedBaskets) and multi_item.lists_all_pairs(
        min_support
    ):
        return _with_support_and_confidence(
            join_group_totals(
                multi_item.rule_counts(min_support),
                scratch_table(multi_item.totals()),
                multi_item.by,
            )
        )
    pair_counts = scratch_table(multi_item.pair_counts(min_support))
    return rules_from_counts(
        pair_counts, multi_item.item_counts(), multi_item.totals(), baskets.by
    )


def rules_from_counts(
    pair_counts: DataFrame,
    item_counts: DataFrame,
    totals: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build rules from pair counts, item counts and totals that have the schemas returned by `Baskets`."""
    both_directions_expr = (
        "stack(2, item_a, item_b, item_b, item_a) AS (antecedent, consequent)"
    )
    directed_pairs = pair_counts.selectExpr(*by, both_directions_expr, "pair_count")
    antecedent_counts = item_counts.withColumnsRenamed(
        {"item": "antecedent", "basket_count": "antecedent_count"}
    )
    return _with_support_and_confidence(
        skew_aware_join(
            directed_pairs,
            join_group_totals(antecedent_counts, totals, by),
            [*by, "antecedent"],
            "left",
        )
    )


def _with_support_and_confidence(rules: DataFrame) -> DataFrame:
    return rules.withColumns(
        {
            "support_pct": percent("pair_count", "total_baskets"),
            "confidence_pct": percent("pair_count", "antecedent_count"),
        }
    )


def confidence_sort_keys(*tie_breakers: str) -> list[Column | str]:
    """Return the sort keys that order rules by descending confidence."""
    return [
        *(key.desc() for key in fraction_sort_keys("pair_count", "antecedent_count")),
        *(tie_breakers or RULE_KEYS),
    ]


def with_ranks(rules: DataFrame) -> DataFrame:
    """Add a global, 1-based `rank` in descending order of confidence."""
    return (
        RangePartitionedRows.of(rules, [], confidence_sort_keys())
        .with_running_sums(rank=lit(1))
        .rows
    )


def top_k_rules(rules: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top `k` rules by confidence in each group, with `rank` and `confidence_text`."""
    confidence_text = percent_text(col("pair_count"), col("antecedent_count"), 1)
    return top_k(rules, by, confidence_sort_keys(), k).withColumn(
        "confidence_text", confidence_text
    )


def bought_together(rules: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rules by confidence for each antecedent, with their `rank`."""
    return top_k(rules, ["antecedent"], [desc("pair_count"), "consequent"], k)


def compute_item_support(baskets: Baskets) -> DataFrame:
    """Compute the count and percentage of multi-item baskets that contain each item."""
    multi_item = baskets.multi_item()
    item_counts = join_group_totals(
        multi_item.item_counts(), multi_item.totals(), baskets.by
    )
    return item_counts.withColumn("share_pct", percent("basket_count", "total_baskets"))


def rules_with_lift(baskets: Baskets, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Score rules against all baskets and add `lift`, the confidence divided by the consequent's support."""
    item_counts = baskets.item_counts()
    rules = rules_from_counts(
        scratch_table(baskets.pair_counts(min_support)),
        item_counts,
        baskets.totals(),
        baskets.by,
    )
    rules = skew_aware_join(
        rules,
        item_counts.withColumnRenamed("item", "consequent"),
        [*baskets.by, "consequent"],
        "left",
    )
    return rules.withColumn(
        "lift",
        ratio("pair_count", "antecedent_count")
        / ratio("basket_count", "total_baskets"),
    )


def significant_rules(
    baskets: Baskets, alpha: float = 0.05, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return the rules that are statistically significant after correcting for the number of possible pairs.

    By the Chernoff bound, independent items co-occur this often with probability at most exp(-`evidence`).
    The Bonferroni correction keeps the probability of returning any false positive at or below `alpha`.
    """
    rules = rules_with_lift(baskets, min_support).where("lift > 1")
    evidence = expr("pair_count * ln(lift) - pair_count + pair_count / lift")
    test_counts = (
        baskets.item_counts()
        .groupBy(*baskets.by)
        .agg(expr("count(*) / 2 * (count(*) - 1) AS tests"))
    )
    scored_rules = join_group_totals(
        rules.withColumn("evidence", evidence), test_counts, baskets.by
    )
    return scored_rules.where(col("evidence") >= log(col("tests") / alpha)).drop(
        "tests"
    )


def frequent_pairs(baskets: Baskets, min_share: Fraction) -> DataFrame:
    """Return the pairs in at least `min_share` of the multi-item baskets, with `pair_count` and `total_baskets`.

    Both items of a frequent pair must be frequent themselves (the Apriori property), and the number of
    frequent items is at most the mean basket size divided by `min_share`. Pairing only those items
    bounds the number of counters regardless of data volume and keeps the counts exact.
    """
    multi_item = baskets.multi_item()
    total_baskets = multi_item.totals().first().total_baskets
    min_count = ceil(total_baskets * min_share)
    frequent_items = scratch_table(
        multi_item.item_counts().where(col("basket_count") >= min_count).select("item")
    )
    pair_counts = Baskets.of(
        skew_aware_join(multi_item.members(), frequent_items, "item", "left_semi"),
        baskets.key,
    ).pair_counts(min_count)
    return pair_counts.withColumn("total_baskets", lit(total_baskets).cast("bigint"))


def sample_orders(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep the rows of a random `fraction` of orders. Sampling depends only on the seed and the order id."""
    return df.where(
        pmod(xxhash64(lit(seed), "order_id"), _SAMPLE_BUCKETS)
        < fraction * _SAMPLE_BUCKETS
    )


def rule_drift(purchases: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Compare each quarter's rules with the previous quarter's, setting `change` to 'new', 'kept' or 'lost'."""
    dated_purchases = purchases.where("ordered_at IS NOT NULL").withColumn(
        "quarter", truncate_to_quarter("ordered_at")
    )
    baskets = Baskets.of(dated_purchases, by=["quarter"])
    rules = mine_rules(baskets, min_support).select(
        "quarter", *RULE_KEYS, "pair_count", "confidence_pct"
    )
    previous_rules = rules.selectExpr(
        "add_months(quarter, 3) AS quarter",
        *RULE_KEYS,
        "pair_count AS previous_pair_count",
        "confidence_pct AS previous_confidence_pct",
    )
    first_quarter, last_quarter = baskets.blocks.agg(
        F.min("quarter"), F.max("quarter")
    ).first()
    change = (
        when(isnull("previous_pair_count"), "new")
        .when(isnull("pair_count"), "lost")
        .otherwise("kept")
    )
    drift = rules.join(previous_rules, ["quarter", *RULE_KEYS], "full").withColumn(
        "change", change
    )
    return drift.where(
        (col("quarter") > lit(first_quarter)) & (col("quarter") <= lit(last_quarter))
    )


def rule_backtest(
    purchases: DataFrame, cutoff: date, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Mine rules from the orders before `cutoff` and evaluate them on the orders on or after it."""
    dated_purchases = purchases.where("ordered_at IS NOT NULL").withColumn(
        "is_test", truncate_to_day("ordered_at") >= lit(cutoff)
    )
    baskets = Baskets.of(dated_purchases, by=["is_test"]).multi_item()
    train_rules = mine_rules(baskets.where("NOT is_test"), min_support).selectExpr(
        "true AS is_test",
        *RULE_KEYS,
        "pair_count AS train_pair_count",
        "confidence_pct AS train_confidence_pct",
    )
    test_baskets = baskets.where("is_test")
    antecedent_counts = test_baskets.item_counts().selectExpr(
        "item AS antecedent", "basket_count"
    )
    return skew_aware_join(
        test_baskets.with_pair_counts(with_ordered_pair(train_rules, *RULE_KEYS)),
        antecedent_counts,
        "antecedent",
        "left",
    ).select(
        *RULE_KEYS,
        "train_pair_count",
        "train_confidence_pct",
        zeroifnull("basket_count").alias("test_antecedent_count"),
        col("pair_count").alias("test_pair_count"),
        percent("pair_count", "basket_count").alias("test_confidence_pct"),
    )

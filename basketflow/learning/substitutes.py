"""Find substitute items: products in the same category that share co-purchased items but are rarely bought together."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    count,
    desc,
    expr,
    lit,
    size,
    split,
    struct,
    when,
    zeroifnull,
)

from basketflow.functions.numbers import ratio
from basketflow.functions.text import fold, trigrams
from basketflow.mining.baskets import PAIR_COLUMNS, Baskets
from basketflow.mining.rules import significant_rules
from basketflow.operators.joins import skew_aware_join, union_all
from basketflow.operators.ordering import top_k
from basketflow.sources.scratch import scratch_table


def find_substitutes(
    baskets: Baskets, products: DataFrame, k: int = 5, alpha: float = 0.001
) -> DataFrame:
    """Return the top `k` `substitute` items per `item`, with their `rank`. `products` supplies `category` and `name`.

    An item's companions are the antecedents of its significant association rules, weighted by log lift. Two items in
    the same category must share a companion and co-occur less often than `expected_together`, the count expected by
    chance in one companion's baskets. Rare items seldom co-occur anyway, so one of two kinds of `evidence` is required:

    - 'avoidance': the probability that independent items co-occur this rarely is at most `alpha`;
    - 'name': they never co-occur, and their names share the first word, which identifies the product type.

    `similarity` is the cosine similarity of their companion vectors. `score` is `similarity` times the mean of
    `name_similarity` and the relative shortfall of observed against expected co-occurrences.
    """
    min_surprise = -log(alpha)
    normalized_name = fold(col("name"))
    products = products.withColumns(
        {"article": split(normalized_name, " ")[0], "pieces": trigrams(normalized_name)}
    ).drop("name")
    rules = (
        significant_rules(baskets)
        .withColumnRenamed("consequent", "item")
        .withColumn("weight", F.log("lift"))
    )
    rules = scratch_table(
        rules.select("antecedent", "item", "weight", "pair_count", "antecedent_count")
    )
    norms = rules.groupBy("item").agg(expr("sqrt(sum(weight * weight)) AS length"))
    products = scratch_table(products.join(norms, "item"))
    companions = skew_aware_join(rules, products.drop("pieces"), "item").withColumn(
        "weight", expr("weight / length")
    )
    companions = scratch_table(companions)

    pairs = baskets.with_pair_counts(
        _compare_companions(_candidates(companions, min_surprise), companions)
    )
    for item_col in PAIR_COLUMNS:
        pairs = skew_aware_join(
            pairs,
            products.select("item", struct("*")).toDF(item_col, f"{item_col}_product"),
            item_col,
        )
    # Negative log of the Chernoff bound on the Poisson lower tail.
    surprise = expr(
        "expected_together - pair_count + pair_count * ln(greatest(pair_count, 1) / expected_together)"
    )
    has_name_evidence = expr(
        "pair_count = 0 AND item_a_product.article = item_b_product.article"
    )
    trigram_cols = "item_a_product.pieces", "item_b_product.pieces"
    name_similarity = zeroifnull(
        ratio(size(array_intersect(*trigram_cols)), size(array_union(*trigram_cols)))
    )
    directed_pairs = pairs.where("pair_count < expected_together").select(
        expr("stack(2, item_a, item_b, item_b, item_a) AS (item, substitute)"),
        "item_a_product.category",
        when(surprise >= min_surprise, "avoidance")
        .when(has_name_evidence, "name")
        .alias("evidence"),
        "shared_companions",
        "similarity",
        name_similarity.alias("name_similarity"),
        col("pair_count").alias("baskets_together"),
        "expected_together",
    )
    score_expr = "similarity * (name_similarity + (expected_together - baskets_together) / (expected_together + 1)) / 2"
    scored = directed_pairs.dropna(subset=["evidence"]).withColumn(
        "score", expr(score_expr)
    )
    return top_k(scored, ["item"], [desc("score"), "substitute"], k).select(
        "item", "rank", *scored.columns[1:]
    )


def _candidates(companions: DataFrame, min_expected: float) -> DataFrame:
    """Return pairs eligible for either kind of evidence. Avoidance needs at least `min_expected` expected co-occurrences."""
    group_keys = ["category", "antecedent"]
    max_pair_counts = companions.groupBy(*group_keys).agg(
        F.max("pair_count").alias("commonest")
    )
    avoidance_candidates = skew_aware_join(
        companions, max_pair_counts, group_keys
    ).where(f"pair_count / antecedent_count * commonest >= {min_expected}")
    entries = union_all(
        [companions, avoidance_candidates.withColumn("article", lit(" "))]
    )
    return (
        Baskets.of(entries, "antecedent", ["category", "article"])
        .pairs()
        .select(*PAIR_COLUMNS)
        .distinct()
    )


def _compare_companions(pairs: DataFrame, companions: DataFrame) -> DataFrame:
    """Aggregate each pair's shared companions into a count, a cosine similarity and an expected co-occurrence count."""
    companion_stats = companions.select(
        "antecedent", "item", struct("weight", "pair_count", "antecedent_count")
    )
    with_a_stats = skew_aware_join(
        pairs, companion_stats.toDF("antecedent", "item_a", "a"), "item_a"
    )
    with_both_stats = skew_aware_join(
        with_a_stats,
        companion_stats.toDF("antecedent", "item_b", "b"),
        ["antecedent", "item_b"],
    )
    return with_both_stats.groupBy(*PAIR_COLUMNS).agg(
        count("*").alias("shared_companions"),
        expr("sum(a.weight * b.weight) AS similarity"),
        expr(
            "max(a.pair_count / a.antecedent_count * b.pair_count) AS expected_together"
        ),
    )

"""Graph algorithms on the co-purchase graph, where an edge connects two items that are bought together."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
)

from basketflow.functions.numbers import meets_min_share
from basketflow.mining.baskets import PAIR_COLUMNS, with_ordered_pair
from basketflow.mining.rules import RULE_KEYS
from basketflow.operators.joins import skew_aware_join, union_all
from basketflow.sources.scratch import materialize_with_metrics, scratch_table

# PageRank iterations between convergence checks. Each check also truncates the lineage.
_STEPS_PER_CONVERGENCE_CHECK = 6


def find_strong_edges(rules: DataFrame, min_confidence: Fraction) -> DataFrame:
    """Return the pairs `item_a` < `item_b` whose rules meet `min_confidence` in both directions."""
    confident_rules = with_ordered_pair(
        rules.where(meets_min_share("pair_count", "antecedent_count", min_confidence)),
        *RULE_KEYS,
    )
    return (
        confident_rules.groupBy(*PAIR_COLUMNS).count().where("count = 2").drop("count")
    )


def find_item_families(edges: DataFrame) -> DataFrame:
    """Find the connected components of the item graph.

    Returns one row per `item` that has an edge, with the smallest item in its component as `family`,
    the component size as `family_size` and the item's degree as `link_count`.
    """
    edges = scratch_table(edges)
    endpoints = edges.select(explode(array(*PAIR_COLUMNS)).alias("item"))
    degrees = endpoints.groupBy("item").agg(count("*").alias("link_count"))
    star_edges = _contract_to_stars(edges)
    family_sizes = star_edges.groupBy(col("item_a").alias("family")).agg(
        (count("*") + 1).alias("family_size")
    )
    members = degrees.join(
        star_edges.withColumnRenamed("item_b", "item"), "item", "left"
    )
    members = members.withColumn("family", coalesce("item_a", "item"))
    return skew_aware_join(members, family_sizes, "family").select(
        "item", "family", "family_size", "link_count"
    )


def compute_pagerank(
    rules: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each item's `partner_count` and PageRank `score`, using rules as edges weighted by `pair_count`.

    Edge weights are symmetric, so the transition matrix has real eigenvalues and each step can be
    over-relaxed by a known factor (Chebyshev iteration; Golub and Varga, 1961). This needs about a
    quarter as many steps as power iteration. Iteration stops when an unaccelerated step would give no
    score a relative change above `tolerance`. While iterating, scores are scaled to a mean of 1.
    """
    edges = rules.selectExpr("antecedent AS item", "consequent", "pair_count")
    items = edges.groupBy("item").agg(
        count("*").alias("partner_count"), F.sum("pair_count").alias("weight")
    )
    items, item_metrics = materialize_with_metrics(
        items, items=count("*"), weight=avg("weight")
    )
    # Add a zero-weight self-loop to every item so that each step can carry the item's previous scores forward.
    transitions = skew_aware_join(edges, items, "item", "left").selectExpr(
        "item", "consequent", "pair_count / weight AS share"
    )
    edges = scratch_table(
        union_all(
            [transitions, items.selectExpr("item", "item AS consequent", "0D AS share")]
        )
    )

    initial_score = 1 - damping + damping * col("weight") / lit(item_metrics["weight"])
    scores = items.select(
        "item", initial_score.alias("score"), initial_score.alias("earlier")
    )
    for step, relaxation_factor in enumerate(_chebyshev_weights(damping), 1):
        scores = _pagerank_step(edges, scores, damping, relaxation_factor)
        if step % _STEPS_PER_CONVERGENCE_CHECK == 0:
            scores, convergence_metrics = materialize_with_metrics(
                scores, most=F.max("movement")
            )
            if (convergence_metrics["most"] or 0) <= tolerance:
                break
    return items.join(scores, "item").select(
        "item", "partner_count", (col("score") / item_metrics["items"]).alias("score")
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - damping**2 * factor / 4)
        yield factor


def _pagerank_step(
    edges: DataFrame, scores: DataFrame, damping: float, relaxation_factor: float
) -> DataFrame:
    """Run one PageRank iteration.

    Returns the new `score`, the previous score as `earlier`, and the relative change of an
    unaccelerated step as `movement`.
    """
    contributions = skew_aware_join(edges, scores, "item").groupBy("consequent")
    return contributions.agg(
        expr(f"1 - {damping}D + {damping}D * sum(share * score) AS stepped"),
        expr("max(if(item = consequent, score, NULL)) AS score"),
        expr("max(if(item = consequent, earlier, NULL)) AS earlier"),
    ).selectExpr(
        "consequent AS item",
        f"earlier + {relaxation_factor}D * (stepped - earlier) AS score",
        "score AS earlier",
        "abs(try_divide(score, stepped) - 1) AS movement",
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges until each component is a star, with its smallest item as `item_a` and the others as `item_b`.

    Alternates the large-star and small-star operations of Kiveris et al. (2014). The number of
    iterations is logarithmic in the path length, and the number of edges never increases.
    """
    while True:
        neighbours = union_all(
            [edges, edges.selectExpr("item_b AS item_a", "item_a AS item_b")]
        )
        min_neighbours = neighbours.groupBy("item_a").agg(
            F.min(least(*PAIR_COLUMNS)).alias("smallest")
        )
        edges = skew_aware_join(edges, min_neighbours, "item_a").selectExpr(
            "smallest AS item_a", "item_b"
        )

        min_neighbours = edges.groupBy("item_b").agg(F.min("item_a").alias("smallest"))
        edges = skew_aware_join(edges, min_neighbours, "item_b")
        edges = edges.selectExpr(
            "smallest AS item_a", "if(item_a = smallest, item_b, item_a) AS item_b"
        )
        edges = scratch_table(edges.distinct())

        endpoints = edges.selectExpr(
            "stack(2, item_a, false, item_b, true) AS (item, hangs)"
        ).groupBy("item")
        if (
            endpoints.agg((bool_or("hangs") & (count("*") > 1)).alias("unsettled"))
            .where("unsettled")
            .isEmpty()
        ):
            return edges

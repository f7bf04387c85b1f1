"""Suggest items for carts or customers from the association rules that their items trigger.

Joining items to all of their rules would be quadratic: a carrier bag is in most carts and has a rule
for most products. Instead, each antecedent's rules are paginated, best first, and further pages are
read for a cart or customer only if they could still change its suggestions (the threshold algorithm
of Fagin, Lotem and Naor, 2003). The result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from basketflow.mining.rules import RULE_KEYS, confidence_sort_keys
from basketflow.operators.joins import (
    skew_aware_join,
    repartition_for_explode,
    union_all,
)
from basketflow.operators.ordering import RangePartitionedRows, top_k, with_sort_key
from basketflow.operators.sizing import KeyPartitioning
from basketflow.sources.scratch import scratch_table

PAGE_SIZE = 6

# Sentinel priorities that sort before and after every rule's priority.
_OWNED_MARKER = -1
_UNLIMITED = 2**63 - 1


@dataclass(frozen=True)
class RuleIndex:
    """Rules with a global `priority` (lowest is most confident) and a 0-based `place` within their antecedent."""

    rules: DataFrame
    page_size: int = PAGE_SIZE

    @classmethod
    def of(cls, rules: DataFrame, page_size: int = PAGE_SIZE) -> RuleIndex:
        """Index the output of `mine_rules`. Ties in confidence are broken by consequent, then antecedent."""
        rules = rules.select(
            *RULE_KEYS, "pair_count", "antecedent_count", "confidence_pct"
        )
        ranked_rules = with_sort_key(
            rules, confidence_sort_keys("consequent", "antecedent"), "priority"
        )
        rules_by_antecedent = RangePartitionedRows.of(
            ranked_rules.select(*RULE_KEYS, "confidence_pct", "priority"),
            ["antecedent"],
            ["priority"],
        )
        indexed_rules = rules_by_antecedent.with_running_sums(
            place=lit(1)
        ).rows.withColumn("place", col("place") - 1)
        return cls(scratch_table(indexed_rules), page_size)

    def suggest(self, contents: DataFrame, owner_col: str, k: int) -> DataFrame:
        """Return the top `k` items that each owner in `contents` lacks, with their `rank` and source rule."""
        owned_items = scratch_table(
            contents.selectExpr(owner_col, "item AS antecedent").distinct()
        )
        partitioning = KeyPartitioning.of(
            owned_items, owner_col, growth=self.page_size + 1
        )
        first_pages = self.rules.where(col("place") < self.page_size)
        initial_top_k = scratch_table(
            _best(
                skew_aware_join(owned_items, first_pages, "antecedent"),
                owned_items,
                partitioning,
                k,
            )
        )
        final_top_k = _best(
            union_all(
                [
                    initial_top_k,
                    self._further_pages(owned_items, initial_top_k, owner_col, k),
                ]
            ),
            owned_items,
            partitioning,
            k,
        )
        suggestions = skew_aware_join(
            final_top_k,
            self.rules.select("priority", "antecedent", "confidence_pct"),
            "priority",
            "left",
        )
        return suggestions.select(
            owner_col, "rank", "consequent", "antecedent", "confidence_pct"
        )

    def _further_pages(
        self, owned_items: DataFrame, initial_top_k: DataFrame, owner_col: str, k: int
    ) -> DataFrame:
        """Return the rules beyond the first page that outrank an owner's current `k`-th suggestion."""
        paged_rules = self.rules.selectExpr(
            *RULE_KEYS, "priority", f"place DIV {self.page_size} AS page"
        )
        page_requests = self._page_requests(owned_items, initial_top_k, owner_col, k)
        return skew_aware_join(
            page_requests, paged_rules, ["antecedent", "page"]
        ).where("priority < to_beat")

    def _page_requests(
        self, owned_items: DataFrame, initial_top_k: DataFrame, owner_col: str, k: int
    ) -> DataFrame:
        """Return each existing `page` after the first that an owner must read, with the priority threshold `to_beat`.

        A rule that makes the top `k` can be preceded only by rules for owned items or better
        suggestions, which bounds the scan depth.
        """
        scan_depths = owned_items.groupBy(owner_col).agg(
            (count("*") + k - 1).alias("depth")
        )
        thresholds = initial_top_k.where(col("rank") == k).selectExpr(
            owner_col, "priority AS to_beat"
        )
        scan_limits = scan_depths.join(thresholds, owner_col, "left").withColumn(
            "to_beat", coalesce("to_beat", lit(_UNLIMITED))
        )
        unread_rules = self.rules.where(col("place") >= self.page_size).groupBy(
            "antecedent"
        )
        unread_rules = unread_rules.agg(
            F.min("priority").alias("priority"), F.max("place").alias("last_place")
        )
        pending_scans = skew_aware_join(
            skew_aware_join(owned_items, unread_rules, "antecedent"),
            scan_limits,
            owner_col,
        )
        pending_scans = repartition_for_explode(
            pending_scans.where(f"priority < to_beat AND depth > {self.page_size}"),
            owner_col,
            "antecedent",
        )
        last_page_expr = f"least(depth - 1, last_place) DIV {self.page_size}"
        return pending_scans.selectExpr(
            owner_col,
            "antecedent",
            "to_beat",
            f"explode(sequence(1, {last_page_expr})) AS page",
        )


def _best(
    triggered_rules: DataFrame,
    owned_items: DataFrame,
    partitioning: KeyPartitioning,
    k: int,
) -> DataFrame:
    """Return each owner's top `k` consequents, ranked by their best rule.

    Owned items are added with a sentinel priority that outranks every rule, so they can be filtered
    out after the aggregation.
    """
    owner_col = partitioning.key
    owned_markers = owned_items.selectExpr(
        owner_col, "antecedent AS consequent", f"{_OWNED_MARKER} AS priority"
    )

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        best_priorities = candidates.groupBy(owner_col, "consequent").agg(
            F.min("priority").alias("priority")
        )
        return top_k(
            best_priorities.where(col("priority") != _OWNED_MARKER),
            [owner_col],
            ["priority"],
            k,
        )

    return partitioning.per_key(
        union_all([triggered_rules.select(*owned_markers.columns), owned_markers]),
        rank_candidates,
    )

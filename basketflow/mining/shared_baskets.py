"""Item and pair counts for baskets that belong to several groups, such as overlapping report selections.

Pairs are generated once per basket rather than once per group. Each basket has a bitmask with one bit per group, and
each pair gets an array of counters, one per bit. Only counts that meet the threshold become per-group rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, expr, posexplode, row_number

from basketflow.mining.baskets import (
    OVERSIZED_BLOCK_THRESHOLD,
    PAIR_COLUMNS,
    Baskets,
    OversizedBaskets,
    is_oversized,
)
from basketflow.operators.joins import copartitioned_join, skew_aware_join
from basketflow.operators.sizing import (
    SALT_COL,
    KeyPartitioning,
    repartition_by_size,
    repartition_clustered,
)
from basketflow.sources.scratch import materialize_with_metrics, scratch_table

# Maximum groups per bitmask. More groups are split across several masks to keep the counter arrays short.
MAX_MASK_BITS = 16


@dataclass(frozen=True)
class GroupBitmasks:
    """Group membership encoded as bitmasks.

    A `panel` is a set of groups that share one bitmask. `seats` maps each `group` to its `panel` and
    `bit`, and `of_baskets` holds each basket's `mask` per panel.
    """

    group: str
    seats: DataFrame
    bits: int
    of_baskets: DataFrame

    @classmethod
    def of(
        cls,
        group: str,
        groups: DataFrame,
        memberships: DataFrame,
        key: str,
        by: Sequence[str],
    ) -> GroupBitmasks:
        """Assign a bit to each group and build the baskets' masks.

        `groups` lists the values of `group` within the baskets' existing grouping columns `by`, and
        `memberships` lists the baskets in each group.
        """
        group_index = row_number().over(Window.partitionBy(*by).orderBy(group)) - 1
        bit_assignments = groups.select(*by, group).withColumn("number", group_index)
        panel = F.min(group).over(
            Window.partitionBy(*by, expr(f"number DIV {MAX_MASK_BITS}"))
        )
        bit_assignments = bit_assignments.withColumns(
            {"panel": panel, "bit": col("number") % MAX_MASK_BITS}
        )
        bit_assignments, metrics = materialize_with_metrics(
            bit_assignments, last_bit=F.max("bit")
        )

        membership_bits = skew_aware_join(
            memberships.select(*by, key, group), bit_assignments, [*by, group]
        )
        masks = membership_bits.groupBy(*by, key, "panel").agg(
            expr("bit_or(shiftleft(1, bit)) AS mask")
        )
        return cls(
            group,
            bit_assignments.select("panel", "bit", group),
            1 + (metrics["last_bit"] or 0),
            masks,
        )


@dataclass(frozen=True)
class SharedBaskets:
    """Baskets with group bitmasks, usable in place of `Baskets` for rule mining."""

    masked: Baskets
    masks: GroupBitmasks

    @classmethod
    def of(cls, baskets: Baskets, masks: GroupBitmasks) -> SharedBaskets:
        """Regroup the baskets by their masks, dropping their original grouping columns.

        The join needs no shuffle if the baskets and masks are co-partitioned.
        """
        blocks = copartitioned_join(
            baskets.blocks, masks.of_baskets, [baskets.key], baskets.by
        ).drop(*baskets.by)
        return cls(Baskets.stored(blocks, baskets.key, ("panel", "mask")), masks)

    @property
    def by(self) -> tuple[str]:
        """The grouping column."""
        return (self.masks.group,)

    def multi_item(self) -> SharedBaskets:
        """Return the baskets with two or more items."""
        return replace(self, masked=self.masked.multi_item())

    def totals(self) -> DataFrame:
        """Count the baskets in each group as `total_baskets`."""
        return self._counted(
            self.masked.blocks.where("block = 0").select("panel", "mask"),
            "total_baskets",
        )

    def item_counts(self) -> DataFrame:
        """Count the baskets that contain each `item` per group, as `basket_count`."""
        return self._counted(
            self.masked.members().drop(self.masked.key), "basket_count"
        )

    def lists_all_pairs(self, min_count: int) -> bool:
        """Return whether all pairs are enumerated at this threshold, with no separate `OversizedBaskets` pass."""
        return min_count == 1 or self.masked.most_blocks < OVERSIZED_BLOCK_THRESHOLD

    def rule_counts(self, min_count: int) -> DataFrame:
        """Return `pair_counts` in both directions, with `antecedent_count`. Requires `lists_all_pairs` to be true.

        Each pair is joined to its antecedent's counts once for all groups, and is exploded into
        per-group rows only after that shuffle.
        """
        pair_counters = scratch_table(self._counters(self._pairs(), min_count))
        both_directions_expr = (
            "stack(2, item_a, item_b, item_b, item_a) AS (antecedent, consequent)"
        )
        directed_pairs = pair_counters.selectExpr(
            "panel", both_directions_expr, "counters"
        )
        antecedent_counters = self._counters(
            self.masked.members().drop(self.masked.key)
        ).toDF("panel", "antecedent", "holders")
        partitioning = KeyPartitioning.of(
            directed_pairs, "antecedent", growth=self.masks.bits
        )
        join_inputs = partitioning.split(
            directed_pairs, "consequent"
        ), partitioning.in_every_part(antecedent_counters)
        rules = self._per_group(
            copartitioned_join(*join_inputs, ["antecedent", SALT_COL], ["panel"]),
            "pair_count",
            min_count,
        )
        return rules.selectExpr(
            *self.by,
            "antecedent",
            "consequent",
            "pair_count",
            "holders[bit] AS antecedent_count",
        )

    def pair_counts(self, min_count: int = 1) -> DataFrame:
        """Return the pairs that occur in at least `min_count` baskets of a group, with their exact `pair_count`."""
        if self.lists_all_pairs(min_count):
            return self._counted(self._pairs(), "pair_count", min_count)
        oversized_members = scratch_table(
            self._counted(self.masked.where(is_oversized()).members(), "once").drop(
                "once"
            )
        )
        regular_baskets = self.masked.where(~is_oversized())
        # Oversized baskets only affect pairs of their own items. All other pairs must meet the threshold without them.
        oversized_items = scratch_table(oversized_members.select("item").distinct())
        num_counters = regular_baskets.pair_counters()
        pairs = repartition_clustered(
            regular_baskets.pairs(), num_counters, *PAIR_COLUMNS
        )
        unaffected_counts = self._counted(pairs, "pair_count", min_count)
        affected_pairs = regular_baskets.pairs()
        for side in PAIR_COLUMNS:
            unaffected_counts = skew_aware_join(
                unaffected_counts,
                oversized_items.selectExpr(f"item AS {side}", f"1 AS {side}_held"),
                side,
                "left",
            )
            affected_pairs = skew_aware_join(
                affected_pairs, oversized_items.toDF(side), side, "left_semi"
            )
        unaffected_counts = unaffected_counts.where(
            "item_a_held IS NULL OR item_b_held IS NULL"
        ).drop("item_a_held", "item_b_held")
        oversized_baskets = OversizedBaskets.of(
            oversized_members, self.masked.key, self.by, min_count
        )
        affected_pairs = self._counted(
            repartition_by_size(affected_pairs, num_counters, "panel", *PAIR_COLUMNS),
            "pair_count",
        )
        return unaffected_counts.unionByName(
            oversized_baskets.added_to(affected_pairs, counters=num_counters)
        )

    def _pairs(self) -> DataFrame:
        return repartition_clustered(
            self.masked.pairs(), self.masked.pair_counters(), *PAIR_COLUMNS
        )

    def _counted(self, df: DataFrame, name: str, min_count: int = 1) -> DataFrame:
        """For each group, count the rows whose mask has the group's bit set, grouping by all other columns."""
        key_columns = df.drop("panel", "mask", SALT_COL).columns
        return self._per_group(self._counters(df, min_count), name, min_count).select(
            *self.by, *key_columns, name
        )

    def _counters(self, df: DataFrame, min_count: int = 1) -> DataFrame:
        """Count rows per `panel` into a `counters` array indexed by bit, keeping arrays where any count meets `min_count`."""
        counters = array(
            *(
                F.sum(expr(f"shiftright(mask, {bit}) & 1"))
                for bit in range(self.masks.bits)
            )
        )
        counts = df.groupBy(*df.drop("mask").columns).agg(counters.alias("counters"))
        return counts.where(array_max("counters") >= min_count).drop(SALT_COL)

    def _per_group(self, counts: DataFrame, name: str, min_count: int) -> DataFrame:
        counts_per_bit = counts.select("*", posexplode("counters").alias("bit", name))
        return skew_aware_join(
            counts_per_bit.where(col(name) >= min_count),
            self.masks.seats,
            ["panel", "bit"],
        )

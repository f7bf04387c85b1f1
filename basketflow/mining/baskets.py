"""Item and pair counting for baskets of any size.

A basket is stored as blocks of about `BLOCK_SIZE` items. Nearly all baskets fit in one block, so their
pairs are generated without a shuffle. Larger baskets are hash-partitioned into several blocks, and each
combination of two blocks is processed separately. Row size and task size therefore do not grow with the
largest basket.

When the minimum pair count is above 1, oversized baskets skip full pair enumeration; see `OversizedBaskets`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
)

from basketflow.operators.joins import (
    skew_aware_join,
    repartition_for_explode,
    union_all,
)
from basketflow.operators.sizing import KeyPartitioning, repartition_by_size
from basketflow.sources.scratch import materialize_with_metrics, scratch_table

BLOCK_SIZE = 256

# At or above this block count, looking up candidate pairs in a basket is cheaper than enumerating all its pairs.
OVERSIZED_BLOCK_THRESHOLD = 8

PAIR_COLUMNS = ("item_a", "item_b")

_FEW_ITEMS = 1500


@dataclass(frozen=True)
class Baskets:
    """The distinct items per `key`. Counts are computed separately for each group of the `by` columns.

    `blocks` has the `by` columns, the key, `block`, `block_count` and the sorted `items`. Blocks are
    numbered from 0. Empty blocks have no row, but block 0 is never empty.
    """

    blocks: DataFrame
    key: str
    by: tuple[str, ...]
    most_blocks: int

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        key: str = "order_id",
        by: Sequence[str] = (),
        block_size: int = BLOCK_SIZE,
    ) -> Baskets:
        """Group `item` values into baskets. `lines` may contain duplicates, but no nulls in the columns used.

        Basket sizes are estimated before splitting into blocks. If `lines` has an `is_bulk` column, only
        baskets where it is true are sized and split.
        """
        return cls.stored(
            _collect_block_items(_assign_blocks(lines, [*by, key], block_size)), key, by
        )

    @classmethod
    def dealt(
        cls, lines: DataFrame, layout: KeyPartitioning, by: Sequence[str] = ()
    ) -> Baskets:
        """Like `of`, but keep the `layout` partitioning for one downstream step instead of materializing.

        The maximum block count is not measured, so any basket may be oversized.
        """
        blocks = layout.per_key(
            _assign_blocks(lines, [*by, layout.key], BLOCK_SIZE), _collect_block_items
        )
        return cls(blocks, layout.key, tuple(by), OVERSIZED_BLOCK_THRESHOLD)

    @classmethod
    def stored(cls, blocks: DataFrame, key: str, by: Sequence[str]) -> Baskets:
        """Eagerly materialize `blocks` as baskets, recording the maximum block count during the write."""
        blocks, metrics = materialize_with_metrics(
            blocks, most_blocks=F.max("block_count")
        )
        return cls(blocks, key, tuple(by), metrics["most_blocks"] or 1)

    def where(self, condition: Column | str) -> Baskets:
        """Filter the baskets by a condition on their key or group."""
        return replace(self, blocks=self.blocks.where(condition))

    def grouped_by(self, group: str, memberships: DataFrame) -> Baskets:
        """Replicate each basket for every `group` it has in `memberships`, replacing the previous grouping."""
        basket_keys = [*self.by, self.key]
        groups = memberships.groupBy(*basket_keys).agg(collect_set(group).alias(group))
        joined = skew_aware_join(self.blocks, groups, basket_keys).drop(*self.by)
        joined, metrics = materialize_with_metrics(
            joined, most_blocks=F.max("block_count")
        )
        return Baskets(
            joined.withColumn(group, explode(group)),
            self.key,
            (group,),
            metrics["most_blocks"] or 1,
        )

    def multi_item(self) -> Baskets:
        """Return the baskets with two or more items."""
        return self.where("size(items) > 1 OR block_count > 1")

    def only(self, items: DataFrame) -> Baskets:
        """Restrict each basket to the `item` values that `items` lists for its group."""
        return Baskets.of(
            skew_aware_join(self.members(), items, [*self.by, "item"], "left_semi"),
            self.key,
            self.by,
        )

    def members(self) -> DataFrame:
        """Return one row per basket and `item`."""
        return self.blocks.select(*self.by, self.key, explode("items").alias("item"))

    def totals(self) -> DataFrame:
        """Count the baskets per group, as `total_baskets`."""
        return (
            self.blocks.where("block = 0")
            .groupBy(*self.by)
            .agg(count("*").alias("total_baskets"))
        )

    def size_counts(self) -> DataFrame:
        """Return the number of baskets and the `pair_count` they generate, per group and `basket_size`."""
        sizes = self.blocks.groupBy(*self.by, self.key).agg(
            F.sum(size("items")).alias("basket_size")
        )
        counts = sizes.groupBy(*self.by, "basket_size").agg(
            count("*").alias("basket_count")
        )
        return counts.withColumn(
            "pair_count", expr("basket_size * (basket_size - 1) DIV 2 * basket_count")
        )

    def item_counts(self) -> DataFrame:
        """Count the baskets containing each `item` per group, as `basket_count`."""
        return (
            self.members()
            .groupBy(*self.by, "item")
            .agg(count("*").alias("basket_count"))
        )

    def pairs(self) -> DataFrame:
        """Return each pair `item_a` < `item_b` once per basket that contains both items."""
        intra_block_pairs = self.blocks.select(
            *self.by, "items", posexplode("items").alias("place", "item_a")
        ).select(
            *self.by,
            "item_a",
            explode(expr("slice(items, place + 2, size(items))")).alias("item_b"),
        )
        if self.most_blocks == 1:
            return intra_block_pairs
        block_pair_keys = [*self.by, self.key, "low", "high"]
        replicated_blocks = (
            self.blocks.where("block_count > 1")
            .withColumn(
                "other",
                explode(expr("array_remove(sequence(0, block_count - 1), block)")),
            )
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
        )
        block_pairs = (
            repartition_for_explode(replicated_blocks, *block_pair_keys)
            .groupBy(*block_pair_keys)
            .agg(collect_list("items").alias("sides"))
        )
        cross_block_pairs = _explode_pairs(
            block_pairs.selectExpr(
                *self.by, "get(sides, 0) AS items_a", "get(sides, 1) AS items_b"
            )
        )
        return union_all([intra_block_pairs, with_ordered_pair(cross_block_pairs)])

    def pair_counters(self) -> int:
        """Estimate an upper bound on distinct `pairs`, or return 0 if there are few enough items to fit in one task."""
        estimated_pairs, estimated_items = self.blocks.selectExpr(
            "zeroifnull(sum(size(items) * (bigint(size(items)) * block_count - 1) DIV 2))",
            "approx_count_distinct(array_max(items))",
        ).first()
        return estimated_pairs if estimated_items > _FEW_ITEMS else 0

    def pairs_with(self, other: Baskets) -> DataFrame:
        """Pair each `item_a` of a basket with each `item_b` of the basket with the same key in `other`."""
        basket_keys = [*self.by, self.key]
        left = self.blocks.selectExpr(
            *basket_keys, "block AS block_a", "items AS items_a"
        )
        right = other.blocks.selectExpr(
            *basket_keys, "block AS block_b", "items AS items_b"
        )
        block_pairs = repartition_for_explode(
            skew_aware_join(left, right, basket_keys),
            *basket_keys,
            "block_a",
            "block_b",
        )
        return _explode_pairs(block_pairs.select(*self.by, "items_a", "items_b"))

    def pair_counts(self, min_count: int = 1) -> DataFrame:
        """Return the pairs that occur in at least `min_count` baskets per group, with their exact `pair_count`."""
        if min_count == 1 or self.most_blocks < OVERSIZED_BLOCK_THRESHOLD:
            pairs = repartition_by_size(
                self.pairs(), self.pair_counters(), *self.by, *PAIR_COLUMNS
            )
            return _counted(pairs).where(col("pair_count") >= min_count)
        oversized = OversizedBaskets.of(
            self.where(is_oversized()).members(), self.key, self.by, min_count
        )
        regular = self.where(~is_oversized())
        return oversized.added_to(
            regular.pairs().withColumn("pair_count", lit(1)),
            counters=regular.pair_counters(),
        )

    def pair_counts_with(self, other: Baskets, min_count: int = 1) -> DataFrame:
        """Like `pair_counts`, but for the pairs returned by `pairs_with`."""
        if (
            min_count == 1
            or max(self.most_blocks, other.most_blocks) < OVERSIZED_BLOCK_THRESHOLD
        ):
            return _counted(self.pairs_with(other)).where(
                col("pair_count") >= min_count
            )
        basket_keys = [*self.by, self.key]
        oversized_keys = union_all(
            side.blocks.where(is_oversized()).select(*basket_keys)
            for side in (self, other)
        )
        oversized_keys = scratch_table(oversized_keys.distinct())

        def filter_both_sides(how: str) -> list[Baskets]:
            return [
                replace(
                    side,
                    blocks=skew_aware_join(
                        side.blocks, oversized_keys, basket_keys, how
                    ),
                )
                for side in (self, other)
            ]

        left, right = (
            OversizedBaskets.of(side.members(), self.key, self.by, min_count)
            for side in filter_both_sides("left_semi")
        )
        return left.added_to(
            Baskets.pairs_with(*filter_both_sides("left_anti")).withColumn(
                "pair_count", lit(1)
            ),
            right,
        )

    def with_pair_counts(self, pairs: DataFrame) -> DataFrame:
        """Add the `pair_count`, possibly 0, to rows that have the `by` columns and `item_a` < `item_b`.

        Regular baskets are filtered to the requested items before pair generation. For oversized baskets,
        the requested pairs are looked up with joins.
        """
        pairs = scratch_table(pairs)
        pair_keys = [*self.by, *PAIR_COLUMNS]
        items = pairs.select(
            *self.by, explode(array(*PAIR_COLUMNS)).alias("item")
        ).distinct()
        occurrences = self.where(~is_oversized()).only(items).pairs()
        if self.most_blocks >= OVERSIZED_BLOCK_THRESHOLD:
            members_a, members_b = (
                self.where(is_oversized()).members().withColumnRenamed("item", side)
                for side in PAIR_COLUMNS
            )
            matched_a = skew_aware_join(
                pairs.select(*pair_keys).distinct(), members_a, [*self.by, "item_a"]
            )
            matched_both = skew_aware_join(
                matched_a, members_b, [*self.by, self.key, "item_b"], "left_semi"
            )
            occurrences = occurrences.unionByName(matched_both.select(*pair_keys))
        return skew_aware_join(pairs, _counted(occurrences), pair_keys, "left").fillna(
            0, ["pair_count"]
        )


@dataclass(frozen=True)
class OversizedBaskets:
    """Baskets too large for full pair enumeration, prepared for counting pairs with a support of at least `min_count`.

    A pair that occurs in no regular basket must occur in at least `min_count` oversized baskets, and so must
    both of its items. Pairs are enumerated only for these `common` items. A pair with a `rare` item is looked
    up in the few oversized baskets that contain that item.
    """

    members: DataFrame
    common: Baskets
    rare: DataFrame
    min_count: int

    @classmethod
    def of(
        cls, members: DataFrame, key: str, by: Sequence[str], min_count: int
    ) -> OversizedBaskets:
        """Build from a DataFrame with one row per oversized basket and `item`."""
        item_keys = [*by, "item"]
        item_flags = members.groupBy(*item_keys).agg(
            (count("*") >= min_count).alias("is_common")
        )
        flagged_members = scratch_table(skew_aware_join(members, item_flags, item_keys))
        rare = (
            flagged_members.where("NOT is_common")
            .groupBy(*item_keys)
            .agg(collect_list(key).alias("holders"))
        )
        return cls(
            flagged_members.drop("is_common"),
            Baskets.of(flagged_members.where("is_common"), key, by),
            rare,
            min_count,
        )

    def added_to(
        self,
        regular_counts: DataFrame,
        partners: OversizedBaskets | None = None,
        counters: int = 0,
    ) -> DataFrame:
        """Add these baskets to the `pair_count` values in `regular_counts` and return the pairs that reach `min_count`.

        With `partners`, `item_a` comes from these baskets and `item_b` from the partner basket with the same key.
        `counters` estimates the maximum number of distinct pairs in `regular_counts` and is used to size partitions.
        """
        by, key = self.common.by, self.common.key
        common_pairs = (
            self.common.pairs_with(partners.common) if partners else self.common.pairs()
        )
        counts = union_all(
            [regular_counts, common_pairs.withColumn("pair_count", lit(1))]
        )
        counts = repartition_by_size(counts, counters, *by, *PAIR_COLUMNS)
        counts = counts.groupBy(*by, *PAIR_COLUMNS).agg(
            F.sum("pair_count").alias("pair_count")
        )

        baskets_by_side = dict(zip(PAIR_COLUMNS, (self, partners or self)))
        for side, oversized in baskets_by_side.items():
            counts = skew_aware_join(
                counts,
                oversized.rare.toDF(*by, side, f"{side}_holders"),
                [*by, side],
                "left",
            )
        lookups = counts.selectExpr(
            *by,
            *PAIR_COLUMNS,
            "pair_count",
            "if(item_a_holders IS NULL, 'item_a', 'item_b') AS side",
            "if(item_a_holders IS NULL, item_a, item_b) AS item",
            f"explode_outer(coalesce(item_a_holders, item_b_holders)) AS {key}",
        )
        members = union_all(
            baskets_by_side[side].members.selectExpr(
                "*", f"'{side}' AS side", "1 AS held"
            )
            for side in PAIR_COLUMNS
        )
        lookup_results = skew_aware_join(
            lookups, members, [*by, key, "side", "item"], "left"
        )
        lookup_results = lookup_results.where(
            f"held IS NOT NULL OR pair_count >= {self.min_count}"
        ).groupBy(*by, *PAIR_COLUMNS)
        totals = lookup_results.agg(
            (F.first("pair_count") + count("held")).alias("pair_count")
        )
        return totals.where(col("pair_count") >= self.min_count)


def with_ordered_pair(
    pairs: DataFrame, first: str = "item_a", second: str = "item_b"
) -> DataFrame:
    """Set `item_a` and `item_b` to the smaller and the larger of two columns."""
    return pairs.withColumns(
        {"item_a": least(first, second), "item_b": greatest(first, second)}
    )


def is_oversized() -> Column:
    """Return whether a block belongs to a basket that is too large for full pair enumeration."""
    return col("block_count") >= OVERSIZED_BLOCK_THRESHOLD


def _counted(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*pairs.columns).agg(count("*").alias("pair_count"))


def _assign_blocks(
    lines: DataFrame, basket_keys: list[str], block_size: int
) -> DataFrame:
    is_bulk = col("is_bulk") if "is_bulk" in lines.columns else lit(True)
    single_block_lines = lines.where(~is_bulk).selectExpr(
        *basket_keys, "item", "0 AS block", "1 AS block_count"
    )
    return union_all(
        [
            single_block_lines,
            _split_into_blocks(
                lines.where(is_bulk).select(*basket_keys, "item"),
                basket_keys,
                block_size,
            ),
        ]
    )


def _collect_block_items(placed: DataFrame) -> DataFrame:
    return placed.groupBy(*placed.drop("item").columns).agg(
        sort_array(collect_set("item")).alias("items")
    )


def _split_into_blocks(
    lines: DataFrame, basket_keys: list[str], block_size: int
) -> DataFrame:
    """Add each line's `block` and its basket's `block_count`. The item with the smallest hash goes to block 0."""
    blocks_needed = ceil(approx_count_distinct("item", rsd=0.25) / block_size).cast(
        "int"
    )
    sizes = lines.groupBy(*basket_keys).agg(
        blocks_needed.alias("block_count"), F.min(F.hash("item")).alias("offset")
    )
    return skew_aware_join(
        lines, sizes.where("block_count > 1"), basket_keys, "left"
    ).selectExpr(
        *lines.columns,
        "zeroifnull(int((bigint(hash(item)) - offset) % block_count)) AS block",
        "coalesce(block_count, 1) AS block_count",
    )


def _explode_pairs(block_pairs: DataFrame) -> DataFrame:
    exploded_a = block_pairs.withColumn("item_a", explode("items_a")).drop("items_a")
    return exploded_a.withColumn("item_b", explode("items_b")).drop("items_b")

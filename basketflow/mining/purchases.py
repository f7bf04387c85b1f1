"""Build the order-item purchase data that the mining jobs share as input."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    size,
    sort_array,
)

from basketflow.mining.baskets import BLOCK_SIZE, Baskets
from basketflow.mining.shared_baskets import GroupBitmasks, SharedBaskets
from basketflow.mining.vocabulary import Vocabulary
from basketflow.operators.joins import skew_aware_join, union_all
from basketflow.operators.model import SalesJoinInputs
from basketflow.operators.selections import FACETS, SelectedSales, Selection
from basketflow.schema import Layer
from basketflow.session import run_concurrently
from basketflow.sources.scratch import materialize_with_metrics, scratch_table

# Assumed join fan-out of an order line, unless its product id has more rows than this in the catalogue.
_ITEMS_PER_LINE = 4
# Basket size at which deduplicating order lines is worth a separate pass.
_HOT_BASKET_ITEMS = 1 << 16


@dataclass(frozen=True)
class Catalogue:
    """Mapping from `product_id` to encoded `item` ids.

    Product ids with the same name share an item, and a product id with two names maps to two items.
    `crowded_ids` lists the product ids that may have an unusually high fan-out.
    """

    entries: DataFrame
    vocabulary: Vocabulary
    crowded_ids: DataFrame | None

    @classmethod
    def of(
        cls,
        products: DataFrame,
        column: str = "product_name",
        vocabulary: Vocabulary | None = None,
    ) -> Catalogue:
        """Build a catalogue with one item per value of a cleaned products column, such as the name or category."""

        def encode_products() -> tuple[DataFrame, Vocabulary]:
            item_vocabulary = vocabulary or Vocabulary.of(products, column)
            return (
                scratch_table(
                    item_vocabulary.encode(
                        products.select("product_id", column), column
                    )
                    .dropna()
                    .distinct()
                ),
                item_vocabulary,
            )

        encoding, high_fanout_ids = run_concurrently(
            products.sparkSession,
            encode_products,
            lambda: _find_high_fanout_ids(products),
        )
        return cls(*encoding, high_fanout_ids)

    def merged(self, families: DataFrame) -> Catalogue:
        """Return a catalogue in which each `item` listed in `families` is replaced by its `family`."""
        entries = skew_aware_join(
            self.entries, families.select("item", "family"), "item", "left"
        )
        entries = entries.selectExpr(
            "product_id", "coalesce(family, item) AS item"
        ).distinct()
        return replace(self, entries=scratch_table(entries))

    def items_of(self, lines: DataFrame, key: str = "order_id") -> DataFrame:
        """Return `key`, `item` and `is_bulk` for lines with a known, named product. May contain duplicates.

        Lines of hot keys are deduplicated before the join. Duplicates compress so well in a shuffle
        that Spark's size-based skew detection could miss the key and leave it to a single task.
        """
        bulk_keys = _BulkKeys.of(lines, key, self.crowded_ids)
        flagged_lines = bulk_keys.marked(lines.select(key, "product_id"))
        if bulk_keys.most_items >= _HOT_BASKET_ITEMS:
            flagged_lines = union_all(
                [
                    flagged_lines.where("NOT is_bulk"),
                    flagged_lines.where("is_bulk").distinct(),
                ]
            )
        return skew_aware_join(flagged_lines, self.entries, "product_id").drop(
            "product_id"
        )


def get_placed_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders that have a status by order id, keeping the smallest customer id and earliest date."""
    return (
        Selection()
        .apply(orders)
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("ordered_at").alias("ordered_at"),
        )
    )


def purchases(orders: DataFrame, items: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the `Catalogue.items_of` rows of placed orders, with each order's `customer_id` and `ordered_at`."""
    return skew_aware_join(
        catalogue.items_of(items), get_placed_orders(orders), "order_id"
    )


def build_named_baskets(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per placed order with a sorted array of its distinct product names.

    Names are deduplicated during aggregation, so the array is bounded by the catalogue size however
    many lines the order has. The mining jobs use `Baskets` instead, whose rows have a fixed size.
    """
    product_names = products.select("product_id", "product_name").dropna().distinct()
    lines = skew_aware_join(
        items.select("order_id", "product_id").dropna(), product_names, "product_id"
    )
    baskets = lines.groupBy("order_id").agg(
        sort_array(collect_set("product_name")).alias("products")
    )
    return (
        get_placed_orders(orders)
        .join(baskets, "order_id")
        .withColumn("basket_size", size("products"))
    )


def build_encoded_sides(
    silver: Layer[DataFrame], *attributes: str
) -> tuple[SalesJoinInputs, Vocabulary]:
    """Build the sales join inputs with the facets and `attributes`, adding `item` and `is_bulk` to the lines."""
    (encoded_layer, vocabulary), bulk_keys = run_concurrently(
        silver.items.sparkSession,
        lambda: _with_item_ids(silver),
        lambda: _BulkKeys.of(
            silver.items, "order_id", _find_high_fanout_ids(silver.products)
        ),
    )
    flagged_layer = encoded_layer._replace(items=bulk_keys.marked(encoded_layer.items))
    return (
        SalesJoinInputs.of(flagged_layer, *FACETS, "item", "is_bulk", *attributes),
        vocabulary,
    )


def build_selection_baskets(selected_sales: SelectedSales) -> SharedBaskets:
    """Build each selection's multi-item baskets from sales based on `build_encoded_sides`.

    A category filter removes non-matching items from the baskets.
    """
    join_inputs = selected_sales.sides
    baskets = Baskets.dealt(
        join_inputs.lines.where("item IS NOT NULL"), join_inputs.layout, ["scope"]
    ).multi_item()
    masks = GroupBitmasks.of(
        "filter_id",
        selected_sales.selections,
        selected_sales.chosen_orders(),
        "order_id",
        ["scope"],
    )
    return SharedBaskets.of(baskets, masks)


@dataclass(frozen=True)
class _BulkKeys:
    """The values of `key` whose items could exceed one block, with an upper bound on their item count."""

    keys: DataFrame
    key: str
    most_items: int

    @classmethod
    def of(
        cls, lines: DataFrame, key: str, high_fanout_ids: DataFrame | None
    ) -> _BulkKeys:
        items_per_line = lit(_ITEMS_PER_LINE)
        if high_fanout_ids is not None and "product_id" in lines.columns:
            lines = skew_aware_join(
                lines.select(key, "product_id"), high_fanout_ids, "product_id", "left"
            )
            items_per_line = coalesce("count", items_per_line)
        estimated_sizes = (
            lines.groupBy(key)
            .agg(F.sum(items_per_line).alias("items"))
            .where(col("items") > BLOCK_SIZE)
        )
        bulk_keys, metrics = materialize_with_metrics(
            estimated_sizes.dropna(), most_items=F.max("items")
        )
        return cls(bulk_keys.select(key), key, metrics["most_items"] or 0)

    def marked(self, lines: DataFrame) -> DataFrame:
        """Add the `is_bulk` flag to the lines."""
        flagged_lines = skew_aware_join(
            lines, self.keys.withColumn("_bulk", lit(True)), self.key, "left"
        )
        return flagged_lines.withColumn("is_bulk", isnotnull("_bulk")).drop("_bulk")


def _find_high_fanout_ids(products: DataFrame) -> DataFrame | None:
    """Return each `product_id` with more than `_ITEMS_PER_LINE` rows and its `count`, or None if there are none."""
    if "product_id" not in products.columns:
        return None
    high_fanout_ids = (
        products.groupBy("product_id")
        .count()
        .where(col("count") > _ITEMS_PER_LINE)
        .dropna()
    )
    return None if high_fanout_ids.isEmpty() else scratch_table(high_fanout_ids)


def _with_item_ids(silver: Layer[DataFrame]) -> tuple[Layer[DataFrame], Vocabulary]:
    """Replace product names with `item` ids, in the order lines if they have names and otherwise in the products."""
    table_name = "items" if "product_name" in silver.items.columns else "products"
    table = getattr(silver, table_name)
    if "product_name" not in table.columns:
        table = table.withColumn("product_name", lit(None))
    vocabulary = Vocabulary.of(table)
    return (
        silver._replace(**{table_name: scratch_table(vocabulary.encode(table))}),
        vocabulary,
    )

"""Refresh association rules incrementally from stored counts instead of re-mining all orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from basketflow.mining import tallies
from basketflow.mining.purchases import Catalogue, purchases
from basketflow.mining.rules import MIN_SUPPORT, RULE_KEYS, RULE_COLUMNS
from basketflow.mining.vocabulary import Vocabulary
from basketflow.operators.joins import union_all
from basketflow.sources.scratch import (
    scratch_table,
    short_lived_tables,
    create_small_df,
)
from basketflow.sources.store import Store

ITEMS_TABLE = "rule_items"
COUNTS_TABLE = "rule_counts"
RULES_TABLE = "rules"

UNDATED_LOAD_LABEL = "undated"

RULE_SCHEMA = "antecedent string, consequent string, pair_count bigint, support_pct double, confidence_pct double"


class RuleCountStore:
    """Persisted counts that back the rules table. They are independent of `min_support`, so it can be changed."""

    def __init__(
        self, store: Store, products: DataFrame, min_support: int = MIN_SUPPORT
    ):
        self.store = store
        self.min_support = min_support
        self.catalogue = Catalogue.of(
            products, vocabulary=Vocabulary.stored(store, ITEMS_TABLE, products)
        )

    def add(
        self,
        load_name: str,
        new_items: DataFrame,
        existing_items: DataFrame | None = None,
    ) -> None:
        """Apply a load to the counts and publish the rules. Idempotent per `load_name`.

        `new_items` holds the load's distinct (`order_id`, `item`) pairs, encoded with this catalogue. If the load
        extends earlier orders, pass their previous items as `existing_items` and exclude those from `new_items`.
        """
        if not self.store.applied(COUNTS_TABLE, load_name):
            self.store.append(
                COUNTS_TABLE,
                tallies.compute_count_deltas(new_items, existing_items),
                load_name,
                compact=tallies.summed,
            )
        if not self.store.applied(RULES_TABLE, load_name):
            rules = tallies.rules_from_tallies(
                self.store.read(COUNTS_TABLE, as_of=load_name), self.min_support
            )
            self.store.replace(
                RULES_TABLE,
                self.catalogue.vocabulary.decode(
                    rules.select(*RULE_COLUMNS), *RULE_KEYS
                ),
                load_name,
            )


def load_by_year(
    count_store: RuleCountStore, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Load orders one year at a time, with undated orders last, and return the rules published after each load.

    Completed loads are skipped, so an interrupted run resumes from the first incomplete one.
    """
    spark = count_store.store.spark
    rule_snapshots = [create_small_df(spark, [], f"load_name string, {RULE_SCHEMA}")]
    with short_lived_tables(spark):
        lines = purchases(orders, items, count_store.catalogue).selectExpr(
            "order_id", "item", "year(ordered_at) AS year"
        )
        basket_items = scratch_table(lines.distinct(), partition_by=["year"])
        for (year,) in (
            basket_items.select("year")
            .distinct()
            .orderBy(asc_nulls_last("year"))
            .collect()
        ):
            load_name = UNDATED_LOAD_LABEL if year is None else str(year)
            count_store.add(
                load_name, basket_items.where(col("year").eqNullSafe(year)).drop("year")
            )
            rule_snapshots.append(
                count_store.store.read(RULES_TABLE, as_of=load_name).withColumn(
                    "load_name", lit(load_name)
                )
            )
    return union_all(rule_snapshots)

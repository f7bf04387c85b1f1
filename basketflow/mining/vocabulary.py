"""Dictionary encoding of item names for basket mining.

Names can be thousands of characters long and every pair contains two, so mining shuffles integer
ids instead and decodes them at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
)

from basketflow.operators.joins import skew_aware_join, join_group_totals
from basketflow.operators.ordering import RangePartitionedRows, with_sort_key
from basketflow.sources.store import Store


@dataclass(frozen=True)
class Vocabulary:
    """A name-to-id mapping. `entries` has one row per distinct `name`, with its integer id in `item`."""

    entries: DataFrame

    @classmethod
    def of(cls, df: DataFrame, column: str = "product_name") -> Vocabulary:
        """Assign ids to a column's values for a single run. Ids preserve name order, so they can break ties."""
        return cls(with_sort_key(_distinct_names(df, column), ["name"], "item"))

    @classmethod
    def stored(
        cls, store: Store, table_name: str, df: DataFrame, column: str = "product_name"
    ) -> Vocabulary:
        """Assign persistent ids: new names are appended to `table_name`, and existing names keep their ids."""
        names = _distinct_names(df, column)
        existing = (
            store.read(table_name)
            if store.has(table_name)
            else names.withColumn("item", lit(0)).limit(0)
        )
        new_entries = (
            RangePartitionedRows.of(
                names.join(existing, "name", "left_anti"), [], ["name"]
            )
            .with_running_sums(item=lit(1))
            .rows
        )
        new_entries = join_group_totals(
            new_entries, existing.agg(count("*").alias("taken"))
        )
        store.append(table_name, new_entries.selectExpr("name", "item + taken AS item"))
        return cls(store.read(table_name))

    def encode(self, df: DataFrame, column: str = "product_name") -> DataFrame:
        """Replace a name column with its `item` id. Null names get a null id."""
        cast_df = df.withColumn(column, col(column).cast("string"))
        return skew_aware_join(
            cast_df, self.entries.withColumnRenamed("name", column), column, "left"
        ).drop(column)

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the item ids in the given columns with their names."""
        for column in columns:
            entries = self.entries.withColumnsRenamed({"item": column, "name": "_name"})
            df = (
                skew_aware_join(df, entries, column, "left")
                .withColumn(column, col("_name"))
                .drop("_name")
            )
        return df

    def decode_lists(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the item ids in a column of short arrays with their names. Input rows must be distinct."""
        decoded = self.decode(
            df.select("*", posexplode(column).alias("_place", "_item")), "_item"
        )
        names = sort_array(collect_list(struct("_place", "_item")))["_item"].alias(
            "_names"
        )
        return (
            decoded.groupBy(*df.columns)
            .agg(names)
            .withColumn(column, col("_names"))
            .drop("_names")
        )


def _distinct_names(df: DataFrame, column: str) -> DataFrame:
    return df.select(col(column).cast("string").alias("name")).dropna().distinct()

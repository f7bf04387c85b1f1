"""The sales model: order lines joined to their order, product and customer, with revenue.

The source does not enforce unique keys, so duplicate keys fan out lines. `build_sales_model` returns all of
those lines. `build_sales_summary` gives the same totals from far fewer rows, and is what the reports use.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    nanvl,
    when,
    zeroifnull,
)

from basketflow.functions.numbers import multiply_exact
from basketflow.operators.cleaning import parse_decimal_column
from basketflow.operators.joins import skew_aware_join
from basketflow.operators.sizing import (
    KeyPartitioning,
    with_shuffle_hash_hint,
    partitioned_lookup_join,
)
from basketflow.schema import MONEY, QUANTITY, REVENUE, Layer, column_named
from basketflow.sources.scratch import scratch_table

MEASURE_TYPES = {"quantity": QUANTITY, "unit_price": MONEY, "order_total": MONEY}

# Sets of columns that are multiplied to get a line's revenue, in order of preference.
REVENUE_SOURCES = (("line_revenue",), ("quantity", "unit_price"), ("order_total",), ())

MODEL_COLUMNS = (
    "order_id",
    "product_id",
    "customer_id",
    "ordered_at",
    "status",
    "order_total",
    "product_name",
    "category",
    "list_price",
    "customer_name",
    "state",
    "registered_at",
    "quantity",
    "unit_price",
    "line_revenue",
)

_PARENT_KEYS = {
    "orders": "order_id",
    "products": "product_id",
    "customers": "customer_id",
}


def fill_measures(lines: DataFrame) -> DataFrame:
    """Parse quantity, unit price and order total as decimals, filling missing or unparseable values with 0."""
    measure_types = {
        name: dtype for name, dtype in MEASURE_TYPES.items() if name in lines.columns
    }
    for name, dtype in measure_types.items():
        lines = parse_decimal_column(lines, name, dtype)
    return lines.withColumns(
        {
            name: coalesce(name, lit(0).cast(dtype))
            for name, dtype in measure_types.items()
        }
    )


def resolve_revenue_source(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the first entry of `REVENUE_SOURCES` whose columns are all present."""
    return next(source for source in REVENUE_SOURCES if set(source) <= set(columns))


def with_line_revenue(lines: DataFrame) -> DataFrame:
    """Fill the measures and add `line_revenue` from a source chosen once for the table, never per row.

    Falling back to the order total repeats it on every line, which overcounts multi-line orders.
    """
    lines = fill_measures(lines)
    return lines.withColumn("line_revenue", _line_revenue(lines))


def build_sales_model(silver: Layer[DataFrame]) -> DataFrame:
    """Build the sales model, with one row per line and matching order, product and customer row.

    Lines without an order are dropped; lines without a product or customer are kept. The customer join
    is null-safe, so guest orders match the customers with a null id, including the guest placeholder.
    """
    tables = _prefix_conflicting_columns(silver)
    lines = _join_parent(tables.items, tables.products, "product_id")
    orders = _join_parent(tables.orders, tables.customers, "customer_id")
    model = with_line_revenue(
        skew_aware_join(lines.where("order_id IS NOT NULL"), orders, "order_id")
    )
    standard_cols = [name for name in MODEL_COLUMNS if name in model.columns]
    return model.select(
        *standard_cols,
        *(column_named(name) for name in model.columns if name not in standard_cols),
    )


@dataclass(frozen=True)
class SalesJoinInputs:
    """The two sides of the model's one large join: `lines` with their products, and `orders` with their customers.

    Each side is projected to the requested attributes and pre-aggregated with a count of duplicate rows,
    and the counts are multiplied after the join. This reduces a hot order, or any number of duplicates
    of a product, order or customer, to a few rows before the join.

    If `layout` is set, both sides are aggregated and joined in partitions whose size does not grow with the tables.
    """

    lines: DataFrame
    orders: DataFrame
    layout: KeyPartitioning | None = None

    @classmethod
    def of(cls, silver: Layer[DataFrame], *attributes: str) -> SalesJoinInputs:
        """Build the join inputs, keeping `order_id` and any of the `attributes` that exist."""
        tables = _prefix_conflicting_columns(silver)
        revenue_cols = resolve_revenue_source(
            [name for df in tables for name in df.columns]
        )
        lines_have_revenue = set(revenue_cols) <= set(tables.items.columns)
        requested_cols = (
            attributes if lines_have_revenue else (*attributes, *revenue_cols)
        )
        partitioning = KeyPartitioning.of(
            tables.items.select("order_id").union(tables.orders.select("order_id")),
            "order_id",
        )
        is_large = (
            partitioning.tasks
            > tables.orders.sparkSession.sparkContext.defaultParallelism
        )

        def get_projected_columns(df: DataFrame, *keys: str) -> list[str]:
            return [
                name
                for name in dict.fromkeys((*keys, *requested_cols))
                if name in df.columns
            ]

        def join_parent_with_counts(
            df: DataFrame, parent: DataFrame, key: str, parent_count: int
        ) -> DataFrame:
            parent_agg = parent.groupBy(*get_projected_columns(parent, key)).agg(
                count("*").alias("_copies")
            )
            if is_large and key in df.columns and key in parent.columns:
                df = partitioned_lookup_join(
                    df,
                    parent_agg,
                    parent_count,
                    key,
                    "order_id",
                    match_nulls=key == "customer_id",
                )
            else:
                df = _join_parent(
                    df, with_shuffle_hash_hint(parent_agg, parent_count), key
                )
            match_count = col("_copies") if "_copies" in df.columns else lit(None)
            return df.where("order_id IS NOT NULL").withColumn(
                "_copies", coalesce(match_count, expr("1L"))
            )

        lines = join_parent_with_counts(
            tables.items, tables.products, "product_id", tables.products.count()
        )
        measures = [col("_copies").alias("line_count")]
        if lines_have_revenue:
            lines = with_line_revenue(lines)
            measures.append(
                multiply_exact(_decimal_revenue(), col("_copies")).alias("revenue")
            )
        # Counting the customers may require a scan of the orders, which is only worthwhile for large tables.
        customer_count = tables.customers.count() if is_large else 0
        orders = join_parent_with_counts(
            tables.orders, tables.customers, "customer_id", customer_count
        )
        orders = orders.select(
            *get_projected_columns(orders, "order_id"), col("_copies").alias("copies")
        )
        return cls(
            lines.select(*get_projected_columns(lines, "order_id"), *measures),
            partitioning.combined(orders, _sum_measures),
            partitioning,
        )

    def joined(self, by_hash: bool = True) -> DataFrame:
        """Join both sides, returning their attributes plus `line_count` and `revenue`, which sum to the model's totals.

        If `by_hash` is false, large inputs use a sort-merge join, for approximate aggregates that depend on row order.
        """
        # Without hot keys, the partitioning bounds the orders per task, so a shuffle hash join can avoid the sort.
        orders = (
            self.orders.hint("shuffle_hash")
            if by_hash and self.layout and not self.layout.hot
            else self.orders
        )
        return self._multiplied(self._summed_lines().join(orders, "order_id"))

    def cells(self, *partition_cols: str) -> DataFrame:
        """Pre-aggregate `joined` into cells, for metrics that never span multiple values of `partition_cols`.

        An order with a single row within those columns' values has its id set to null and is counted in its cell's
        `single_orders`. Other orders keep their id so that they are counted only once when cells are rolled up.

        The attributes must be low-cardinality, such as facets and months. Each order then has few rows, so the join
        needs no skew handling and shares its shuffle with the per-order row count.
        """
        sales = self.joined()
        has_multiple_rows = (
            count("*").over(Window.partitionBy("order_id", *partition_cols)) > 1
        )
        sales = sales.withColumn("order_id", when(has_multiple_rows, col("order_id")))
        return _sum_measures(
            sales.withColumn("single_orders", isnull("order_id").cast("long"))
        )

    def stored(self) -> SalesJoinInputs:
        """Join both sides and materialize the result, for jobs that derive several outputs from it.

        Such jobs need so many attributes that few lines are duplicates, so the lines are not pre-aggregated.
        """
        if self.layout and not self.layout.hot:
            sales = self.layout.dealt(self.lines).join(self.orders, "order_id")
        else:
            sales = skew_aware_join(self.lines, self.orders, "order_id")
        return _PrejoinedSalesInputs(
            scratch_table(self._multiplied(sales)), self.orders, self.layout
        )

    def _summed_lines(self) -> DataFrame:
        return (
            self.layout.combined(self.lines, _sum_measures)
            if self.layout
            else _sum_measures(self.lines)
        )

    def _multiplied(self, sales: DataFrame) -> DataFrame:
        line_count = col("line_count") * col("copies")
        if "revenue" in self.lines.columns:
            revenue = multiply_exact(col("revenue"), col("copies"))
        else:
            sales = with_line_revenue(sales)
            revenue = multiply_exact(_decimal_revenue(), line_count)
        return sales.withColumns({"line_count": line_count, "revenue": revenue}).drop(
            "copies", "line_revenue"
        )


class _PrejoinedSalesInputs(SalesJoinInputs):
    """Join inputs whose lines already include the attributes of their orders."""

    def joined(self, by_hash: bool = True) -> DataFrame:
        return self._summed_lines()


def build_sales_summary(
    silver: Layer[DataFrame], *attributes: str, by_hash: bool = True
) -> DataFrame:
    """Build the pre-aggregated sales model: `order_id`, any `attributes` that exist, `line_count` and `revenue`."""
    return SalesJoinInputs.of(silver, *attributes).joined(by_hash)


def to_sales_summary(lines: DataFrame, *attributes: str) -> DataFrame:
    """Convert a line-level table, such as a flat export, to the schema of `build_sales_summary`."""
    return with_line_revenue(lines).select(
        *(
            name
            for name in dict.fromkeys(("order_id", *attributes))
            if name in lines.columns
        ),
        expr("1L AS line_count"),
        _decimal_revenue().alias("revenue"),
    )


def revenue_by_source(lines: DataFrame) -> DataFrame:
    """Compute a flat export's revenue per order as stored, without `line_revenue`, and also without `order_total`."""
    variants = {
        "stored_revenue": lines,
        "fallback_revenue": lines.drop("line_revenue"),
        "bare_revenue": lines.drop("line_revenue", "order_total"),
    }
    sums = (
        zeroifnull(F.sum(_line_revenue(df))).cast("double").alias(name)
        for name, df in variants.items()
    )
    return (
        fill_measures(lines)
        .groupBy("order_id")
        .agg(count("*").alias("line_count"), *sums)
    )


def _sum_measures(lines: DataFrame) -> DataFrame:
    measures = [
        name
        for name in ("line_count", "revenue", "single_orders", "copies")
        if name in lines.columns
    ]
    return lines.groupBy(*lines.drop(*measures).columns).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def _line_revenue(lines: DataFrame) -> Column:
    match resolve_revenue_source(lines.columns):
        case (quantity, price):
            return col(quantity) * col(price)
        case (amount,):
            is_floating = dict(lines.dtypes)[amount] in ("float", "double")
            return nanvl(amount, lit(None)) if is_floating else col(amount)
        case _:
            return lit(0).cast(REVENUE)


def _join_parent(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    if key not in df.columns or key not in parent.columns:
        return df
    return skew_aware_join(df, parent, key, "left", match_nulls=key == "customer_id")


def _decimal_revenue() -> Column:
    return zeroifnull(col("line_revenue").try_cast(REVENUE))


def _prefix_conflicting_columns(silver: Layer[DataFrame]) -> Layer[DataFrame]:
    """Prefix conflicting columns with their table name. Precedence is items, orders, products, then customers."""
    seen_cols = {name.lower() for name in silver.items.columns}
    for table_name, key in _PARENT_KEYS.items():
        df = getattr(silver, table_name)
        renames = {
            name: f"{table_name}_{name}"
            for name in df.columns
            if name.lower() in seen_cols and name != key
        }
        seen_cols.update(name.lower() for name in df.columns)
        if renames:
            silver = silver._replace(**{table_name: df.withColumnsRenamed(renames)})
    return silver

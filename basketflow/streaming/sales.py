"""Streaming jobs that incrementally update customers, joined order lines and the monthly trend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from basketflow.functions.numbers import ratio
from basketflow.operators.cleaning import (
    get_buyers,
    clean_items,
    clean_orders,
    standardize_customers,
    reconcile_customers,
)
from basketflow.operators.joins import skew_aware_join, union_all
from basketflow.operators.metrics import TOTALS
from basketflow.operators.model import build_sales_summary, with_line_revenue
from basketflow.operators.selections import Selection
from basketflow.operators.trends import with_month
from basketflow.schema import SILVER_TABLES, Layer
from basketflow.session import map_concurrently
from basketflow.sources.scratch import scratch_table
from basketflow.sources.store import Store
from basketflow.streaming import runner

JOINED_LINES = "joined_lines"
ARRIVED_ORDERS = "joined_lines_orders"
ARRIVED_LINES = "joined_lines_lines"
TREND = "monthly_trend"
COUNTED_ORDERS = "monthly_trend_orders"

_TREND_SCHEMA = "month date, order_count bigint, line_count bigint, revenue decimal(38,7), average_ticket double"


def start_customer_reconciliation_stream(
    orders: DataFrame,
    customers: DataFrame,
    store: Store,
    run_date: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Initialise the silver customers table from raw `customers` and reconcile it with a stream of raw orders.

    Spark's state store holds each buyer's first order date. Only the buyers in each micro-batch are upserted.
    """
    table_name = SILVER_TABLES.customers
    store.replace(table_name, standardize_customers(customers), "before-any-order")
    initial_customers = store.read(table_name, as_of="before-any-order")

    def process_batch(buyers: DataFrame, commit_label: str) -> None:
        affected_customers = skew_aware_join(
            initial_customers,
            buyers.select("customer_id"),
            "customer_id",
            "left_semi",
            match_nulls=True,
        )
        store.upsert(
            table_name,
            reconcile_customers(affected_customers, buyers, run_date),
            "customer_id",
            commit_label,
        )

    return runner.start(
        "customers",
        get_buyers(clean_orders(orders)),
        store,
        process_batch,
        trigger_interval,
        output_mode="update",
    )


def start_order_line_join_stream(
    orders: DataFrame,
    items: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join lines to their orders and append each match to `JOINED_LINES` once both sides have arrived.

    Either side can be arbitrarily late, so both are retained indefinitely in Parquet tables.
    Spark's built-in stream-stream join would keep every order line in its state store and
    process all lines of a hot order key in a single task.
    """
    orders = clean_orders(orders).select(
        "order_id", "customer_id", "ordered_at", "status"
    )
    lines = with_line_revenue(clean_items(items)).select(
        "order_id", "product_id", "line_revenue"
    )
    orders_and_lines = union_all(
        [
            orders.withColumn("is_line", lit(False)),
            lines.withColumn("is_line", lit(True)),
        ]
    )
    store.create(JOINED_LINES, skew_aware_join(lines, orders, "order_id").schema)

    def process_batch(batch_df: DataFrame, commit_label: str) -> None:
        new_orders = batch_df.where("NOT is_line").select(*orders.columns)
        new_lines = batch_df.where("is_line").select(*lines.columns)
        previous_orders = runner.read_batch_history(
            new_lines, store, ARRIVED_ORDERS, "order_id", new_orders
        )
        all_orders = union_all([new_orders, previous_orders])
        previous_lines = runner.read_batch_history(
            new_orders, store, ARRIVED_LINES, "order_id", new_lines
        )
        joined_lines = union_all(
            [
                skew_aware_join(new_lines, all_orders, "order_id"),
                skew_aware_join(previous_lines, new_orders, "order_id"),
            ]
        )
        store.append(JOINED_LINES, joined_lines, commit_label)
        runner.append_history(
            store, ARRIVED_ORDERS, new_orders, "order_id", commit_label
        )
        runner.append_history(store, ARRIVED_LINES, new_lines, "order_id", commit_label)

    return runner.start(
        "joined_lines",
        orders_and_lines.where("order_id IS NOT NULL"),
        store,
        process_batch,
        trigger_interval,
    )


def start_monthly_trend_stream(
    silver: Layer[DataFrame], store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain monthly revenue, line count, order count and average ticket in `TREND` from the `silver.items` stream.

    `COUNTED_ORDERS` tracks the (order, month) pairs already counted, so order counts
    stay exact when an order's lines arrive in different micro-batches.
    """
    static_tables = (
        silver.customers.select("customer_id"),
        with_month(Selection().apply(silver.orders)).select(
            "order_id", "customer_id", "month"
        ),
        silver.products.select("product_id"),
    )
    customers, orders, products = map_concurrently(
        store.spark, scratch_table, static_tables
    )
    store.create(TREND, _TREND_SCHEMA)

    def process_batch(lines: DataFrame, commit_label: str) -> None:
        sales = build_sales_summary(
            Layer(
                customers,
                runner.filter_by_batch_keys(lines, orders, "order_id"),
                products,
                lines,
            ),
            "month",
        )
        sales = scratch_table(sales)
        batch_orders = sales.select("order_id", "month").distinct()
        counted_orders = runner.read_batch_history(
            lines, store, COUNTED_ORDERS, "order_id", batch_orders
        )
        uncounted_orders = batch_orders.join(
            counted_orders, batch_orders.columns, "left_anti"
        )
        partial_totals = [
            sales,
            uncounted_orders.withColumn("order_count", lit(1)),
            store.read(TREND),
        ]
        trend = (
            union_all(partial_totals)
            .groupBy("month")
            .agg(*(F.sum(name).alias(name) for name in TOTALS))
        )
        store.replace(
            TREND,
            trend.withColumn("average_ticket", ratio("revenue", "order_count")),
            commit_label,
        )
        runner.append_history(
            store, COUNTED_ORDERS, uncounted_orders, "order_id", commit_label
        )

    return runner.start(
        "trend", with_line_revenue(silver.items), store, process_batch, trigger_interval
    )

"""Streaming jobs that process all available input files and return the tables they maintain.

When rerun with the same `target`, a job resumes and processes only the files that have arrived since the last run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketflow.mining.rules import mine_rules
from basketflow.mining.suggestions import RuleIndex
from basketflow.operators.cleaning import build_silver_layer
from basketflow.plans.rule_refresh import RULES_TABLE, RuleCountStore
from basketflow.queries.inputs import RUN_DATE, Inputs
from basketflow.schema import (
    ARCHIVE_FILES,
    ARCHIVE_HEADERS,
    ARCHIVE_LINES,
    CART_ADDITIONS,
    ORDER_FEED,
    RAW_TABLES,
    SILVER_TABLES,
    Layer,
)
from basketflow.sources.store import Store
from basketflow.streaming import baskets, csv_lines, order_feed, sales


def stream_csv_ingest(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Ingest CSV lines into raw tables as they arrive and return loaded and rejected counts per file."""
    inputs = Inputs(spark, folder)
    store = Store.at(spark, target)
    headers = csv_lines.parse_export_headers(
        inputs.table(ARCHIVE_FILES).withColumnsRenamed(ARCHIVE_HEADERS)
    )
    lines_stream = inputs.stream(ARCHIVE_LINES).withColumnsRenamed(ARCHIVE_HEADERS)
    csv_lines.start_line_ingestion_stream(
        lines_stream, headers, store
    ).awaitTermination()
    return csv_lines.get_load_counts(headers, store)


def stream_clean_order_feed(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Clean and deduplicate the order feed, storing each message exactly once."""
    store = Store.at(spark, target)
    order_feed.start_message_dedup_stream(
        Inputs(spark, folder).stream(ORDER_FEED), store
    ).awaitTermination()
    return store.read(order_feed.MESSAGES)


def stream_orders_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the out-of-order feed and return the latest version of each order."""
    store = Store.at(spark, target)
    order_feed.start_order_upsert_stream(
        Inputs(spark, folder).stream(ORDER_FEED), store
    ).awaitTermination()
    return store.read(order_feed.CURRENT_ORDERS).select(
        "order_id",
        "customer_id",
        "ordered_at",
        "order_total",
        "status",
        "changed_at",
        "message_id",
    )


def stream_feed_quality(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Track daily order feed quality: duplicates, delays, unparseable values and unknown customers."""
    inputs = Inputs(spark, folder)
    store = Store.at(spark, target)
    order_feed.start_quality_monitor_stream(
        inputs.stream(ORDER_FEED), inputs.table(RAW_TABLES.customers), store
    ).awaitTermination()
    return store.read(order_feed.DAILY_QUALITY)


def stream_silver_customers(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Update the silver customers as orders arrive, inserting unknown customers and backdating registrations."""
    inputs = Inputs(spark, folder)
    store = Store.at(spark, target)
    orders_stream = inputs.stream(RAW_TABLES.orders)
    customers_df = inputs.table(RAW_TABLES.customers)
    sales.start_customer_reconciliation_stream(
        orders_stream, customers_df, store, run_date
    ).awaitTermination()
    return store.read(SILVER_TABLES.customers)


def stream_order_line_join(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Join order lines to their orders when both arrive as separate streams."""
    inputs = Inputs(spark, folder)
    store = Store.at(spark, target)
    orders_stream = inputs.stream(RAW_TABLES.orders)
    items_stream = inputs.stream(RAW_TABLES.items)
    sales.start_order_line_join_stream(
        orders_stream, items_stream, store
    ).awaitTermination()
    return store.read(sales.JOINED_LINES).select(
        "order_id", "product_id", "customer_id", "ordered_at", "status", "line_revenue"
    )


def stream_monthly_trend(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Update monthly revenue, order count and average order value as order lines arrive."""
    inputs = Inputs(spark, folder)
    store = Store.at(spark, target)
    raw_layer = Layer(
        *(
            inputs.stream(name) if name == RAW_TABLES.items else inputs.table(name)
            for name in RAW_TABLES
        )
    )
    sales.start_monthly_trend_stream(
        build_silver_layer(raw_layer, inputs.run_date), store
    ).awaitTermination()
    return store.read(sales.TREND).select(
        "month",
        col("revenue").cast("double"),
        "line_count",
        "order_count",
        "average_ticket",
    )


def stream_association_rules(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Update the association rules incrementally as order lines arrive and baskets grow."""
    inputs = Inputs(spark, folder)
    store = Store.at(spark, target)
    count_store = RuleCountStore(store, inputs.products)
    baskets.start_rules_stream(
        inputs.stream(RAW_TABLES.items), inputs.orders, count_store
    ).awaitTermination()
    return store.read(RULES_TABLE)


def stream_cart_suggestions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Update the top product suggestion for each open cart as products are added."""
    inputs = Inputs(spark, folder)
    store = Store.at(spark, target)
    rule_index = RuleIndex.of(mine_rules(inputs.baskets))
    baskets.start_suggestions_stream(
        inputs.stream(CART_ADDITIONS), inputs.catalogue, rule_index, store
    ).awaitTermination()
    return store.read(baskets.CART_SUGGESTIONS)


def stream_trending_pairs(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Track the product pairs most often added to the same cart each day."""
    inputs = Inputs(spark, folder)
    store = Store.at(spark, target)
    baskets.start_trending_pairs_stream(
        inputs.stream(CART_ADDITIONS), inputs.products, store
    ).awaitTermination()
    return store.read(baskets.TRENDING_PAIRS)

"""Streaming jobs on the order change feed, in which orders are re-exported after each change."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from basketflow.functions.dates import truncate_to_day, read_date
from basketflow.functions.numbers import read_number
from basketflow.operators.changes import get_latest_versions
from basketflow.operators.cleaning import clean_orders, standardize_columns
from basketflow.operators.joins import union_all
from basketflow.sources.store import Store
from basketflow.streaming import runner

MESSAGES = "pedidos_reenvio_silver"
CURRENT_ORDERS = "pedidos_current"
DAILY_QUALITY = "feed_quality"


def start_message_dedup_stream(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append cleaned messages to `MESSAGES`, deduplicated by `message_id` however late the duplicates arrive."""
    messages = clean_orders(feed).dropDuplicates(["message_id"])
    store.create(MESSAGES, messages.schema)
    return runner.start(
        "messages",
        messages,
        store,
        lambda batch_df, label: store.append(MESSAGES, batch_df, label),
        every,
    )


def start_order_upsert_stream(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each order's latest version, cleaned, into `CURRENT_ORDERS`, ignoring late-arriving older versions."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        store.upsert(CURRENT_ORDERS, clean_orders(batch_df), "order_id", label)

    latest_versions = get_latest_versions(standardize_columns(feed).drop("received_at"))
    store.create(CURRENT_ORDERS, clean_orders(latest_versions).schema)
    return runner.start(
        "current_orders",
        latest_versions,
        store,
        process_batch,
        every,
        output_mode="update",
    )


def start_quality_monitor_stream(
    feed: DataFrame,
    customers: DataFrame,
    store: Store,
    late_after: timedelta = timedelta(hours=1),
    every: str | None = None,
) -> StreamingQuery:
    """Track duplicates, late messages, unparseable values and unknown customers per arrival day in `DAILY_QUALITY`."""
    feed_df = standardize_columns(feed).withColumn(
        "day", truncate_to_day("received_at")
    )
    ordered_at = col("ordered_at")
    order_total = col("order_total")
    message_flags = feed_df.select(
        "day",
        "message_id",
        lit(True).alias("message_count"),
        (col("received_at") - col("changed_at") > lit(late_after)).alias(
            "late_messages"
        ),
        (ordered_at.isNotNull() & read_date(ordered_at).isNull()).alias("bad_dates"),
        (order_total.isNotNull() & read_number(order_total).isNull()).alias(
            "bad_totals"
        ),
    )
    daily_customers = feed_df.select("day", "customer_id").dropna().dropDuplicates()
    unknown_customers = daily_customers.join(
        standardize_columns(customers).select("customer_id").distinct(),
        "customer_id",
        "left_anti",
    )
    flags = union_all(
        [
            feed_df.select("day", lit(True).alias("row_count")),
            message_flags.dropDuplicates(["message_id"]).drop("message_id"),
            unknown_customers.select("day", lit(True).alias("unknown_customers")),
        ]
    )
    daily_metrics = flags.groupBy("day").agg(
        *(count_if(name).alias(name) for name in flags.columns[1:])
    )
    store.create(DAILY_QUALITY, daily_metrics.schema)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        store.upsert(DAILY_QUALITY, batch_df, "day", label)

    return runner.start(
        "feed_quality", daily_metrics, store, process_batch, every, output_mode="update"
    )

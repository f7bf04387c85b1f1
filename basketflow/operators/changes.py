"""Change data capture (CDC) for orders that were re-exported after an update.

Messages can be duplicated or arrive out of order. An order's current version is the message with
the latest `changed_at`, with ties broken by the highest `message_id`. A null `changed_at` sorts first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from basketflow.functions.text import strip
from basketflow.operators.joins import skew_aware_join, union_all
from basketflow.operators.ordering import RangePartitionedRows
from basketflow.schema import column_named

VERSION_ORDER = ("changed_at", "message_id")


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest message per order. Using an aggregate allows map-side combining and supports streaming."""
    payload_cols = [
        name for name in messages.columns if name not in ("order_id", *VERSION_ORDER)
    ]
    latest_version = F.max(
        struct(*VERSION_ORDER, *map(column_named, payload_cols))
    ).alias("newest")
    latest_df = (
        messages.where("order_id IS NOT NULL").groupBy("order_id").agg(latest_version)
    )
    return latest_df.select("order_id", "newest.*").select(
        *map(column_named, messages.columns)
    )


def upsert_orders(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert `versions` into `orders`, replacing all rows with a matching `order_id` and inserting new ids."""
    unchanged = skew_aware_join(
        orders, versions.select("order_id"), "order_id", "left_anti"
    )
    return union_all([unchanged, versions]).select(*map(column_named, orders.columns))


def build_status_history(messages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 status history of each order, with one `valid_from` to `valid_to` row per status period."""
    versions = (
        messages.dropna(subset=["order_id", "changed_at"])
        .groupBy("order_id", col("changed_at").alias("valid_from"))
        .agg(struct(strip(max_by("status", "message_id")).alias("status")).alias("now"))
    )
    ordered_versions = RangePartitionedRows.of(
        versions, ["order_id"], ["valid_from"]
    ).with_previous("now", "before")
    changes = ordered_versions.where(~col("now").eqNullSafe(col("before"))).with_next(
        "valid_from", "valid_to"
    )
    return changes.rows.select("order_id", "valid_from", "valid_to", "now.status")

"""Publish the gold layer: the silver tables with customers, orders and products deduplicated to avoid join fan-out.

Each run follows write-audit-publish: it writes all tables to a new staging folder, validates them, and only then points
the store at that folder. Readers see either the previous layer or the complete new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, to_json, when

from basketflow.operators.cleaning import UNKNOWN_CUSTOMER
from basketflow.operators.joins import skew_aware_join, union_all, find_unmatched_keys
from basketflow.operators.keys import most_complete_rows
from basketflow.operators.model import to_sales_summary, build_sales_model
from basketflow.operators.sizing import with_shuffle_hash_hint
from basketflow.schema import FOREIGN_KEYS, SILVER_TABLES, Layer
from basketflow.sources.layers import load_silver, replace_tables
from basketflow.sources.scratch import (
    scratch_table,
    short_lived_tables,
    create_small_df,
)
from basketflow.sources.store import Store

GOLD = "gold"
GOLD_TABLES = Layer(
    "clientes_gold", "pedidos_gold", "produtos_gold", "itens_pedido_gold"
)
QUARANTINE = "gold_quarantine"


class InvalidLayerError(RuntimeError):
    """Raised when the new layer fails validation and is not published."""


def build_gold(store: Store) -> None:
    """Build and publish a new gold layer from the silver tables. Rejected rows are written to `QUARANTINE`."""
    store.require(*SILVER_TABLES)
    silver = load_silver(store)
    folder = f"layer-{uuid.uuid4().hex}"
    staging_store = Store(store.spark, f"{store.location(GOLD)}/{folder}")
    with short_lived_tables(store.spark):
        valid_tables, quarantined_df = _split_valid_and_quarantined(silver)
        replace_tables(
            staging_store,
            {**dict(zip(GOLD_TABLES, valid_tables)), QUARANTINE: quarantined_df},
        )
    if failed_checks := sorted(
        row.check for row in _find_failed_checks(silver, staging_store).collect()
    ):
        raise InvalidLayerError(
            f"the gold layer fails these checks: {', '.join(failed_checks)}"
        )
    store.replace(
        GOLD, create_small_df(store.spark, [{"folder": folder}], "folder string")
    )


def get_published_store(store: Store) -> Store:
    """Return the store holding the most recently published `GOLD_TABLES` and `QUARANTINE`."""
    return Store(
        store.spark, f"{store.location(GOLD)}/{store.read(GOLD).first().folder}"
    )


def load_gold_sales(store: Store) -> DataFrame:
    """Load the published layer's sales model. Guest orders have no customer row and get the `UNKNOWN_CUSTOMER` state."""
    gold = Layer(*map(get_published_store(store).read, GOLD_TABLES))
    customers, products = (
        with_shuffle_hash_hint(df, df.count()) for df in (gold.customers, gold.products)
    )
    sales = build_sales_model(gold._replace(customers=customers, products=products))
    state = when(isnull("customer_id"), UNKNOWN_CUSTOMER["state"]).otherwise(
        col("state")
    )
    return sales.withColumn("state", state)


def _split_valid_and_quarantined(
    silver: Layer[DataFrame],
) -> tuple[Layer[DataFrame], DataFrame]:
    """Return the valid tables, and the rejected rows as `table_name`, `reason` and a JSON `record`."""
    valid, rejected = {}, {}
    for parent, _, key in FOREIGN_KEYS:
        parent_df = getattr(silver, parent)
        valid[parent] = scratch_table(most_complete_rows(parent_df, key))
        rejected[parent] = parent_df.exceptAll(valid[parent]), when(
            isnull(key), "no id"
        ).otherwise("repeated id")
    # Orphan lines are rare, so join against their order IDs rather than against all orders.
    orphan_ids = scratch_table(
        find_unmatched_keys(
            silver.items.select("order_id").distinct(), valid["orders"], "order_id"
        )
    )
    valid["items"] = skew_aware_join(
        silver.items, orphan_ids, "order_id", "left_anti", match_nulls=True
    )
    orphan_items = skew_aware_join(
        silver.items, orphan_ids, "order_id", "left_semi", match_nulls=True
    )
    rejected["items"] = orphan_items, lit("no order")
    record = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record")
    return Layer(**valid), union_all(
        df.select(
            lit(getattr(SILVER_TABLES, name)).alias("table_name"),
            reason.alias("reason"),
            record,
        )
        for name, (df, reason) in rejected.items()
    )


def _find_failed_checks(silver: Layer[DataFrame], staging_store: Store) -> DataFrame:
    """Reconcile the staged tables against silver and return each `check` whose amounts do not sum to 0."""
    gold = Layer(*map(staging_store.read, GOLD_TABLES))
    order_revenue = (
        to_sales_summary(silver.items)
        .groupBy("order_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    matched_revenue = order_revenue.join(
        silver.orders.select("order_id").distinct(), "order_id"
    )
    check_terms = [
        ("revenue", matched_revenue, "sum(revenue)"),
        ("revenue", to_sales_summary(gold.items), "-sum(revenue)"),
    ]
    for name, silver_df, gold_df in zip(SILVER_TABLES, silver, gold):
        quarantined_df = staging_store.read(QUARANTINE).where(col("table_name") == name)
        check_terms += [
            (f"rows of {name}", df, "-count(*)") for df in (gold_df, quarantined_df)
        ]
        check_terms.append((f"rows of {name}", silver_df, "count(*)"))
    for parent, _, key in FOREIGN_KEYS:
        check_terms.append(
            (
                f"unique {key}",
                getattr(gold, parent),
                f"count(*) - count(DISTINCT {key})",
            )
        )
    amounts = union_all(
        df.selectExpr(
            f"'{check}' AS check", f"CAST({amount_expr} AS decimal(38,7)) AS amount"
        )
        for check, df, amount_expr in check_terms
    )
    return (
        amounts.groupBy("check")
        .agg(F.sum("amount").alias("balance"))
        .where("balance <> 0")
    )

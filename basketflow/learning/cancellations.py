"""Logistic regression model of order cancellation risk, based on order size, customer, state and categories."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    lower,
    upper,
    when,
)

from basketflow.functions.dates import truncate_to_day
from basketflow.functions.text import strip
from basketflow.learning import classifiers
from basketflow.operators.joins import skew_aware_join, union_all, join_group_totals
from basketflow.operators.model import to_sales_summary
from basketflow.operators.sizing import KeyPartitioning, with_shuffle_hash_hint
from basketflow.schema import Layer
from basketflow.session import map_concurrently
from basketflow.sources.scratch import scratch_table

CANCELLED_STATUS = "cancelado"

# Columns that are target-encoded with their historical cancellation rate.
_GROUP_COLUMNS = ("customer_id", "state", "category")

_FEATURES = (
    "log1p(greatest(coalesce(order_total, revenue), 0))",
    "log1p(greatest(revenue, 0))",
    "log1p(zeroifnull(line_count))",
    "double(customer_id IS NULL)",
    "double(line_count IS NULL)",
    *(f"zeroifnull({group_col}_risk)" for group_col in _GROUP_COLUMNS),
)

# Prior weight, in orders, for smoothing each group's cancellation rate towards the overall rate.
_PRIOR_ORDERS = 10


def build_order_features(silver: Layer[DataFrame], cutoff: date) -> DataFrame:
    """Build `features`, a `cancelled` flag and a `label` for each order that has a date and a status.

    The label is null for orders on or after `cutoff`. Target encodings use only the labels,
    so the status of later orders cannot leak into any score.
    """
    is_cancelled = lower(strip(col("status"))) == CANCELLED_STATUS
    states_df = silver.customers.groupBy("customer_id").agg(
        F.min(upper(strip(col("state")))).alias("state")
    )
    orders_df = (
        silver.orders.dropna(subset=["order_id", "status", "ordered_at"])
        .groupBy("order_id")
        .agg(
            bool_or(is_cancelled).alias("cancelled"),
            when(
                F.min(truncate_to_day("ordered_at")) < lit(cutoff),
                bool_or(is_cancelled).cast("double"),
            ).alias("label"),
            F.min("customer_id").alias("customer_id"),
            F.max("order_total").cast("double").alias("order_total"),
        )
    )
    categories_df = silver.products.groupBy("product_id").agg(
        F.min("category").alias("category")
    )
    partitioning = KeyPartitioning.of(silver.items, "order_id")
    categories_df = with_shuffle_hash_hint(categories_df, silver.products.count())
    lines_df = skew_aware_join(
        to_sales_summary(silver.items, "product_id").dropna(subset=["order_id"]),
        categories_df,
        "product_id",
        "left",
    )
    spending_df = partitioning.combined(
        lines_df.drop("product_id"),
        lambda df: _aggregate_spending(df, "order_id", "category"),
    )
    spending_df = spending_df.withColumn("revenue", col("revenue").cast("double"))
    orders_df, spending_df = map_concurrently(
        orders_df.sparkSession,
        scratch_table,
        [skew_aware_join(orders_df, states_df, "customer_id", "left"), spending_df],
    )
    order_sizes_df = _aggregate_spending(partitioning.dealt(spending_df), "order_id")
    risks_df = _group_log_odds(orders_df, spending_df, partitioning)
    enriched_df = (
        partitioning.dealt(orders_df)
        .join(order_sizes_df, "order_id", "left")
        .join(risks_df, "order_id", "left")
    )
    return enriched_df.select(
        "order_id", "cancelled", "label", array(*map(expr, _FEATURES)).alias("features")
    )


def train(features_df: DataFrame) -> LogisticRegressionModel:
    """Train the model on the labelled orders."""
    return classifiers.fit(features_df, len(_FEATURES))


def score(model: LogisticRegressionModel, features_df: DataFrame) -> DataFrame:
    """Return the cancellation `probability` and the actual outcome for each holdout order."""
    return classifiers.with_probability(model, features_df.where("label IS NULL")).drop(
        "label"
    )


def evaluate_auc(scored_df: DataFrame) -> DataFrame:
    """Return the ROC `auc` along with the counts of scored and cancelled orders."""
    counts_df = scored_df.agg(
        count("*").alias("scored_orders"),
        count_if("cancelled").alias("cancelled_orders"),
    )
    return counts_df.withColumn(
        "auc", classifiers.compute_auc(scored_df, "probability", "cancelled").scalar()
    )


def _aggregate_spending(lines_df: DataFrame, *group_cols: str) -> DataFrame:
    return lines_df.groupBy(*group_cols).agg(
        F.sum("line_count").alias("line_count"), F.sum("revenue").alias("revenue")
    )


def _group_log_odds(
    orders_df: DataFrame, spending_df: DataFrame, partitioning: KeyPartitioning
) -> DataFrame:
    """Compute leave-one-out target encodings per order and group column, as log-odds relative to the overall rate."""
    labels_df = orders_df.select("order_id", "label")
    order_count = orders_df.count()
    source_dfs = (
        orders_df,
        orders_df,
        skew_aware_join(
            spending_df, with_shuffle_hash_hint(labels_df, order_count), "order_id"
        ),
    )
    order_groups_df = union_all(
        df.selectExpr(
            "order_id",
            "label",
            f"{group_index} AS kind",
            f"string({group_col}) AS value",
        ).where("value IS NOT NULL")
        for group_index, (group_col, df) in enumerate(zip(_GROUP_COLUMNS, source_dfs))
    )
    group_stats_df = order_groups_df.groupBy("kind", "value").agg(
        count("label").alias("orders"), F.sum("label").alias("cancelled")
    )
    group_stats_df = join_group_totals(
        group_stats_df,
        labels_df.agg(
            expr("(zeroifnull(sum(label)) + 1) / (count(label) + 2) AS overall")
        ),
    )
    smoothed_cancellations = expr(
        f"zeroifnull(cancelled) - zeroifnull(label) + {_PRIOR_ORDERS} * overall"
    )
    smoothed_rate = smoothed_cancellations / expr(
        f"orders - int(label IS NOT NULL) + {_PRIOR_ORDERS}"
    )
    risk = (_log_odds(smoothed_rate) - _log_odds(col("overall"))).alias("risk")
    risks_df = skew_aware_join(
        order_groups_df,
        with_shuffle_hash_hint(group_stats_df, order_count),
        ["kind", "value"],
    ).select("order_id", "kind", risk)
    return (
        partitioning.dealt(risks_df)
        .groupBy("order_id")
        .agg(
            *(
                expr(
                    f"avg(risk) FILTER (WHERE kind = {group_index}) AS {group_col}_risk"
                )
                for group_index, group_col in enumerate(_GROUP_COLUMNS)
            )
        )
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))

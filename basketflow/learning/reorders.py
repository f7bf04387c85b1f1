"""Logistic regression model of the probability that a customer reorders an item in the next quarter.

Training labels come from the last quarter of history, with features computed as of the start of that quarter.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, count, datediff, expr, lit

from basketflow.functions.dates import truncate_to_day
from basketflow.learning import classifiers
from basketflow.operators.joins import skew_aware_join, join_group_totals
from basketflow.operators.sizing import with_shuffle_hash_hint, repartition_by_size
from basketflow.sources.scratch import scratch_table

HORIZON_MONTHS = 3

# Prior weight, in baskets, for smoothing a customer's item affinity towards the item's overall purchase rate.
_PRIOR_BASKETS = 10
_ITEM_AFFINITY = f"(basket_count - 0.5 + {_PRIOR_BASKETS} * item_baskets / all_baskets) / (baskets + {_PRIOR_BASKETS})"
_BASKETS_PER_QUARTER = "91 * (baskets + 1) / (days_as_customer + 180)"

_FEATURES = (
    f"ln({_ITEM_AFFINITY})",
    f"ln({_BASKETS_PER_QUARTER})",
    f"least({_ITEM_AFFINITY} * {_BASKETS_PER_QUARTER}, 5)",
    "ln(basket_count)",
    "double(basket_count > 1)",
    "log1p(days_since_item)",
    "ln(baskets)",
    "log1p(days_since_basket)",
    "ln(item_baskets / all_baskets)",
    "ln((item_repeaters - int(basket_count > 1) + 1) / (item_buyers + 10))",
)


def get_dated_order_items(purchases_df: DataFrame) -> DataFrame:
    """Return the distinct (`customer_id`, `order_id`, `day`, `item`) rows, dropping any with nulls."""
    order_items_df = purchases_df.select(
        "customer_id", "order_id", truncate_to_day("ordered_at").alias("day"), "item"
    )
    return scratch_table(order_items_df.dropna().distinct())


def train(order_items_df: DataFrame, cutoff: date) -> LogisticRegressionModel:
    """Train the model using only orders before `cutoff`."""
    history_df = order_items_df.where(col("day") < lit(cutoff))
    examples_df = _build_features(history_df, add_months(lit(cutoff), -HORIZON_MONTHS))
    return classifiers.fit(
        scratch_table(examples_df.selectExpr("double(reordered) AS label", "features")),
        len(_FEATURES),
    )


def score(
    model: LogisticRegressionModel, order_items_df: DataFrame, cutoff: date
) -> DataFrame:
    """Return `basket_count`, `reordered` and the reorder `probability` per customer and item bought before `cutoff`."""
    return classifiers.with_probability(
        model, _build_features(order_items_df, lit(cutoff))
    )


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Compare the model's AUC with a basket-count baseline and its Brier score with a constant baseline."""
    errors_df = scored_df.selectExpr(
        "avg(pow(probability - int(reordered), 2)) AS model_error",
        "var_pop(int(reordered)) AS constant_error",
    )
    score_cols = {
        "model_concordance": "probability",
        "basket_count_concordance": "basket_count",
    }
    return errors_df.withColumns(
        {
            metric: classifiers.compute_auc(scored_df, score_col, "reordered").scalar()
            for metric, score_col in score_cols.items()
        }
    )


def _build_features(order_items_df: DataFrame, as_of_date: Column) -> DataFrame:
    """Build point-in-time `features` and the `reordered` label per customer and item bought before `as_of_date`."""
    observed_df = order_items_df.where(
        col("day") < add_months(as_of_date, HORIZON_MONTHS)
    )
    observed_df = observed_df.withColumn("age", datediff(as_of_date, "day"))
    key_cols = "customer_id", "item"
    customer_items_df = (
        repartition_by_size(
            observed_df.select(*key_cols, "age"), order_items_df.count(), *key_cols
        )
        .groupBy(*key_cols)
        .agg(
            expr("count_if(age > 0) AS basket_count"),
            expr("min(if(age > 0, age, NULL)) AS days_since_item"),
            expr("bool_or(age <= 0) AS reordered"),
        )
    )
    customer_items_df = scratch_table(customer_items_df.where("basket_count > 0"))
    orders_df = (
        observed_df.where("age > 0").select("customer_id", "order_id", "age").distinct()
    )
    customer_stats_df = orders_df.groupBy("customer_id").agg(
        count("*").alias("baskets"),
        F.min("age").alias("days_since_basket"),
        F.max("age").alias("days_as_customer"),
    )
    customer_stats_df = scratch_table(customer_stats_df)
    item_stats_df = customer_items_df.groupBy("item").agg(
        F.sum("basket_count").alias("item_baskets"),
        count("*").alias("item_buyers"),
        expr("count_if(basket_count > 1) AS item_repeaters"),
    )
    item_stats_df = scratch_table(
        join_group_totals(
            item_stats_df, customer_stats_df.agg(F.sum("baskets").alias("all_baskets"))
        )
    )
    customer_stats_df, item_stats_df = (
        with_shuffle_hash_hint(df, df.count())
        for df in (customer_stats_df, item_stats_df)
    )
    features = array(*(expr(feature).cast("double") for feature in _FEATURES)).alias(
        "features"
    )
    enriched_df = skew_aware_join(
        skew_aware_join(customer_items_df, customer_stats_df, "customer_id"),
        item_stats_df,
        "item",
    )
    return enriched_df.select(
        "customer_id", "item", "basket_count", "reordered", features
    )

"""Sales by customer and by registration cohort. Guest orders have no customer id and are excluded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit

from basketflow.functions.dates import truncate_to_day, month_index, truncate_to_month
from basketflow.functions.numbers import percent
from basketflow.operators.joins import skew_aware_join
from basketflow.operators.metrics import total_columns, with_kpis
from basketflow.operators.trends import with_month


def customer_value(sales: DataFrame, run_date: date) -> DataFrame:
    """Compute each customer's order count, revenue, average ticket, and days from their last order to `run_date`."""
    totals = (
        sales.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *total_columns(sales),
            F.min("ordered_at").alias("first_order_at"),
            F.max("ordered_at").alias("last_order_at"),
        )
    )
    return with_kpis(totals).select(
        "customer_id",
        "order_count",
        "revenue",
        "average_ticket",
        "first_order_at",
        "last_order_at",
        datediff(lit(run_date), truncate_to_day("last_order_at")).alias(
            "days_since_last"
        ),
    )


def registration_cohorts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate active customers and revenue by registration month and months since registration."""
    cohorts = (
        customers.dropna(subset=["customer_id", "registered_at"])
        .groupBy("customer_id")
        .agg(F.min(truncate_to_month("registered_at")).alias("cohort"))
    )
    monthly_revenue = (
        with_month(sales)
        .groupBy("customer_id", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    activity = (
        skew_aware_join(monthly_revenue, cohorts, "customer_id")
        .groupBy(
            "cohort",
            (month_index("month") - month_index("cohort")).alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )
    return activity.join(
        cohorts.groupBy("cohort").agg(count("*").alias("cohort_size")), "cohort"
    ).select(
        "cohort",
        "months_since",
        "cohort_size",
        "active_customers",
        percent("active_customers", "cohort_size").alias("active_pct"),
        "revenue",
    )

"""Monthly sales trends. Lines with a null order date are not assigned to any month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    sequence,
    when,
    zeroifnull,
)

from basketflow.functions.dates import truncate_to_month
from basketflow.functions.numbers import ratio
from basketflow.operators.joins import skew_aware_join, union_all, join_group_totals
from basketflow.operators.metrics import sales_totals
from basketflow.operators.model import to_sales_summary, build_sales_summary
from basketflow.operators.selections import Selection
from basketflow.schema import Layer
from basketflow.sources.scratch import scratch_table


def with_month(sales: DataFrame) -> DataFrame:
    """Drop rows with a null order date and add `month`, the first day of the order's month."""
    return sales.where("ordered_at IS NOT NULL").withColumn(
        "month", truncate_to_month("ordered_at")
    )


def truncate_order_dates_to_month(silver: Layer[DataFrame]) -> Layer[DataFrame]:
    """Truncate every order date in the layer to its month, the only granularity that trends need."""
    month = truncate_to_month("ordered_at")
    return Layer(
        *(
            df.withColumn("ordered_at", month) if "ordered_at" in df.columns else df
            for df in silver
        )
    )


def monthly_trend(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Compute revenue and distinct orders per group and month with sales. Empty if `ordered_at` is missing."""
    if "ordered_at" not in sales.columns:
        sales = sales.withColumn("ordered_at", lit(None).cast("timestamp_ntz"))
    totals = sales_totals(with_month(sales), *group_cols, "month")
    return totals.select(
        *group_cols, "month", col("revenue").cast("double"), "order_count"
    )


def monthly_growth(sales: DataFrame, group_col: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per group, zero-filling months without sales."""
    trend = scratch_table(monthly_trend(sales, group_col))
    month_range = trend.agg(
        sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH")).alias(
            "months"
        )
    )
    date_spine = join_group_totals(
        trend.select(group_col).distinct(), month_range
    ).select(group_col, explode("months").alias("month"))
    filled_df = skew_aware_join(
        date_spine, trend, [group_col, "month"], "left", match_nulls=True
    ).fillna(0, ["revenue", "order_count"])
    window = Window.partitionBy(group_col).orderBy("month")
    return filled_df.withColumns(
        {
            name: (ratio("revenue", lag("revenue", lag_months).over(window)) - 1) * 100
            for name, lag_months in (("month_growth_pct", 1), ("year_growth_pct", 12))
        }
    )


def combine_with_legacy_trend(
    sales: DataFrame, legacy_lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute the monthly trend of `sales` plus legacy system lines, excluding legacy orders already in `orders`."""
    legacy_sales = to_sales_summary(
        legacy_lines.where("order_id IS NOT NULL"), "ordered_at"
    )
    legacy_sales = skew_aware_join(
        legacy_sales, orders.select("order_id").distinct(), "order_id", "left_anti"
    )
    all_sales = union_all(
        [
            sales.withColumn("is_legacy", lit(False)),
            legacy_sales.withColumn("is_legacy", lit(True)),
        ]
    )
    return (
        sales_totals(with_month(all_sales), "month", "is_legacy")
        .groupBy("month")
        .agg(
            F.sum("revenue").cast("double").alias("revenue"),
            F.sum("order_count").alias("order_count"),
            F.sum(when(col("is_legacy"), col("order_count")).otherwise(0)).alias(
                "legacy_order_count"
            ),
        )
    )


def compute_restatement(
    silver: Layer[DataFrame], corrected_orders: DataFrame, selection: Selection
) -> DataFrame:
    """Compute monthly revenue and order counts for a selection, before and after order corrections.

    Both versions of the orders share one join, so the lines are scanned only once.
    """
    versions = {"before": silver.orders, "after": corrected_orders}
    orders = union_all(
        df.withColumn("version", lit(version)) for version, df in versions.items()
    )
    sales = build_sales_summary(
        silver._replace(orders=selection.apply(orders)), "version", "ordered_at"
    )
    agg_exprs = (
        F.sum(when(col("version") == version, col(column)).otherwise(0)).alias(
            f"{metric}_{version}"
        )
        for metric, column in (("revenue", "revenue"), ("orders", "order_count"))
        for version in versions
    )
    return monthly_trend(sales, "version").groupBy("month").agg(*agg_exprs)


def monthly_row_counts(
    silver: Layer[DataFrame], recovered_orders: DataFrame
) -> DataFrame:
    """Compute order and customer row counts and sales totals per month. Null dates are grouped under a null month."""

    def count_by_month(df: DataFrame, timestamp_col: str, count_col: str) -> DataFrame:
        return df.groupBy(truncate_to_month(timestamp_col).alias("month")).agg(
            count("*").alias(count_col)
        )

    sales = build_sales_summary(
        silver._replace(orders=Selection().apply(silver.orders)), "ordered_at"
    )
    totals = sales_totals(sales, truncate_to_month("ordered_at").alias("month"))
    metrics_df = union_all(
        [
            count_by_month(silver.orders, "ordered_at", "order_rows"),
            count_by_month(recovered_orders, "ordered_at", "recovered_order_rows"),
            count_by_month(silver.customers, "registered_at", "customer_rows"),
            totals.select("month", col("revenue").cast("double"), "order_count"),
        ]
    )
    return metrics_df.groupBy("month").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metrics_df.columns[1:])
    )

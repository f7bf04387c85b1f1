"""Sales metrics by saved selection, time period, product and customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import customers, metrics, model, selections, sketches, trends
from basketflow.operators.changes import get_latest_versions, upsert_orders
from basketflow.operators.cleaning import clean_orders, standardize_columns
from basketflow.operators.selections import Selection
from basketflow.plans.gold import build_gold, load_gold_sales
from basketflow.plans.report import build_report
from basketflow.plans.silver import silver_tables
from basketflow.queries.inputs import RUN_DATE, Inputs
from basketflow.schema import LEGACY_SALES, ORDER_FEED
from basketflow.sources.layers import load_silver, replace_tables
from basketflow.sources.store import Store

CELL_SKETCHES_TABLE = "sales_cell_sketches"


def sales_model(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the silver tables and join them into one row per order line, with its revenue."""
    return model.build_sales_model(
        load_silver(_build_silver_store(spark, folder, target, run_date))
    )


def build_gold_layer(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish validated gold tables with deduplicated customers, orders and products, and return their order lines."""
    store = _build_silver_store(spark, folder, target, run_date)
    build_gold(store)
    dimension_cols = (
        "customer_id",
        "ordered_at",
        "status",
        "product_name",
        "category",
        "state",
    )
    return load_gold_sales(store).select(
        "order_id", "product_id", *dimension_cols, "line_revenue"
    )


def filtered_report(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the silver tables and the full report for each saved selection, and return each report's summary."""
    return build_report(
        _build_silver_store(spark, folder, target, run_date),
        Inputs(spark, folder).selections,
    )


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, revenue, average order value and items per basket for each saved selection."""
    inputs = Inputs(spark, folder)
    return metrics.with_kpis(
        metrics.selection_totals(inputs.sliced_sales(), inputs.selections)
    )


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return display-formatted KPIs for each saved selection, without building the full report."""
    inputs = Inputs(spark, folder)
    return metrics.kpi_texts(
        metrics.selection_totals(inputs.sliced_sales(), inputs.selections)
    )


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue and order counts for each saved selection, in chronological order."""
    sales_df = Inputs(spark, folder).sliced_sales("ordered_at")
    return trends.monthly_trend(sales_df, "filter_id").orderBy("filter_id", "month")


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the available statuses, states and categories per saved selection, each narrowed by earlier filters."""
    inputs = Inputs(spark, folder)
    return selections.filter_options(_load_facet_cells(inputs), inputs.selections)


def filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the order lines remaining after each filter of each saved selection, to diagnose empty reports."""
    inputs = Inputs(spark, folder)
    return selections.filter_funnel(_load_facet_cells(inputs), inputs.selections)


def kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return KPIs for every combination of status, state and category, including all subtotals."""
    return metrics.kpi_cube(Inputs(spark, folder).for_reports)


def line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order line, including orphan lines, with missing measures filled and revenue computed."""
    return model.with_line_revenue(Inputs(spark, folder).items)


def line_revenue_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each legacy order's billed revenue with the fallback values derived from less complete exports."""
    return model.revenue_by_source(
        standardize_columns(Inputs(spark, folder).table(LEGACY_SALES))
    )


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled monthly revenue per category, with month-over-month and year-over-year growth."""
    return trends.monthly_growth(
        Inputs(spark, folder).sales("category", "ordered_at"), "category"
    )


def combined_history_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly trend backfilled from the legacy export, without double-counting orders."""
    inputs = Inputs(spark, folder)
    legacy_df = Selection().apply(clean_orders(inputs.table(LEGACY_SALES)))
    return trends.combine_with_legacy_trend(
        inputs.sales("ordered_at"), legacy_df, inputs.silver.orders
    )


def trend_restatement(
    spark: SparkSession, folder: str, status: str = "Entregue"
) -> DataFrame:
    """Show how upserting the re-exported orders changes the monthly revenue reported for `status`."""
    inputs = Inputs(spark, folder)
    updates_df = clean_orders(
        get_latest_versions(standardize_columns(inputs.table(ORDER_FEED)))
    )
    return trends.compute_restatement(
        inputs.silver,
        upsert_orders(inputs.silver.orders, updates_df),
        Selection([status]),
    )


def product_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by revenue, with cumulative shares."""
    return metrics.revenue_ranking(
        Inputs(spark, folder).sales("product_name"), "product_name"
    )


def customer_value(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return order count, revenue, average order value and recency for each customer."""
    return customers.customer_value(
        Inputs(spark, folder).sales("customer_id", "ordered_at"), run_date
    )


def registration_cohorts(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return monthly activity and revenue for customer cohorts grouped by registration month."""
    inputs = Inputs(spark, folder, run_date)
    return customers.registration_cohorts(
        inputs.sales("customer_id", "ordered_at"), inputs.silver.customers
    )


def approx_distinct_rollup(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write sketches per month, state and category, then estimate distinct orders and customers per rollup level."""
    store = Store.at(spark, target)
    sales_df = Inputs(spark, folder).sales(
        "ordered_at", "state", "category", "customer_id", by_hash=False
    )
    store.replace(CELL_SKETCHES_TABLE, sketches.build_cell_sketches(sales_df))
    return sketches.rollup_distinct_counts(store.read(CELL_SKETCHES_TABLE))


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per state, to show the spread the average hides."""
    return sketches.ticket_quantiles(
        Inputs(spark, folder).sales("state", by_hash=False), "state"
    )


def _load_facet_cells(inputs: Inputs) -> DataFrame:
    return selections.build_facet_cells(
        model.build_sales_summary(inputs.for_reports, *selections.FACETS)
    )


def _build_silver_store(
    spark: SparkSession, folder: str, target: str | None, run_date: date
) -> Store:
    store = Store.at(spark, target)
    replace_tables(store, silver_tables(Inputs(spark, folder).raw, run_date))
    return store

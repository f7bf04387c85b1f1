"""Data quality audits of the raw tables and their cleaned output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import completeness, keys, reviews
from basketflow.operators.cleaning import standardize_columns, standardize_layer
from basketflow.queries.inputs import Inputs
from basketflow.schema import RAW_TABLES


def orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the product, order and customer ids that are referenced but missing from their parent table."""
    return keys.orphan_counts(standardize_layer(Inputs(spark, folder).raw))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List each orphan key with the rows it affects, so the source can resend the missing record."""
    return keys.orphan_keys(standardize_layer(Inputs(spark, folder).raw))


def missing_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return ordering customer ids missing from the customer table. Unlike `orphan_audit`, includes null (guests)."""
    inputs = Inputs(spark, folder)
    customers_df = standardize_columns(inputs.table(RAW_TABLES.customers))
    return keys.unmatched_keys(inputs.orders, customers_df, "customer_id").select(
        "customer_id"
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate customer, order and product ids, which cause join fan-out and inflate revenue."""
    return keys.duplicate_keys(standardize_layer(Inputs(spark, folder).raw))


def completeness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, missing value count and fill rate of each silver table."""
    return completeness.completeness_profile(Inputs(spark, folder).silver)


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per column, before and after cleaning."""
    inputs = Inputs(spark, folder)
    return completeness.column_completeness(
        standardize_layer(inputs.raw), inputs.silver
    )


def rejected_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates and numbers that cleaning silently coerces to null or zero."""
    return reviews.rejected_values(dict(zip(RAW_TABLES, Inputs(spark, folder).raw)))


def text_repair_review(spark: SparkSession, folder: str) -> DataFrame:
    """Report which product text values the accent repair fixes and which it corrupts."""
    return reviews.text_repair_review(Inputs(spark, folder).table(RAW_TABLES.products))


def registration_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit trail of the registration dates that cleaning replaces with the first order date."""
    inputs = Inputs(spark, folder)
    return reviews.registration_corrections(
        inputs.table(RAW_TABLES.customers), inputs.orders
    )


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each order's stated total against the sum of its lines."""
    inputs = Inputs(spark, folder)
    return reviews.order_total_reconciliation(inputs.orders, inputs.items)


def price_outliers(spark: SparkSession, folder: str, factor: int = 5) -> DataFrame:
    """Return unit price outliers relative to each product's typical price, with their revenue impact."""
    return reviews.price_outliers(Inputs(spark, folder).items, factor)


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw order line revenue with the revenue in the monthly chart, stage by stage."""
    return reviews.revenue_bridge(Inputs(spark, folder).silver)

"""Clean raw exports into silver tables.

No step drops or merges rows. A step whose column is absent is skipped, and unknown columns pass through.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from basketflow.functions.dates import read_date
from basketflow.functions.numbers import normalize_id, read_number
from basketflow.functions.text import ACCENT_REPAIRS, repair_accents
from basketflow.operators.joins import skew_aware_join, union_all, find_unmatched_keys
from basketflow.operators.sizing import KeyPartitioning
from basketflow.schema import HEADER_ALIASES, MONEY, FOREIGN_KEYS, Layer, resolve_header

# Default name and state for a buyer who is missing from the customer table.
UNKNOWN_CUSTOMER = {"customer_name": "Desconhecido", "state": "DC"}

_TEMPORAL_TYPES = ("date", "timestamp", "timestamp_ntz")


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename export headers to the standard column names, resolving aliases once per table."""
    resolved_headers = {
        name: resolve_header(name, df.columns) for name in HEADER_ALIASES
    }
    renames = {
        header: name
        for name, header in resolved_headers.items()
        if header not in (None, name)
    }
    return df.withColumnsRenamed(renames) if renames else df


def standardize_layer(raw: Layer[DataFrame]) -> Layer[DataFrame]:
    """Standardize column names in all four tables, and normalize a join key to string if only one side is a string."""
    tables = {name: standardize_columns(df) for name, df in raw._asdict().items()}
    for parent, child, key in FOREIGN_KEYS:
        key_types = {dict(tables[name].dtypes).get(key) for name in (parent, child)}
        if len(key_types) == 2 and "string" in key_types and None not in key_types:
            for name in (parent, child):
                tables[name] = tables[name].withColumn(
                    key, normalize_id(col(key).cast("string"))
                )
    return Layer(**tables)


def parse_decimal_column(
    df: DataFrame, column: str, decimal_type: str = MONEY
) -> DataFrame:
    """Parse a column as decimal. Unparseable values become null."""
    if dict(df.dtypes).get(column, decimal_type) == decimal_type:
        return df
    return df.withColumn(column, read_number(col(column).cast("string"), decimal_type))


def parse_timestamp_column(
    df: DataFrame, column: str, extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse a column as `timestamp_ntz`. Unparseable values become null."""
    if column not in df.columns:
        return df
    if dict(df.dtypes)[column] in _TEMPORAL_TYPES:
        return df.withColumn(column, col(column).cast("timestamp_ntz"))
    return df.withColumn(column, read_date(col(column).cast("string"), extra_formats))


def clean_products(
    products: DataFrame, repairs: Sequence[tuple[str, str]] = ACCENT_REPAIRS
) -> DataFrame:
    """Repair mis-decoded accents in names and categories, and parse list prices as decimals."""
    products = standardize_columns(products)
    text_cols = [
        name
        for name, dtype in products.dtypes
        if name in ("product_name", "category") and dtype == "string"
    ]
    repaired = products.withColumns(
        {name: repair_accents(col(name), repairs) for name in text_cols}
    )
    return parse_decimal_column(repaired, "list_price")


def clean_orders(orders: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse order dates and order totals in any table that has those columns."""
    return parse_decimal_column(
        parse_timestamp_column(standardize_columns(orders), "ordered_at", date_formats),
        "order_total",
    )


def clean_items(items: DataFrame) -> DataFrame:
    """Parse unit prices as decimals. Quantities stay as exported until the sales model parses them."""
    return parse_decimal_column(standardize_columns(items), "unit_price")


def get_buyers(orders: DataFrame) -> DataFrame:
    """Return one row per `customer_id` in the cleaned orders, including null, with its `first_order_at`."""
    ordered_at = (
        col("ordered_at")
        if "ordered_at" in orders.columns
        else lit(None).cast("timestamp_ntz")
    )
    return orders.groupBy("customer_id").agg(F.min(ordered_at).alias("first_order_at"))


def get_first_order_dates(orders: DataFrame) -> DataFrame:
    """Return `first_order_at` for each customer with a dated order, regardless of order status."""
    return get_buyers(orders).dropna()


def build_placeholder_customers(
    customers: DataFrame, buyers: DataFrame, run_date: date
) -> DataFrame:
    """Build a placeholder row, registered on `run_date`, for each buyer missing from `customers`.

    Guest orders share one placeholder with a null id. Null keys never match, so no customer row replaces it.
    """
    defaults = {name: lit(value) for name, value in UNKNOWN_CUSTOMER.items()}
    unmatched_buyers = find_unmatched_keys(buyers, customers, "customer_id")
    return unmatched_buyers.withColumns(
        {**defaults, "registered_at": lit(run_date.isoformat()).cast("timestamp_ntz")}
    )


def standardize_customers(
    customers: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Standardize column names, cast name and state to string, and parse registration dates."""
    customers = standardize_columns(customers)
    string_casts = {
        name: col(name).cast("string")
        for name, dtype in customers.dtypes
        if name in UNKNOWN_CUSTOMER and dtype != "string"
    }
    return parse_timestamp_column(
        customers.withColumns(string_casts) if string_casts else customers,
        "registered_at",
        date_formats,
    )


def reconcile_customers(
    customers: DataFrame, buyers: DataFrame, run_date: date
) -> DataFrame:
    """Add placeholders for unknown buyers, and backdate missing or late registrations to the first order."""
    all_customers = union_all(
        [
            skew_aware_join(customers, buyers, "customer_id", "left"),
            build_placeholder_customers(customers, buyers, run_date),
        ]
    )
    first_order_at = when(col("customer_id").isNotNull(), col("first_order_at"))
    backdated = all_customers.withColumn(
        "registered_at", least("registered_at", first_order_at)
    )
    return backdated.drop(*(set(backdated.columns) - set(customers.columns)))


def clean_customers(
    customers: DataFrame,
    orders: DataFrame,
    run_date: date,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Standardize the raw customers and reconcile them with the cleaned `orders` as of `run_date`."""
    customers = standardize_customers(customers, date_formats)
    if "customer_id" not in customers.columns or "customer_id" not in orders.columns:
        return customers
    return reconcile_customers(customers, get_buyers(orders), run_date)


def find_missing_customer_ids(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each `customer_id` in `orders` but not in `customers`, using fixed-size partitions. Null never matches."""
    known_ids = customers.select("customer_id", lit(True).alias("_known")).where(
        "customer_id IS NOT NULL"
    )
    ids = orders.select("customer_id", lit(False).alias("_known")).union(known_ids)
    partitioning = KeyPartitioning.of(ids, "customer_id").with_hot_nulls()
    ids = partitioning.combined(
        ids, lambda df: df.groupBy("customer_id").agg(F.max("_known").alias("_known"))
    )
    return ids.where("NOT _known").drop("_known")


def get_customer_states(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return only the `customer_id` and `state` of `clean_customers`, avoiding its date parsing and date join."""
    customers = standardize_customers(customers)
    if "customer_id" not in customers.columns or "customer_id" not in orders.columns:
        return customers
    missing_ids = find_missing_customer_ids(customers, orders)
    all_customers = union_all(
        [customers, missing_ids.withColumn("state", lit(UNKNOWN_CUSTOMER["state"]))]
    )
    return all_customers.select(
        *(name for name in ("customer_id", "state") if name in customers.columns)
    )


def build_silver_layer(
    raw: Layer[DataFrame], run_date: date, date_formats: Sequence[str] = ()
) -> Layer[DataFrame]:
    """Build the four silver tables. `date_formats` lists additional formats for `read_date` to accept."""
    raw = standardize_layer(raw)
    orders = clean_orders(raw.orders, date_formats)
    customers = clean_customers(raw.customers, orders, run_date, date_formats)
    return Layer(
        customers, orders, clean_products(raw.products), clean_items(raw.items)
    )

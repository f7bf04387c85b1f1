"""Inputs for the analyses: the raw tables in a folder and their cleaned versions."""

from __future__ import annotations

from datetime import date
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from basketflow.mining.baskets import Baskets
from basketflow.mining.purchases import Catalogue, purchases
from basketflow.operators.cleaning import (
    clean_items,
    build_silver_layer,
    clean_orders,
    clean_products,
    standardize_columns,
    standardize_layer,
    get_customer_states,
)
from basketflow.operators.model import REVENUE_SOURCES, build_sales_summary
from basketflow.operators.selections import SelectedSales, Selection
from basketflow.operators.trends import truncate_order_dates_to_month
from basketflow.schema import (
    ARCHIVE_FILES,
    ARCHIVE_HEADERS,
    ARCHIVE_LINES,
    RAW_TABLES,
    SAVED_SELECTIONS,
    STREAM_SCHEMAS,
    Layer,
)
from basketflow.sources.archive import Archive
from basketflow.sources.layers import load_raw
from basketflow.sources.store import Store
from basketflow.streaming.runner import read_stream

# Default run date, used instead of the current date to keep results reproducible.
RUN_DATE = date(2025, 1, 1)

# Default train/test split date: models are trained on earlier orders and evaluated on the rest.
CUTOFF_DATE = date(2024, 10, 1)


class Inputs:
    """The tables in `folder`, loaded lazily so that an analysis requires only the tables it uses."""

    def __init__(self, spark: SparkSession, folder: str, run_date: date = RUN_DATE):
        self.store = Store(spark, folder)
        self.run_date = run_date

    def table(self, name: str) -> DataFrame:
        """Read a raw table as exported."""
        return self.store.read(name)

    def stream(self, name: str) -> DataFrame:
        """Read a raw table as a stream that also picks up files added later."""
        return read_stream(
            self.store.spark, self.store.delivered_path(name), STREAM_SCHEMAS[name]
        )

    @cached_property
    def raw(self) -> Layer[DataFrame]:
        """The four core tables as exported."""
        return load_raw(self.store)

    @cached_property
    def silver(self) -> Layer[DataFrame]:
        """The four core tables, cleaned on the fly."""
        return build_silver_layer(self.raw, self.run_date)

    @cached_property
    def for_reports(self) -> Layer[DataFrame]:
        """The silver tables, with state as the only customer attribute."""
        raw = standardize_layer(self.raw)
        return self.silver._replace(
            customers=get_customer_states(raw.customers, raw.orders)
        )

    @cached_property
    def orders(self) -> DataFrame:
        """The cleaned orders."""
        return clean_orders(self.table(RAW_TABLES.orders))

    @cached_property
    def products(self) -> DataFrame:
        """The cleaned products."""
        return clean_products(self.table(RAW_TABLES.products))

    @cached_property
    def items(self) -> DataFrame:
        """The cleaned order lines."""
        return clean_items(self.table(RAW_TABLES.items))

    @cached_property
    def selections(self) -> DataFrame:
        """The saved report selections."""
        return standardize_columns(self.table(SAVED_SELECTIONS))

    @cached_property
    def archive(self) -> Archive:
        """The archive of CSV exports, stored as tables of files and lines."""
        files = self.table(ARCHIVE_FILES)
        lines = self.table(ARCHIVE_LINES)
        return Archive(
            files.withColumnsRenamed(ARCHIVE_HEADERS),
            lines.withColumnsRenamed(ARCHIVE_HEADERS),
        )

    @cached_property
    def with_status(self) -> Layer[DataFrame]:
        """The silver tables excluding orders with a null status, as in the default report."""
        return self.silver._replace(orders=Selection().apply(self.silver.orders))

    def sales(self, *attributes: str, by_hash: bool = True) -> DataFrame:
        """Build the sales summary for orders with a non-null status."""
        silver = self.with_status
        # If no customer column is needed, only the row count per customer ID matters, so skip the date correction.
        if set(silver.customers.columns).isdisjoint(
            chain(attributes, *REVENUE_SOURCES)
        ):
            silver = silver._replace(customers=self.for_reports.customers)
        return build_sales_summary(silver, *attributes, by_hash=by_hash)

    def sliced_sales(self, *attributes: str) -> DataFrame:
        """Return the sales for every saved selection, keyed by `filter_id`, with dates truncated to the month."""
        return SelectedSales.of(
            truncate_order_dates_to_month(self.for_reports),
            self.selections,
            *attributes,
        ).sales()

    @cached_property
    def catalogue(self) -> Catalogue:
        """The product catalogue, with an item ID for each product name."""
        return Catalogue.of(self.products)

    @cached_property
    def purchases(self) -> DataFrame:
        """The items purchased in orders with a non-null status."""
        return purchases(self.orders, self.items, self.catalogue)

    @cached_property
    def baskets(self) -> Baskets:
        """The purchases, grouped by order."""
        return Baskets.of(self.purchases)

    def named(self, df: DataFrame, *columns: str, **aliases: str) -> DataFrame:
        """Decode item ID columns to product names. Columns passed as `old="new"` keywords are also renamed."""
        return self.catalogue.vocabulary.decode(
            df, *columns, *aliases
        ).withColumnsRenamed(aliases)

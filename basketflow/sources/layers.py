"""Read and write all the tables of a layer."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from basketflow.schema import RAW_TABLES, SILVER_SCHEMAS, SILVER_TABLES, Layer
from basketflow.session import map_concurrently
from basketflow.sources.scratch import create_small_df
from basketflow.sources.store import Store

log = logging.getLogger(__name__)


def load_raw(store: Store) -> Layer[DataFrame]:
    """Load the raw tables. All four must exist, since cleaning without one would misclassify rows as orphans."""
    store.require(*RAW_TABLES)
    return Layer(*map_concurrently(store.spark, store.read, RAW_TABLES))


def load_silver(store: Store) -> Layer[DataFrame]:
    """Load the silver tables. A missing table is read as empty so reports still run; a missing store is an error."""
    store.require()

    def read_or_empty(name: str, schema: str) -> DataFrame:
        if store.has(name):
            return store.read(name)
        log.warning(
            "the store at %s has no table %s; reading it as empty", store.root, name
        )
        return create_small_df(store.spark, [], schema).limit(0)

    return Layer(*map(read_or_empty, SILVER_TABLES, SILVER_SCHEMAS))


def replace_tables(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite several tables concurrently."""
    map_concurrently(
        store.spark, lambda name: store.replace(name, tables[name]), tables
    )

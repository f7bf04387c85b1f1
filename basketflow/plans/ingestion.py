"""Load a folder of CSV exports into raw tables."""

from __future__ import annotations

import logging
from collections import defaultdict
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from basketflow.operators.completeness import cell_counts
from basketflow.operators.joins import union_all
from basketflow.session import map_concurrently
from basketflow.sources.csv_exports import (
    REJECTED_LINE_SCHEMA,
    CsvExport,
    UnreadableExportError,
    list_exports,
)
from basketflow.sources.scratch import create_small_df
from basketflow.sources.store import Store

# Raw table names are lowercase, so this name cannot collide with an export.
QUARANTINE = "Quarantine"

_OUTCOME_SCHEMA = (
    "file_name string, table_name string, outcome string, "
    "row_count bigint, column_count int, null_cells bigint, error string"
)
_COLUMN_SCHEMA = "file_name string, position int, column_name string, data_type string, null_count bigint"

log = logging.getLogger(__name__)


def ingest_folder(
    folder: str, store: Store, multiline: bool = False, infer_types: bool = True
) -> DataFrame:
    """Overwrite one raw table per export in `folder`, and return each file's outcome.

    Each file is fully validated before its table is written. Unreadable files are reported and skipped,
    leaving the existing table unchanged. With `multiline`, quoted fields may contain line breaks.
    Without `infer_types`, all columns are stored as strings.
    """
    exports_by_table = defaultdict(list)
    for export in list_exports(store.spark, folder, multiline):
        exports_by_table[export.table_name].append(export)

    def ingest_exports(exports: list[CsvExport]) -> list[dict[str, Any]]:
        return [_ingest_export(export, store, infer_types) for export in exports]

    outcomes_by_table = map_concurrently(
        store.spark, ingest_exports, exports_by_table.values()
    )
    return create_small_df(
        store.spark,
        (outcome for outcomes in outcomes_by_table for outcome in outcomes),
        _OUTCOME_SCHEMA,
    )


def infer_export_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inferred type and null count for each column of each readable export in `folder`."""

    def profile_columns(export: CsvExport) -> list[dict[str, Any]]:
        try:
            indexed_columns = enumerate(export.profile, 1)
        except UnreadableExportError:
            return []
        return [
            {"file_name": export.file_name, "position": position, **column._asdict()}
            for position, column in indexed_columns
        ]

    profiles = map_concurrently(spark, profile_columns, list_exports(spark, folder))
    return create_small_df(
        spark, (column for columns in profiles for column in columns), _COLUMN_SCHEMA
    )


def quarantine_lines(folder: str, store: Store) -> DataFrame:
    """Write the malformed lines that prevent exports in `folder` from loading to `QUARANTINE`, and return them."""
    exports = list_exports(store.spark, folder)
    rejected_dfs = map_concurrently(
        store.spark,
        lambda export: export.rejected_lines() if export.header else None,
        exports,
    )
    empty_df = create_small_df(store.spark, [], REJECTED_LINE_SCHEMA)
    store.replace(
        QUARANTINE,
        union_all([empty_df, *(df for df in rejected_dfs if df is not None)]),
    )
    return store.read(QUARANTINE)


def _ingest_export(
    export: CsvExport, store: Store, infer_types: bool
) -> dict[str, Any]:
    metadata = {"file_name": export.file_name, "table_name": export.table_name}
    try:
        store.location(export.table_name)
        df = export.read(infer_types)
    except (ValueError, PySparkException, Py4JJavaError) as error:
        log.warning("skipping %s: %s", export.file_name, error)
        return {**metadata, "outcome": "skipped", "error": str(error)}
    store.replace(export.table_name, df)
    return {
        **metadata,
        "outcome": "loaded",
        **cell_counts(store.read(export.table_name)).first().asDict(),
    }

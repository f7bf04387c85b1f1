"""Analyses of the CSV exports. Each first unpacks the exports into shared scratch storage."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketflow.plans.end_to_end import run_pipeline
from basketflow.plans.ingestion import (
    infer_export_schemas,
    ingest_folder,
    quarantine_lines,
)
from basketflow.queries.inputs import RUN_DATE, Inputs
from basketflow.sources.csv_exports import UnreadableExportError, list_exports
from basketflow.sources.scratch import create_scratch_folder, create_small_df
from basketflow.sources.store import Store

PRODUCT_EXPORT = "Produtos.csv"
PRODUCT_EXPORT_SCHEMA = (
    "id_produto string, nome_produto string, categoria string, preco string"
)

log = logging.getLogger(__name__)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the product export with all columns as strings. The result is empty if the file is missing or unreadable."""
    for export in list_exports(spark, _unpack_exports(spark, folder)):
        if export.file_name == PRODUCT_EXPORT:
            try:
                return export.read(infer_types=False)
            except UnreadableExportError as error:
                log.warning("refusing %s: %s", export.file_name, error)
    return create_small_df(spark, [], PRODUCT_EXPORT_SCHEMA)


def csv_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of every readable export from all of its records."""
    return infer_export_schemas(spark, _unpack_exports(spark, folder))


def csv_rejected_lines(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return the exact lines that prevent an export from loading."""
    return quarantine_lines(_unpack_exports(spark, folder), Store.at(spark, target))


def ingest_csv_folder(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load each export into its own raw table, and report which files were loaded or skipped."""
    return ingest_folder(_unpack_exports(spark, folder), Store.at(spark, target))


def csv_to_report(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run ingestion, cleaning and reporting, and return the report metrics."""
    return run_pipeline(
        _unpack_exports(spark, folder), Store.at(spark, target), run_date
    )


def _unpack_exports(spark: SparkSession, folder: str) -> str:
    export_folder = create_scratch_folder(spark)
    Inputs(spark, folder).archive.unpack(export_folder)
    return export_folder

"""Streaming ingestion of CSV lines into raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from basketflow.functions import csv
from basketflow.operators.completeness import cell_counts
from basketflow.operators.joins import skew_aware_join, union_all
from basketflow.session import map_concurrently
from basketflow.sources.csv_exports import (
    records_to_columns,
    is_export,
    split_records,
    table_name_of,
)
from basketflow.sources.scratch import scratch_table, create_small_df
from basketflow.sources.store import Store
from basketflow.streaming import runner

# Raw table names are lowercase, so these capitalized names cannot collide with an export.
QUARANTINE = "Stream_quarantine"
LOAD_COUNTS = "Stream_load_counts"

_COUNT_COLUMNS = ("loaded_rows", "quarantined_rows", "null_cells")


def parse_export_headers(files: DataFrame) -> dict[str, list[str]]:
    """Map each export's `path` to the column names parsed from its `header`, skipping files without a header."""
    headers_df = csv.with_header_names(
        files.where(~csv.is_blank(col("header"))), "header"
    ).select("path", "names")
    return {
        path: names for path, names in sorted(headers_df.collect()) if is_export(path)
    }


def start_line_ingestion_stream(
    lines: DataFrame,
    headers: dict[str, list[str]],
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Parse each `line` of the stream into string columns and append it to the raw table for its `path`.

    A stream cannot reject a whole file, so lines with too many fields are written individually to `QUARANTINE`.
    Lines whose path is not in `headers` are ignored.
    """
    file_rows = [
        {"file": index, "path": path, "expected_fields": len(headers[path])}
        for index, path in enumerate(headers)
    ]
    files = create_small_df(
        store.spark, file_rows, "file int, path string, expected_fields int"
    )
    records = skew_aware_join(split_records(lines), files, "path").withColumn(
        "found_fields", size("fields")
    )
    is_valid = col("found_fields") <= col("expected_fields")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        valid_df = scratch_table(
            batch_df.where(is_valid).select("fields", "file"), partition_by=["file"]
        )

        def load_table(table_name: str) -> DataFrame:
            file_counts = []
            for index, path in enumerate(headers):
                if table_name_of(path) == table_name:
                    parsed_df = records_to_columns(
                        valid_df.where(col("file") == index), headers[path]
                    )
                    store.append(table_name, parsed_df, f"{label}-{path}")
                    file_counts.append(
                        cell_counts(parsed_df).withColumn("file_name", lit(path))
                    )
            return union_all(file_counts).withColumn("table_name", lit(table_name))

        rejected_df = (
            batch_df.where(~is_valid)
            .drop("fields", "file")
            .withColumnRenamed("path", "file_name")
        )
        store.append(QUARANTINE, rejected_df, label)
        loaded_counts = union_all(
            map_concurrently(store.spark, load_table, set(map(table_name_of, headers)))
        )
        batch_counts = loaded_counts.join(
            rejected_df.groupBy("file_name").count(), "file_name", "left"
        ).selectExpr(
            "file_name",
            "table_name",
            "row_count AS loaded_rows",
            "count AS quarantined_rows",
            "null_cells",
        )
        store.append(LOAD_COUNTS, batch_counts, label)

    return runner.start(
        "csv_lines",
        records,
        store,
        process_batch if headers else lambda batch_df, label: None,
        every,
    )


def get_load_counts(headers: dict[str, list[str]], store: Store) -> DataFrame:
    """Return each file's cumulative counts of loaded rows, quarantined rows and null cells in the loaded rows."""
    file_rows = (
        {"file_name": path, "table_name": table_name_of(path)} for path in headers
    )
    schema = ", ".join(
        [
            "file_name string",
            "table_name string",
            *(f"{name} bigint" for name in _COUNT_COLUMNS),
        ]
    )
    count_dfs = [
        create_small_df(store.spark, file_rows, schema),
        *([store.read(LOAD_COUNTS)] if store.has(LOAD_COUNTS) else []),
    ]
    sums = (zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    return union_all(count_dfs).groupBy("file_name", "table_name").agg(*sums)

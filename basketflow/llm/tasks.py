"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketflow.schema import column_named
from basketflow.sources.scratch import materialize_with_metrics

Columns = Mapping[str, Any]

# Bytes of text per slice. Intermediate arrays are tens of times larger and should roughly fit in the CPU cache.
SLICE_BYTES = 1 << 19
MAX_SLICE_ROWS = 1 << 13
MAX_BROADCAST_BYTES = 32 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def map_batches(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `compute` to each Arrow batch of `df`. It yields output batches as mappings of column name to values."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in compute(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    by: Sequence[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each group of `df`. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)
    return df.groupBy(*by).applyInArrow(
        lambda group: pa.table(compute(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    compute: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped on the same keys. Either side of a cogroup may be empty."""
    arrow_schema = _prepare_arrow_schema(left.sparkSession, schema)
    # Re-alias the columns to avoid ambiguous references, since one side is often derived from the other.
    left, right = (df.toDF(*df.columns).groupBy(*by) for df in (left, right))
    return left.cogroup(right).applyInArrow(
        lambda left_group, right_group: pa.table(
            compute(left_group, right_group), arrow_schema
        ),
        schema,
    )


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the `keep` columns plus the columns that `compute` derives from `text`, treating null text as empty.

    A derived column replaces a `keep` column with the same name.
    """
    arrow_schema = _prepare_arrow_schema(docs.sparkSession, schema)
    passthrough_names = [
        name for name in keep if name.lower() not in arrow_schema.names
    ]
    passthrough_cols = (
        column_named(name).alias(f"kept_{index}")
        for index, name in enumerate(passthrough_names)
    )
    input_df = docs.select(
        coalesce(col("text").cast("string"), lit("")).alias("text"), *passthrough_cols
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_text_batch(batch):
                derived = pa.RecordBatch.from_pydict(
                    compute(batch_slice["text"]), arrow_schema
                )
                yield pa.record_batch(
                    [*batch_slice.columns[1:], *derived.columns],
                    names=[*passthrough_names, *arrow_schema.names],
                )

    return input_df.mapInArrow(
        process_partition,
        StructType(
            [
                *(docs.schema[name] for name in passthrough_names),
                *StructType.fromDDL(schema),
            ]
        ),
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose `text` satisfies `predicate`, treating null text as empty. Columns are unchanged."""
    _prepare_workers(docs.sparkSession)
    renamed_df = docs.toDF(
        *(
            "text" if name.lower() == "text" else f"kept_{index}"
            for index, name in enumerate(docs.columns)
        )
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_text_batch(batch):
                yield batch_slice.filter(predicate(batch_slice["text"].fill_null("")))

    return renamed_df.mapInArrow(process_partition, renamed_df.schema).toDF(
        *docs.columns
    )


def make_arrow_udf(
    spark: SparkSession, compute: Callable[[pa.Array], pa.Array], kind: str
) -> Callable[..., Column]:
    """Wrap `compute` as an Arrow UDF with return type `kind`."""
    _prepare_workers(spark)
    return arrow_udf(compute, kind)


def slice_text_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about `SLICE_BYTES` of `text`. Rows are never split, so a long text can exceed that."""
    sizes = (
        pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        + SLICE_BYTES // MAX_SLICE_ROWS
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def is_broadcastable(size_in_bytes: int | None) -> bool:
    """Return whether a table of this size is small enough to broadcast. `None`, the sum over no rows, counts as 0."""
    return (size_in_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, size_in_bytes: int | None) -> DataFrame:
    """Add a broadcast hint if the size passes `is_broadcastable`. Larger tables are left to a shuffle join."""
    return broadcast(df) if is_broadcastable(size_in_bytes) else df


def materialize_for_lookup(
    df: DataFrame, variable_bytes: Column | None = None
) -> DataFrame:
    """Materialize `df`, estimate its size and apply `broadcast_if_small`.

    `variable_bytes` is the per-row size of variable-length values such as strings and arrays.
    """
    row_bytes = 32 * len(df.columns) + zeroifnull(lit(variable_bytes).cast("long"))
    materialized_df, metrics = materialize_with_metrics(df, bytes=F.sum(row_bytes))
    return broadcast_if_small(materialized_df, metrics["bytes"])


def to_column_dict(table: pa.Table | pa.RecordBatch) -> Columns:
    """Return a mapping of column name to Arrow array."""
    return dict(zip(table.column_names, table.columns))


def to_schema_ddl(df: DataFrame) -> str:
    """Return the schema of `df` as a DDL string for use in an output schema. Column names are not quoted."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def unpack_row_struct(packed_df: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Expand the `row` struct into columns and add `extra_columns`, which replace fields with the same name.

    Operators pack the caller's columns into this struct to avoid name collisions with intermediate columns.
    """
    row = col("row")
    for name, value in extra_columns.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    _prepare_workers(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _prepare_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, and add this package to local workers' `PYTHONPATH`.

    Several copies of each batch are held in memory, all outside the executor heap. On a cluster, ship the package with
    `--py-files`.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    project_root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and project_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, project_root])

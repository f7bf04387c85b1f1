"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from basketflow.sources.files import FileSystem, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder, which goes with it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(
            configured_dir
            or TemporaryFolder(spark, f"file:{tempfile.gettempdir()}").path
        )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder and return its path."""
    folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    FileSystem(spark, folder).make_folder(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to compute them once and truncate their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
) -> DataFrame:
    """Materialize `rows` like `checkpoint`, but as Parquet, for accurate size statistics and predicate pushdown.

    The table is deleted when the application or the enclosing `short_lived_tables` block exits.
    It is read back in `session`, if one is given.
    """
    spark = session or rows.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    _scoped_temp_folders.get([]).append(folder)
    path = f"{folder.path}/rows"
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` with `scratch_table` and return the table with the aggregates observed during the write."""
    observation = Observation()
    table = scratch_table(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return table, observation.get


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit, so long-running jobs do not accumulate them."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame whose size is known to the planner from a few rows, such as parameters or job results."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))

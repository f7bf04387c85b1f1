"""Helpers for reading file streams and applying each micro-batch to a store exactly once.

These jobs use no watermarks because late rows must never be dropped. Long-lived state is kept
either in Spark's state store, as one small row per key, or in a stored table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    log2,
    percentile_approx,
    signum,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from basketflow.operators.joins import skew_aware_join
from basketflow.sources.files import literal_path
from basketflow.sources.scratch import scratch_table, short_lived_tables
from basketflow.sources.store import Store

MAX_BATCH_BYTES = 16 * 2**30
MAX_KEY_RANGES = 16


def read_stream(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a Parquet directory or single file in micro-batches of at most `max_batch_bytes`."""
    # Spark can only stream a single file if its path is a glob pattern.
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    pattern = f"{literal_path(parent_dir)}/{literal_path(name[:-1])}[{name[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(pattern)
    )


def start(
    name: str,
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query that calls `process_batch` with each micro-batch and the commit label for its writes.

    With a `trigger_interval` such as '1 minute', the query runs until stopped. Otherwise it stops once all
    available data is processed. On restart, Spark replays the unfinished batch with the same label, so
    completed writes are skipped. If `process_batch` needs a table's pre-batch state, it must write that table last.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(store.spark):
            # Materialise the batch so it is computed only once. Using the store's session also gives its
            # joins adaptive query execution, which Spark disables inside a stateful stream.
            process_batch(
                scratch_table(batch_df, session=store.spark), f"{name}-{batch_id}"
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", store.location(f"{name}.checkpoint")
    )
    return (
        writer.outputMode(output_mode).trigger(**trigger).foreachBatch(on_batch).start()
    )


def append_history(
    store: Store, table_name: str, df: DataFrame, key: str, commit_label: str
) -> None:
    """Append rows to a history table that later batches look up by `key`. Compaction sorts the rows by `key`."""
    store.append(
        table_name, df, commit_label, compact=lambda merged_df: merged_df.orderBy(key)
    )


def filter_by_batch_keys(
    batch_df: DataFrame, table_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of a large table whose numeric or date `key` appears in the batch.

    Keys increase over time, so filtering on the batch's key ranges lets Parquet statistics skip most of the table.
    """
    return skew_aware_join(
        table_df.where(build_key_range_filter(batch_df, key)),
        batch_df.select(key).distinct(),
        key,
        "left_semi",
    )


def read_batch_history(
    batch_df: DataFrame, store: Store, table_name: str, key: str, template_df: DataFrame
) -> DataFrame:
    """Apply `filter_by_batch_keys` to a stored table, or return no rows with `template_df`'s schema if it is missing."""
    return (
        filter_by_batch_keys(batch_df, store.read(table_name), key)
        if store.has(table_name)
        else template_df.limit(0)
    )


def build_key_range_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate that covers the batch's keys with a few ranges, split at the largest gaps.

    A very late row gets its own range instead of forcing a scan of all history since then. Keys are grouped
    into log-scale bins by distance from the batch median, which limits the number of bins to about a thousand.
    """
    numeric_key = unix_date(key) if dict(batch_df.dtypes)[key] == "date" else col(key)
    keys_df = batch_df.select(key, numeric_key.cast("double").alias("number")).dropna()
    offset = col("number") - keys_df.agg(percentile_approx("number", 0.5, 100)).scalar()
    bins = keys_df.withColumn(
        "bin", signum(offset) * ceil(8 * log2(1 + F.abs(offset)))
    ).groupBy("bin")
    bin_ranges = sorted(bins.agg(F.min(key), F.max(key)).drop("bin").collect())
    if not bin_ranges:
        return lit(False)
    indices_by_gap = sorted(
        range(1, len(bin_ranges)), key=lambda i: bin_ranges[i - 1][1] - bin_ranges[i][0]
    )
    starts = [0, *sorted(indices_by_gap[: MAX_KEY_RANGES - 1])]
    ends = [*starts[1:], len(bin_ranges)]
    return reduce(
        or_,
        (
            col(key).between(bin_ranges[start][0], bin_ranges[end - 1][1])
            for start, end in zip(starts, ends)
        ),
    )

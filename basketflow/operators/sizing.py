"""Size partitions by row count for aggregations and joins on high-cardinality keys.

Spark sizes tasks by compressed bytes and runs a partial aggregation before the shuffle. Narrow rows take many times
their compressed size in a hash table or sort, so with near-unique keys the task spills without reducing any rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from basketflow.operators.joins import skew_aware_join

ROWS_PER_TASK = 500_000

# Salt column used to spread a hot key across partitions.
SALT_COL = "_part"

_JOIN_KEY_COL = "_compared"

# Expected number of times a key with `ROWS_PER_TASK` rows appears in the hot key detection sample.
_HOT_KEY_SAMPLE_HITS = 100


def repartition_by_size(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition about `count` rows by `keys` into fixed-size partitions for aggregation. Skips small inputs."""
    return (
        rows.repartition(_tasks_for(rows, count), *keys)
        if count > 8 * ROWS_PER_TASK
        else rows
    )


def repartition_clustered(rows: DataFrame, count: int, key: str, by: str) -> DataFrame:
    """Like `repartition_by_size`, for rows clustered by `key`. Keeping each cluster together compresses far better.

    Hot keys are salted using the `by` column, so the grouping keys must include `SALT_COL` when it is present.
    """
    return (
        KeyPartitioning.of(rows, key).split(rows, by)
        if count > 8 * ROWS_PER_TASK
        else rows
    )


def with_shuffle_hash_hint(df: DataFrame, count: int) -> DataFrame:
    """Hint a shuffle hash join for a table of at most `count` rows, few per key, to avoid sorting the probe side.

    Small tables are returned unchanged, since the hint would prevent Spark from broadcasting them.
    """
    return df.hint("shuffle_hash") if count > ROWS_PER_TASK // 2 else df


def partitioned_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    count: int,
    key: str,
    by: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Left join a very large but cheap-to-scan `rows` to a lookup table of at most `count` rows, few per key.

    A task buffers all its output in memory if a wide shuffle follows, so even a hash join needs fixed-size partitions.
    A small lookup table is broadcast. Otherwise both sides are repartitioned, salting hot keys using the `by` column.
    """
    if count <= ROWS_PER_TASK // 2:
        return skew_aware_join(rows, broadcast(lookup_df), key, "left", match_nulls)
    # Equal keys of different data types hash to different partitions.
    if rows.schema[key].dataType != lookup_df.schema[key].dataType:
        return skew_aware_join(
            rows, with_shuffle_hash_hint(lookup_df, count), key, "left", match_nulls
        )
    partitioning = KeyPartitioning.of(rows, key).with_hot_nulls()
    partitioning = replace(
        partitioning, tasks=partitioning.tasks + count // ROWS_PER_TASK
    )
    # Wrapping the key in a struct makes the comparison null-safe.
    join_key = struct(key) if match_nulls else col(key)
    rows = partitioning.split(
        rows.withColumn(_JOIN_KEY_COL, join_key), by, _JOIN_KEY_COL
    )
    lookup_df = partitioning.in_every_part(
        lookup_df.withColumn(_JOIN_KEY_COL, join_key), _JOIN_KEY_COL
    ).drop(key)
    return rows.join(
        with_shuffle_hash_hint(lookup_df, count), [_JOIN_KEY_COL, SALT_COL], "left"
    ).drop(_JOIN_KEY_COL, SALT_COL)


@dataclass(frozen=True)
class KeyPartitioning:
    """Hash partitioning by `key`: the partition count (`tasks`) and the `hot` keys large enough to fill a partition.

    Tables with the same partitioning can be grouped and joined on the key without another shuffle.
    """

    key: str
    tasks: int
    hot: tuple = ()

    @classmethod
    def of(cls, rows: DataFrame, key: str, growth: int = 1) -> KeyPartitioning:
        """Derive the partitioning for a cheap-to-scan table whose rows will each expand to `growth` rows.

        Hot keys are detected by sampling. This only affects row placement, so results do not depend on the sample.
        """
        count, hot_keys = growth * rows.count(), []
        if count > 2 * ROWS_PER_TASK:
            fraction = min(1.0, growth * _HOT_KEY_SAMPLE_HITS / ROWS_PER_TASK)
            sample_counts = (
                rows.select(key).sample(fraction, seed=0).dropna().groupBy(key).count()
            )
            hot_keys = sample_counts.where(
                growth * col("count") >= fraction * ROWS_PER_TASK
            ).collect()
        return cls(key, _tasks_for(rows, count), tuple(row[key] for row in hot_keys))

    def with_hot_nulls(self) -> KeyPartitioning:
        """Return a copy that treats null as a hot key, for tables that may have many null keys."""
        return replace(self, hot=(*self.hot, None))

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Hash partition the rows by key."""
        return rows.repartition(self.tasks, self.key)

    def combined(
        self, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Repartition by key and aggregate. Hot keys are pre-aggregated, so `aggregate` must accept its own output."""
        if self.hot:
            rows = rows.where(~self._is_hot()).unionByName(
                aggregate(rows.where(self._is_hot()))
            )
        return aggregate(self.dealt(rows))

    def per_key(
        self, rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a `transform` that handles each key independently, first repartitioning all but the hot keys."""
        if not self.hot:
            return transform(self.dealt(rows))
        return transform(self.dealt(rows.where(~self._is_hot()))).unionByName(
            transform(rows.where(self._is_hot()))
        )

    def split(self, rows: DataFrame, by: str, on: str | None = None) -> DataFrame:
        """Repartition by key and `SALT_COL`. Hot keys are salted with a hash of the `by` column; others get salt 0.

        To join on a column derived from the key, pass that column as `on` for both sides of the join.
        """
        salt = when(self._is_hot(), pmod(F.hash(by), self.tasks)).otherwise(0)
        return rows.withColumn(SALT_COL, salt).repartition(
            self.tasks, on or self.key, SALT_COL
        )

    def in_every_part(self, lookup_df: DataFrame, on: str | None = None) -> DataFrame:
        """Replicate the hot keys of a table with few rows per key across all salts, and co-partition it with `split`."""
        salts = sequence(lit(0), when(self._is_hot(), self.tasks - 1).otherwise(0))
        return lookup_df.withColumn(SALT_COL, explode(salts)).repartition(
            self.tasks, on or self.key, SALT_COL
        )

    def _is_hot(self) -> Column:
        is_hot_key = col(self.key).isin(*self.hot).eqNullSafe(True)
        return is_hot_key | isnull(self.key) if None in self.hot else is_hot_key


def _tasks_for(rows: DataFrame, count: int) -> int:
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, ceil(count / ROWS_PER_TASK)
    )

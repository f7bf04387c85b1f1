"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join `left` to `right` in a way that lets Spark split a hot key across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. A regular join next
    to an aggregation on the same key meets neither condition, so its hot key ends up in one task.
    A null-safe comparison partitions on different expressions, so it meets both. Spark still
    broadcasts `right` if it is small enough.

    Null keys never match unless `match_nulls` is set.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not match_nulls:
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        right = right.where(keys_not_null)
        left = left.where(keys_not_null) if how in ("inner", "left_semi") else left
    aliases = {key: f"_looked_up_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def copartitioned_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], extra_keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames already partitioned by `keys`, also matching on the low-cardinality `extra_keys`.

    An equality predicate on `extra_keys` would reshuffle both sides, so a range predicate is used instead.
    """
    aliases = {name: f"_joined_{name}" for name in extra_keys}
    joined = left.join(right.withColumnsRenamed(aliases), list(keys))
    for name, alias in aliases.items():
        joined = joined.where(col(name).between(col(alias), col(alias)))
    return joined.drop(*aliases.values())


def find_unmatched_keys(totals: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Return the rows of `totals` (one per `key`) whose key is missing from `reference`.

    This avoids an anti-join, which Spark may push below the aggregation, where a hot key still has many rows.
    """
    known_keys = reference.select(key, lit(True).alias("_known")).distinct()
    return totals.join(known_keys, key, "left").where("_known IS NULL").drop("_known")


def join_group_totals(
    df: DataFrame, totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of `totals`, which has one row per `by` group, or a single row if `by` is empty."""
    if by:
        return skew_aware_join(df, totals, by, match_nulls=True)
    return df.withColumns(
        {name: totals.select(name).scalar() for name in totals.columns}
    )


def repartition_for_explode(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` to full parallelism before a step that expands each row into many.

    By default, Spark sizes tasks by their input and would run such a step in only a few tasks. If `df`
    was just grouped by the same keys, its rows would not move; pass a hash of the keys in that case.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count, so that every core is used."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

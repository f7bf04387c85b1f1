"""Deterministic, size-bounded sampling of model training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, nullifzero

from basketflow.operators.joins import join_group_totals
from basketflow.operators.ordering import top_k


def bounded_sample(
    df: DataFrame, row_hash: Column, size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Deterministically sample up to `size` rows per group, taking those with the lowest 64-bit `row_hash`.

    Each group is prefiltered to slightly more than `size` rows, so the number a task ranks does not grow with the table.
    """
    with_totals = join_group_totals(
        df, df.groupBy(*by).agg(count("*").alias("_total")), by
    )
    candidates = with_totals.where(
        row_hash / 2.0**64 + 0.5 < (1.1 * size + 32) / nullifzero("_total")
    ).drop("_total")
    return (
        top_k(candidates, by, [row_hash], size).drop("rank")
        if by
        else candidates.orderBy(row_hash).limit(size)
    )

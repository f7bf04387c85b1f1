"""Ranks, running sums and lag/lead over groups of any size.

A window sends each group to a single task, which does not scale to a hot customer or a ranking of the
whole catalogue. `RangePartitionedRows` range-partitions the rows by sort order instead, runs the window
within each partition, and corrects for partition boundaries by joining at most one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from basketflow.operators.joins import skew_aware_join
from basketflow.sources.scratch import checkpoint, scratch_table

_RANGE_ID_COL = "_run"


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank` column.

    Spark limits each input partition to its own top rows before the shuffle, so little data
    is shuffled even for a skewed group.
    """
    if not by:
        df = df.orderBy(*order).limit(k)
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.where(col("rank") <= k)


def with_sort_key(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a unique id that increases, with gaps, in the given order. The result is materialized to keep ids stable."""
    return scratch_table(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows range-partitioned by their `by` group and sort order. The order must have no ties."""

    runs: DataFrame
    by: tuple[str, ...]
    order: tuple[Column | str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
    ) -> RangePartitionedRows:
        """Range-partition `df`. Boundaries are sampled, so the result is checkpointed to stay stable across retries."""
        partitioned = df.repartitionByRange(*by, *order).withColumn(
            _RANGE_ID_COL, spark_partition_id()
        )
        return cls(checkpoint(partitioned), tuple(by), tuple(order))

    @property
    def rows(self) -> DataFrame:
        """The rows with any added columns, without the internal range id."""
        return self.runs.drop(_RANGE_ID_COL)

    def where(self, condition: Column) -> RangePartitionedRows:
        """Filter the rows without repartitioning."""
        return replace(self, runs=self.runs.where(condition))

    def with_running_sums(self, **values: Column) -> RangePartitionedRows:
        """Add a running sum of each non-null value within its group. Pass `lit(1)` to get row numbers."""
        preceding_ranges = self._across_runs().rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset_cols = {name: f"_carried_{name}" for name in values}
        offsets = (
            self.runs.groupBy(_RANGE_ID_COL, *self.by)
            .agg(
                *(
                    F.sum(value).alias(offset_cols[name])
                    for name, value in values.items()
                )
            )
            .withColumns(
                {
                    name: F.sum(name).over(preceding_ranges)
                    for name in offset_cols.values()
                }
            )
            .dropna(subset=list(offset_cols.values()))
        )
        running_window = self._within_run().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {
            name: F.sum(value).over(running_window)
            + coalesce(offset_cols[name], lit(0))
            for name, value in values.items()
        }
        return replace(
            self,
            runs=self._patched(offsets).withColumns(sums).drop(*offset_cols.values()),
        )

    def with_previous(self, value_col: str, output_col: str) -> RangePartitionedRows:
        """Add the lag of `value_col` within each group as `output_col`. The order must be ascending columns."""
        return self._with_neighbour(value_col, output_col, -1)

    def with_next(self, value_col: str, output_col: str) -> RangePartitionedRows:
        """Add the lead of `value_col` within each group as `output_col`. The order must be ascending columns."""
        return self._with_neighbour(value_col, output_col, 1)

    def _with_neighbour(
        self, value_col: str, output_col: str, offset: int
    ) -> RangePartitionedRows:
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        value_struct = struct(value_col)
        boundary_agg = min_by if offset > 0 else max_by
        boundary_values = (
            self.runs.groupBy(_RANGE_ID_COL, *self.by)
            .agg(boundary_agg(value_struct, struct(*self.order)).alias("_carried"))
            .withColumn("_carried", lead("_carried", offset).over(self._across_runs()))
            .dropna(subset=["_carried"])
        )
        neighbour = coalesce(
            lead(value_struct, offset).over(self._within_run()), "_carried"
        )
        return replace(
            self,
            runs=self._patched(boundary_values)
            .withColumn(output_col, neighbour[value_col])
            .drop("_carried"),
        )

    def _within_run(self) -> WindowSpec:
        return Window.partitionBy(_RANGE_ID_COL, *self.by).orderBy(*self.order)

    def _across_runs(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(_RANGE_ID_COL)

    def _patched(self, boundary_values: DataFrame) -> DataFrame:
        # Safe to broadcast: only one group can span each boundary, so there are fewer rows than shuffle partitions.
        return skew_aware_join(
            self.runs,
            broadcast(boundary_values),
            [_RANGE_ID_COL, *self.by],
            "left",
            match_nulls=True,
        )

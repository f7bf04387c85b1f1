"""Approximate non-additive metrics, such as distinct counts and quantiles, using fixed-size sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    zeroifnull,
)

from basketflow.operators.joins import union_all
from basketflow.operators.trends import with_month

CELL_DIMENSIONS = ("month", "state", "category")
ROLLUP_LEVELS = {
    "cell": CELL_DIMENSIONS,
    "month": ("month",),
    "state": ("state",),
    "category": ("category",),
    "total": (),
}
TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_cell_sketches(sales: DataFrame, precision: int = 13) -> DataFrame:
    """Compute line counts and HyperLogLog sketches of orders and customers per month, state and category.

    A sketch has at most 2^`precision` registers; the default gives a standard error of 1.2%.
    """
    return (
        with_month(sales)
        .groupBy(*CELL_DIMENSIONS)
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_agg("order_id", precision).alias("order_sketch"),
            hll_sketch_agg("customer_id", precision).alias("customer_sketch"),
        )
    )


def rollup_distinct_counts(
    cells: DataFrame, levels: Mapping[str, Sequence[str]] = ROLLUP_LEVELS
) -> DataFrame:
    """Roll up `build_cell_sketches` output to line counts and estimated distinct orders and customers per level."""
    agg_exprs = [zeroifnull(F.sum("line_count")).alias("line_count")] + [
        hll_sketch_estimate(hll_union_agg(f"{entity}_sketch")).alias(
            f"{entity}_estimate"
        )
        for entity in ("order", "customer")
    ]
    return union_all(
        cells.groupBy(*group_cols)
        .agg(*agg_exprs)
        .select(lit(level).alias("level"), "*")
        for level, group_cols in levels.items()
    )


def ticket_quantiles(
    sales: DataFrame,
    group_col: str,
    quantiles: Mapping[str, float] = TICKET_QUANTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate order value quantiles per group, with a relative rank error of at most 1/`accuracy`."""
    order_totals = sales.groupBy(group_col, "order_id").agg(
        F.sum("revenue").cast("double").alias("ticket")
    )
    quantiles_df = order_totals.groupBy(group_col).agg(
        count("*").alias("order_count"),
        percentile_approx("ticket", list(quantiles.values()), accuracy).alias("values"),
    )
    return quantiles_df.select(
        group_col,
        "order_count",
        *(col("values")[i].alias(name) for i, name in enumerate(quantiles)),
    )

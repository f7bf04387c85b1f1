"""Top-down forecasting of monthly revenue per group.

Most groups are too small to estimate their own trend or seasonality. Both are fitted on total
revenue instead, and the total forecast is allocated to the groups by their recent revenue share.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from basketflow.functions.dates import month_index
from basketflow.operators.joins import join_group_totals
from basketflow.operators.trends import with_month
from basketflow.sources.scratch import scratch_table

# Half-life, in months, of the exponential decay used to weight each group's revenue share.
SHARE_HALF_LIFE = 18

# Prior weight, in years, for shrinking seasonal factors towards 1 (no seasonality).
SEASON_PRIOR_YEARS = 0.5


def forecast_revenue(
    sales_df: DataFrame, group_col: str, start_date: date, horizon_months: int = 3
) -> DataFrame:
    """Forecast each group's revenue for `horizon_months` months, beginning with the month of `start_date`.

    Only earlier months are used for fitting. The result contains `forecast_revenue`, `actual_revenue`
    and `baseline_revenue`, which is the group's historical monthly mean.
    """
    dated_sales_df = with_month(sales_df.where(col(group_col).isNotNull()))
    month_offset = (month_index("month") - month_index(lit(start_date))).alias("step")
    monthly_df = scratch_table(
        dated_sales_df.groupBy(group_col, month_offset).agg(
            F.sum("revenue").cast("double").alias("revenue")
        )
    )
    history_df = monthly_df.where("step < 0")

    weighted_revenue = expr(
        f"greatest(sum(revenue * pow(2, step / {SHARE_HALF_LIFE})), 0) AS recent"
    )
    groups_df = history_df.groupBy(group_col).agg(
        weighted_revenue, F.sum("revenue").alias("earned")
    )
    groups_df = join_group_totals(
        groups_df, groups_df.agg(F.sum("recent").alias("all_recent"))
    )
    groups_df = join_group_totals(
        groups_df, history_df.agg((-F.min("step")).alias("past_months"))
    )
    horizon_df = groups_df.withColumn(
        "step", explode(sequence(lit(0), lit(horizon_months - 1)))
    )
    return (
        horizon_df.join(_forecast_total(history_df, horizon_months), "step")
        .join(monthly_df, [group_col, "step"], "left")
        .select(
            group_col,
            add_months(lit(start_date.replace(day=1)), "step").alias("month"),
            zeroifnull("revenue").alias("actual_revenue"),
            expr(
                "greatest(total * try_divide(recent, all_recent), 0) AS forecast_revenue"
            ),
            expr("earned / past_months AS baseline_revenue"),
        )
    )


def forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Return the total absolute error of the forecast and of the baseline."""
    return forecasts_df.agg(
        *(
            expr(f"sum(abs({name}_revenue - actual_revenue)) AS {name}_error")
            for name in ("forecast", "baseline")
        )
    )


def _forecast_total(history_df: DataFrame, horizon_months: int) -> DataFrame:
    """Forecast `total` revenue for each future `step` as a linear trend times a monthly seasonal factor."""
    steps_df = history_df.agg(
        explode(sequence(F.min("step"), lit(horizon_months - 1))).alias("step")
    )
    totals_df = steps_df.join(
        history_df.groupBy("step").agg(F.sum("revenue").alias("revenue")),
        "step",
        "left",
    )
    observed_revenue = when(col("step") < 0, zeroifnull("revenue"))
    totals_df = scratch_table(
        totals_df.withColumns(
            {"revenue": observed_revenue, "season": pmod("step", lit(12))}
        )
    )
    coefficients_df = totals_df.agg(
        expr("zeroifnull(regr_slope(revenue, step)) AS slope"),
        expr("coalesce(regr_intercept(revenue, step), avg(revenue)) AS level"),
    )
    trend_df = join_group_totals(totals_df, coefficients_df).withColumn(
        "trend", expr("level + slope * step")
    )
    seasonal_factors_df = (
        trend_df.where("step < 0 AND trend > 0")
        .groupBy("season")
        .agg(
            expr(
                f"1 + (sum(revenue) / sum(trend) - 1) * count(*) / (count(*) + {SEASON_PRIOR_YEARS}) AS factor"
            )
        )
    )
    future_df = trend_df.where("step >= 0").join(seasonal_factors_df, "season", "left")
    return future_df.selectExpr("step", "trend * coalesce(factor, 1) AS total")

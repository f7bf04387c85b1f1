"""Helpers for logistic regression on a `features` array column, and ROC AUC evaluation."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from basketflow.functions.numbers import ratio
from basketflow.operators.joins import union_all
from basketflow.operators.ordering import RangePartitionedRows


def fit(examples_df: DataFrame, width: int) -> LogisticRegressionModel:
    """Fit a logistic regression on the rows that have a `label`, each with `width` features.

    One all-zero example per class is added so that the fit is defined even with no labelled rows.
    """
    placeholder_df = examples_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", f"array_repeat(0D, {width}) AS features"
    )
    training_df = union_all(
        [
            examples_df.where("label IS NOT NULL").select(*placeholder_df.columns),
            placeholder_df,
        ]
    )
    return LogisticRegression(regParam=1e-3, maxIter=30).fit(
        _vectorize_features(training_df)
    )


def with_probability(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add the predicted `probability` of the positive class and drop `features`."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(_vectorize_features(df)).select(
        *df.drop("features").columns, probability
    )


def compute_auc(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Compute the exact ROC AUC as a single-value DataFrame. Tied scores count as half."""
    score_counts_df = df.groupBy(score_col).agg(
        count_if(label_col).alias("winners"),
        count_if(~col(label_col)).cast("double").alias("others"),
    )
    score_counts_df = (
        RangePartitionedRows.of(score_counts_df, [], [score_col])
        .with_running_sums(reached=col("others"))
        .rows
    )
    return score_counts_df.agg(
        ratio(
            expr("sum(winners * (reached - others / 2))"),
            expr("sum(winners) * sum(others)"),
        )
    )


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("features")))

"""Naive Bayes classifier that predicts a product's category from the words in its name.

The model is a table of counts. Subtracting a name's own counts gives exactly the model trained
without it, so every prediction is leave-one-out, with no cross-validation folds or retraining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    size,
    split,
    when,
    xxhash64,
)

from basketflow.functions.text import fold
from basketflow.operators.joins import (
    skew_aware_join,
    repartition_for_explode,
    join_group_totals,
)
from basketflow.sources.scratch import scratch_table

# Sentinel token added to every name, so its count in a category is the number of names in that category.
_ALL_NAMES_KEY = ""


def get_known_categories(products_df: DataFrame) -> DataFrame:
    """Return the most frequent non-null category of each `product_name` as `known_category`.

    Ties are broken by sort order. The result is null for names with no category.
    """
    counts_df = (
        products_df.where("product_name IS NOT NULL")
        .groupBy("product_name", "category")
        .count()
    )
    most_frequent_category = expr(
        "min_by(category, struct(category IS NULL, -count, category))"
    )
    return counts_df.groupBy("product_name").agg(
        most_frequent_category.alias("known_category")
    )


def predict_categories(products_df: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Return the output of `get_known_categories` with a `predicted_category` and its `probability`.

    Both are null if no other name has a known category.
    """
    words = split(fold(col("product_name")), " ")
    # The first word identifies the product type, so it is also added as a separate feature.
    features = array_union(
        words, array(concat(lit(" "), words[0]), lit(_ALL_NAMES_KEY))
    )
    names_df = repartition_for_explode(
        get_known_categories(products_df), xxhash64("product_name")
    ).withColumn("words", features)
    names_df = scratch_table(
        names_df.withColumn("name_id", monotonically_increasing_id())
    )

    tokens_df = names_df.select(
        "name_id",
        "known_category",
        size("words").alias("length"),
        explode("words").alias("word"),
    )
    counts_df = (
        tokens_df.where("known_category IS NOT NULL")
        .groupBy("word", col("known_category").alias("category"))
        .count()
    )
    counts_df = join_group_totals(
        counts_df,
        counts_df.groupBy("category").agg(F.sum("count").alias("category_words")),
        ["category"],
    )
    counts_df = scratch_table(
        join_group_totals(
            counts_df, tokens_df.agg(count_distinct("word").alias("distinct_words"))
        )
    )

    own_count = col("known_category").eqNullSafe(col("category")).cast("int")
    leave_one_out_count = col("count") - own_count
    unseen_word_prob = smoothing / (
        col("category_words")
        - own_count * col("length")
        + smoothing * col("distinct_words")
    )
    base_score = log(leave_one_out_count) + (col("length") - 1) * log(unseen_word_prob)
    token_score = when(col("word") == _ALL_NAMES_KEY, base_score).otherwise(
        log1p(leave_one_out_count / smoothing)
    )
    scores_df = (
        skew_aware_join(tokens_df, counts_df, "word", "left")
        .where(leave_one_out_count > 0)
        .groupBy("name_id", "category")
        .agg(F.round(F.sum(token_score), 9).alias("score"))
    )
    best_scores_df = scores_df.groupBy("name_id").agg(
        F.max("score").alias("best"),
        expr("min_by(category, struct(-score, category)) AS predicted_category"),
    )
    predictions_df = (
        scores_df.join(best_scores_df, "name_id")
        .groupBy("name_id", "predicted_category")
        .agg(expr("1 / sum(exp(score - best)) AS probability"))
    )
    return names_df.join(predictions_df, "name_id", "left").drop("name_id", "words")


def evaluate_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return the number of `labelled_names` and the prediction `accuracy` on them."""
    return predictions_df.where("known_category IS NOT NULL").agg(
        count("*").alias("labelled_names"),
        expr("avg(int(known_category <=> predicted_category)) AS accuracy"),
    )

"""Customer segmentation based on the distribution of purchases across categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    transform,
)

from basketflow.learning.clusters import sparse_vector, with_clusters
from basketflow.operators.joins import skew_aware_join
from basketflow.operators.ordering import RangePartitionedRows
from basketflow.operators.sizing import with_shuffle_hash_hint, repartition_by_size
from basketflow.sources.scratch import materialize_with_metrics, scratch_table


def count_lines_by_category(sales_df: DataFrame, estimated_rows: int = 0) -> DataFrame:
    """Sum `line_count` per non-null customer and category. `estimated_rows` is the approximate size of `sales_df`."""
    valid_df = repartition_by_size(
        sales_df.dropna(subset=["customer_id", "category"]),
        estimated_rows,
        "customer_id",
        "category",
    )
    return scratch_table(
        valid_df.groupBy("customer_id", "category").agg(
            F.sum("line_count").alias("line_count")
        )
    )


def segment_customers(counts_df: DataFrame, k: int = 8, seed: int = 0) -> DataFrame:
    """Return each customer's `line_count` and `segment`, using k-means on their share of lines per category.

    Each category is one dimension. Customer profiles are sparse vectors, so only the `k` centroids are dense.
    """
    ranked_categories = RangePartitionedRows.of(
        counts_df.select("category").distinct(), [], ["category"]
    ).with_running_sums(rank=lit(1))
    category_index_df, metrics = materialize_with_metrics(
        ranked_categories.rows.selectExpr("category", "int(rank - 1) AS slot"),
        count=count("*"),
    )
    entries = sort_array(collect_list(struct("slot", "line_count"))).alias("entries")
    indexed_df = repartition_by_size(
        skew_aware_join(counts_df, category_index_df, "category"),
        counts_df.count(),
        "customer_id",
    )
    profiles_df = indexed_df.groupBy("customer_id").agg(
        F.sum("line_count").alias("lines"), entries
    )
    shares = transform("entries", lambda entry: entry["line_count"] / col("lines"))
    profile = sparse_vector(metrics["count"], col("entries.slot"), shares).alias(
        "profile"
    )
    profiles_df = scratch_table(profiles_df.select("customer_id", "lines", profile))
    segments_df = with_clusters(
        profiles_df, "customer_id", col("profile"), k, seed, iterations=30
    )
    return scratch_table(
        segments_df.selectExpr(
            "customer_id", "lines AS line_count", "cluster AS segment"
        )
    )


def compute_segment_centroids(
    counts_df: DataFrame, segments_df: DataFrame
) -> DataFrame:
    """Return each segment's number of `customers` and their mean `share` of lines in each category."""
    joined_df = skew_aware_join(
        counts_df,
        with_shuffle_hash_hint(
            segments_df.withColumnRenamed("line_count", "lines"), segments_df.count()
        ),
        "customer_id",
    )
    shares_df = joined_df.groupBy("segment", "category").agg(
        expr("sum(line_count / lines) AS shares")
    )
    segment_sizes_df = segments_df.groupBy("segment").agg(count("*").alias("customers"))
    return shares_df.join(segment_sizes_df, "segment").selectExpr(
        "segment", "customers", "category", "shares / customers AS share"
    )

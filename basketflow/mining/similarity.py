"""Find similar items by the Jaccard similarity of their buyer sets or name trigrams.

Neither job compares all pairs. Each generates candidate pairs that could meet the threshold and
computes the exact similarity only for those.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, struct, xxhash64

from basketflow.functions.numbers import meets_min_share, ratio
from basketflow.functions.text import fold, extract_pack_sizes, trigrams
from basketflow.mining.baskets import PAIR_COLUMNS, Baskets, with_ordered_pair
from basketflow.mining.vocabulary import Vocabulary
from basketflow.operators.joins import (
    skew_aware_join,
    repartition_for_explode,
    union_all,
)
from basketflow.operators.ordering import RangePartitionedRows
from basketflow.sources.scratch import scratch_table


def find_similar_items_by_buyers(
    purchases: DataFrame, min_similarity: Fraction, min_buyers: int
) -> DataFrame:
    """Find all pairs of items with at least `min_buyers` buyers each and a `similarity` of at least `min_similarity`.

    Uses the prefix and positional filtering of Xiao et al. (2008). Each item's buyers are sorted by
    how many distinct items they bought, ascending, and two similar items must overlap in the prefixes
    of their lists. The suffixes, which hold the customers who buy almost everything, never generate pairs.
    """
    customer_items = scratch_table(
        purchases.select("customer_id", "item").dropna().distinct()
    )
    buyer_counts = (
        customer_items.groupBy("item")
        .agg(count("*").alias("buyers"))
        .where(col("buyers") >= min_buyers)
    )
    items_per_customer = customer_items.groupBy("customer_id").agg(
        count("*").alias("breadth")
    )
    item_buyers = skew_aware_join(
        skew_aware_join(customer_items, buyer_counts, "item"),
        items_per_customer,
        "customer_id",
    )
    ranked_buyers = (
        RangePartitionedRows.of(item_buyers, ["item"], ["breadth", "customer_id"])
        .with_running_sums(place=lit(1))
        .rows
    )
    candidates = scratch_table(
        _find_candidate_pairs(ranked_buyers, min_similarity, min_buyers)
    )

    rarer_item_buyers = skew_aware_join(
        customer_items.withColumnRenamed("item", "item_a"), candidates, "item_a"
    )
    shared_buyers = skew_aware_join(
        rarer_item_buyers,
        customer_items.withColumnRenamed("item", "item_b"),
        ["item_b", "customer_id"],
        "left_semi",
    )
    overlaps = shared_buyers.groupBy(*PAIR_COLUMNS, "sizes").agg(
        count("*").alias("shared")
    )
    return with_ordered_pair(_filter_by_similarity(overlaps, min_similarity)).select(
        *PAIR_COLUMNS, "shared", "similarity"
    )


def find_similar_names(
    vocabulary: Vocabulary,
    min_similarity: Fraction,
    bands: int = 24,
    band_size: int = 8,
) -> DataFrame:
    """Find pairs of items whose normalized names share enough trigrams, with their exact `similarity`.

    Names that normalize to the same text are always paired. Other candidates come from MinHash LSH:
    all `band_size` hash values must match in at least one of the `bands`. The defaults give 98.8%
    recall at a similarity of 0.8, and higher recall above it.
    """
    normalized_names = vocabulary.entries.select(
        "item", fold(col("name")).alias("text")
    ).where("length(text) >= 3")
    normalized_names = scratch_table(normalized_names)
    distinct_names = normalized_names.groupBy("text").agg(
        F.min("item").alias("spelling")
    )
    distinct_names = scratch_table(
        repartition_for_explode(distinct_names, "spelling").withColumn(
            "pieces", trigrams(col("text"))
        )
    )
    item_spellings = scratch_table(
        skew_aware_join(
            normalized_names, distinct_names.select("text", "spelling"), "text"
        ).drop("text")
    )

    hashed_trigrams = distinct_names.select(
        col("spelling").alias("item"), explode("pieces").alias("piece")
    ).select(
        "item",
        xxhash64("piece").alias("piece"),
        explode(sequence(lit(1), lit(bands))).alias("band"),
    )
    minhashes = (
        F.min(xxhash64("piece", col("band") * band_size + row))
        for row in range(band_size)
    )
    buckets = scratch_table(
        hashed_trigrams.groupBy("item", "band").agg(
            xxhash64(*minhashes).alias("bucket")
        )
    )
    candidates = Baskets.of(buckets, "bucket").pairs().distinct()
    for side in PAIR_COLUMNS:
        side_trigrams = distinct_names.selectExpr(
            f"spelling AS {side}", f"pieces AS {side}_pieces"
        )
        candidates = skew_aware_join(candidates, side_trigrams, side, "left")
    overlaps = candidates.selectExpr(
        "item_a AS spelling_a",
        "item_b AS spelling_b",
        "size(array_intersect(item_a_pieces, item_b_pieces)) AS shared",
        "size(item_a_pieces) + size(item_b_pieces) AS sizes",
    )

    fuzzy_matches = scratch_table(_filter_by_similarity(overlaps, min_similarity))
    for side in "ab":
        side_items = item_spellings.selectExpr(
            f"spelling AS spelling_{side}", f"item AS item_{side}"
        )
        fuzzy_matches = skew_aware_join(fuzzy_matches, side_items, f"spelling_{side}")
    exact_matches = (
        Baskets.of(item_spellings, "spelling")
        .pairs()
        .withColumn("similarity", lit(1.0))
    )
    return union_all(
        [exact_matches, with_ordered_pair(fuzzy_matches).select(*exact_matches.columns)]
    )


def find_duplicate_products(
    vocabulary: Vocabulary, min_similarity: Fraction
) -> DataFrame:
    """Return the pairs from `find_similar_names` whose numbers and units all match, so 500g and 5kg stay distinct."""
    pairs = find_similar_names(vocabulary, min_similarity)
    pack_sizes = vocabulary.entries.select("item", extract_pack_sizes(col("name")))
    for side in PAIR_COLUMNS:
        pairs = skew_aware_join(pairs, pack_sizes.toDF(side, f"{side}_sizes"), side)
    return pairs.where("item_a_sizes = item_b_sizes").select(*PAIR_COLUMNS)


def _find_candidate_pairs(
    ranked_buyers: DataFrame, min_similarity: Fraction, min_buyers: int
) -> DataFrame:
    """Return the pairs, rarer item first, that would be similar if they shared every buyer after their last prefix match."""
    min_prefix_matches = min(2, ceil(min_buyers * min_similarity))
    buyers = col("buyers")
    remaining = col("buyers") - col("place")
    prefixes = ranked_buyers.where(
        meets_min_share(remaining + min_prefix_matches, buyers, min_similarity)
        & _has_min_overlap(
            remaining + min_prefix_matches, buyers + min_buyers, min_similarity
        )
    )
    prefix_entries = prefixes.select(
        "customer_id", struct(buyers, "item", remaining.alias("later")).alias("item")
    )
    prefix_matches = (
        Baskets.of(prefix_entries, "customer_id")
        .pairs()
        .where(meets_min_share("item_a.buyers", "item_b.buyers", min_similarity))
        .selectExpr(
            "item_a.item AS item_a",
            "item_b.item AS item_b",
            "item_a.buyers + item_b.buyers AS sizes",
            "least(item_a.later, item_b.later) AS later",
        )
        .groupBy(*PAIR_COLUMNS, "sizes")
        .agg(count("*").alias("met"), F.min("later").alias("later"))
    )
    can_meet_threshold = _has_min_overlap(
        col("met") + col("later"), col("sizes"), min_similarity
    )
    return prefix_matches.where(
        (col("met") >= min_prefix_matches) & can_meet_threshold
    ).select(*PAIR_COLUMNS, "sizes")


def _has_min_overlap(
    overlap: Column, total_size: Column, min_similarity: Fraction
) -> Column:
    """Return whether two sets meet `min_similarity`, given the size of their intersection and the sum of their sizes."""
    return meets_min_share(overlap, total_size - overlap, min_similarity)


def _filter_by_similarity(overlaps: DataFrame, min_similarity: Fraction) -> DataFrame:
    overlap = col("shared")
    total_size = col("sizes")
    similar_pairs = overlaps.where(
        _has_min_overlap(overlap, total_size, min_similarity)
    )
    return similar_pairs.withColumn("similarity", ratio(overlap, total_size - overlap))

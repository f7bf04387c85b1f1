"""Temperature sampling: allocate a token budget across sources more evenly than proportional sampling would.

A source's weight is its token share raised to an exponent, then normalized. An exponent of 1 keeps the natural
distribution, and 0 makes it uniform. Each source's quota is filled with full epochs followed by one partial epoch.
Every epoch reads the source's document blocks in an independently shuffled order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from basketflow.llm.tasks import materialize_for_lookup, unpack_row_struct
from basketflow.llm.words import WORD_PATTERN
from basketflow.operators.joins import skew_aware_join
from basketflow.operators.ordering import RangePartitionedRows
from basketflow.sources.scratch import scratch_table


@dataclass(frozen=True)
class MixtureSettings:
    """Settings for sampling a data mixture.

    `evenness` interpolates the target entropy between the natural (0) and uniform (1) distributions. The token budget
    is `budget` times the corpus size. No source is read more than `max_epochs` times, even if that misses the target.
    """

    evenness: float = 0.75
    budget: float = 1.0
    max_epochs: float = 4.0
    block_documents: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.evenness <= 1:
            raise ValueError("evenness must lie between 0 and 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the budget must be positive, and cannot be met with fewer epochs than that"
            )


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text, as a proxy for its token count before tokenization. Null text counts as 0."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def sample_mixture(
    docs: DataFrame,
    token_count: Column,
    settings: MixtureSettings = MixtureSettings(),
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row for each time a document is sampled into the mixture; `token_count` is the document's size.

    Adds these columns to `docs`, replacing any of the same name: `exponent`, the source's `weight`, the zero-based
    `epoch`, the document's `block`, and `block_order`, the read order of blocks across all sources and epochs.

    A source never exceeds its quota, and falls short by less than one document. Rows with the same `identity` values
    are sampled together as one document. Null is treated as a regular source. Documents with no tokens are sampled
    with their block, but a source with no tokens has no weight and is excluded. Empty input gives empty output.

    Only document sizes are shuffled to build the sampling plan. The documents are just joined to one row per source.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"),
        "source",
        xxhash64(lit(settings.seed), *identity).alias("key"),
        greatest(token_count.cast("long"), lit(0)).alias("tokens"),
    )
    doc_sizes = scratch_table(keyed_docs.drop("row"))
    plan = _with_epoch_cutoffs(
        _compute_quotas(doc_sizes, settings), doc_sizes, settings
    )

    sampled = _with_block(keyed_docs, plan).withColumn(
        "epoch", explode(sequence(lit(0), "full_epochs"))
    )
    sampled = sampled.withColumn("block_order", _block_order(settings, "epoch"))
    before_cutoff = (
        "block_order < cut_order OR block_order = cut_order AND key < cut_key"
    )
    sampled = sampled.where(f"epoch < full_epochs OR left > 0 AND ({before_cutoff})")
    return unpack_row_struct(
        sampled,
        **{
            name: col(name)
            for name in ("exponent", "weight", "epoch", "block", "block_order")
        },
    )


def solve_exponent(
    token_totals: np.ndarray, source_counts: np.ndarray, settings: MixtureSettings
) -> float:
    """Return the largest exponent that meets the target entropy, increased if needed to respect `max_epochs`.

    `source_counts[i]` sources have `token_totals[i]` tokens each. Entropy and the maximum epoch count both decrease as
    the exponent increases.
    """
    shares = token_totals / (token_totals @ source_counts)

    def weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log(weights(exponent))) @ source_counts

    target_entropy = entropy(1) + settings.evenness * (entropy(0) - entropy(1))
    return max(
        _bisect(lambda exponent: entropy(exponent) < target_entropy - 1e-14),
        _bisect(
            lambda exponent: settings.budget * (weights(exponent) / shares).max()
            <= settings.max_epochs
        ),
    )


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Binary search for the smallest value in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _compute_quotas(doc_sizes: DataFrame, settings: MixtureSettings) -> DataFrame:
    """Compute each source's `weight`, number of `blocks`, `full_epochs` and tokens `left` for the partial epoch."""
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("tokens").alias("total"), count("*").alias("documents")
    )
    source_totals = scratch_table(source_totals.where("total > 0"))
    # Safe to collect: T tokens give fewer than sqrt(2 T) distinct totals, regardless of the number of sources.
    histogram = source_totals.groupBy("total").count().toArrow().sort_by("total")
    token_totals, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = (
        solve_exponent(token_totals, source_counts, settings)
        if len(token_totals)
        else 1.0
    )
    weight = F.pow("total", exponent) / float(
        token_totals**exponent @ source_counts or 1
    )
    quota = F.round(
        weight * float(settings.budget * (token_totals @ source_counts))
    ).cast("long")
    quota = least(quota, floor(col("total") * settings.max_epochs))
    return source_totals.withColumn("quota", quota).select(
        "source",
        lit(exponent).alias("exponent"),
        weight.alias("weight"),
        ceil(col("documents") / settings.block_documents).alias("blocks"),
        expr("CAST(quota DIV total AS int) AS full_epochs"),
        expr("quota % total AS left"),
    )


def _with_epoch_cutoffs(
    quotas: DataFrame, doc_sizes: DataFrame, settings: MixtureSettings
) -> DataFrame:
    """Add each source's partial-epoch cutoff: the block at `cut_order` and its first excluded document, `cut_key`."""
    quotas = _materialize_source_lookup(quotas)
    doc_blocks = _with_block(doc_sizes, quotas).withColumn(
        "cut_order", _block_order(settings, "full_epochs")
    )
    blocks = doc_blocks.groupBy("source", "cut_order", "left").agg(
        F.sum("tokens").alias("tokens")
    )
    blocks = (
        RangePartitionedRows.of(blocks, ["source"], ["cut_order"])
        .with_running_sums(reached=col("tokens"))
        .rows
    )
    cutoff_blocks = blocks.where("reached > left AND reached - tokens <= left")
    cutoff_blocks = cutoff_blocks.selectExpr(
        "source", "cut_order", "left - (reached - tokens) AS room"
    )

    cutoff_docs = skew_aware_join(
        doc_blocks,
        _materialize_source_lookup(cutoff_blocks),
        ["source", "cut_order"],
        match_nulls=True,
    )
    cutoff_docs = cutoff_docs.groupBy("source", "cut_order", "room", "key").agg(
        F.sum("tokens").alias("tokens")
    )
    cutoff_docs = cutoff_docs.withColumn(
        "reached", F.sum("tokens").over(Window.partitionBy("source").orderBy("key"))
    )
    cutoffs = (
        cutoff_docs.where("reached > room")
        .groupBy("source", "cut_order")
        .agg(F.min("key").alias("cut_key"))
    )
    return _materialize_source_lookup(
        skew_aware_join(cutoffs, quotas, "source", match_nulls=True)
    )


def _materialize_source_lookup(df: DataFrame) -> DataFrame:
    return materialize_for_lookup(df, octet_length(col("source").cast("string")))


def _with_block(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    return skew_aware_join(df, source_lookup, "source", match_nulls=True).withColumn(
        "block", pmod("key", "blocks")
    )


def _block_order(settings: MixtureSettings, epoch_col: str) -> Column:
    return xxhash64(lit(settings.seed), "source", epoch_col, "block")

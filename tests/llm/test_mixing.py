"""Tests for the mixing exponent and per-source sampling budgets."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from basketflow.llm.mixing import (
    MixtureSettings,
    sample_mixture,
    solve_exponent,
    word_count,
)
from tests.support import assert_same_rows, collect_rows

SIZES = np.array([9000.0, 900.0, 100.0])


def weights(exponent, sizes=SIZES):
    return sizes**exponent / (sizes**exponent).sum()


def entropy(probabilities):
    return -(probabilities * np.log(probabilities)).sum()


@pytest.mark.parametrize("evenness", [0, 0.4, 1])
def test_exponent_meets_target_entropy(evenness):
    exponent = solve_exponent(
        SIZES, np.ones(3), MixtureSettings(evenness, max_epochs=100)
    )
    assert entropy(weights(exponent)) == pytest.approx(
        (1 - evenness) * entropy(weights(1)) + evenness * np.log(3)
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = solve_exponent(
        SIZES, np.ones(3), MixtureSettings(evenness=1, budget=0.5, max_epochs=3)
    )
    assert 0.5 * (weights(exponent) / weights(1)).max() == pytest.approx(3)
    with pytest.raises(ValueError, match="fewer epochs"):
        MixtureSettings(budget=5, max_epochs=4)


def test_fills_source_budgets_with_full_epochs_then_blocks(frame, many_partitions):
    sources = ["hot"] * 3000 + ["middle"] * 500 + [None] * 100
    rows = [
        (doc_id, source, 1 + doc_id * 7 % 40) for doc_id, source in enumerate(sources)
    ]
    docs = frame("doc_id long, source string, size long", rows)
    settings = MixtureSettings(block_documents=50, max_epochs=10)
    mixture_pdf = (
        sample_mixture(docs, col("size"), settings)
        .toPandas()
        .fillna({"source": "none"})
    )

    source_totals = Counter()
    for _, source, size in rows:
        source_totals[source or "none"] += size
    sizes = np.array(list(source_totals.values()), float)
    for (source, total), weight in zip(
        source_totals.items(),
        weights(solve_exponent(sizes, np.ones(3), settings), sizes),
    ):
        source_pdf = mixture_pdf[mixture_pdf.source == source]
        assert source_pdf.weight.iloc[0] == pytest.approx(weight)
        assert 0 <= round(weight * sizes.sum()) - source_pdf["size"].sum() < 40
        assert (source_pdf.groupby("epoch")["size"].sum().iloc[:-1] == total).all()
    assert not mixture_pdf.duplicated(["doc_id", "epoch"]).any()
    hot_source_pdf = mixture_pdf[mixture_pdf.source == "hot"]
    assert hot_source_pdf.block.nunique() == pytest.approx(
        60 * hot_source_pdf["size"].sum() / source_totals["hot"], abs=4
    )

    repartitioned_result_df = sample_mixture(
        docs.repartition(5), col("size"), settings
    ).select("doc_id", "epoch", "block_order")
    assert_same_rows(
        repartitioned_result_df,
        mixture_pdf[["doc_id", "epoch", "block_order"]].to_numpy().tolist(),
    )


def test_handles_edge_cases_and_column_name_collisions(frame):
    long_text = "w " * 100_000
    rows = [
        (1, "a", long_text),
        (2, "a", None),
        (3, "a", ""),
        (None, None, long_text),
    ] + [(4, "b", long_text[:100_000])] * 2
    docs = frame(
        "doc_id long, source string, text string", [*rows, (5, "wordless", " ")]
    )
    docs = docs.selectExpr("*", "1 AS key", "2 AS row", "'old' AS epoch")
    mixture_df = sample_mixture(docs, word_count(), MixtureSettings(budget=2)).select(
        "doc_id", "source", "key", "row", "epoch"
    )
    assert_same_rows(
        mixture_df, [(*row[:2], 1, 2, epoch) for row in rows for epoch in (0, 1)]
    )
    assert collect_rows(sample_mixture(docs.limit(0), word_count())) == []

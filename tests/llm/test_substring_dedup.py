"""Tests for substring deduplication against a brute-force reference that counts every window."""

from collections import Counter

import numpy as np
import pytest

from basketflow.llm.queries import repeated_passages
from basketflow.llm.reference_sql import REPEATED_PASSAGES_SQL
from basketflow.llm.substring_dedup import (
    SketchLayout,
    count_min_estimates,
    remove_repeated_passages,
)
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_words, split_words
from tests.support import query_duckdb, assert_same_rows, collect_rows


def brute_force_dedup(rows, width):
    tokenized_docs = [split_words(text) for _, text in rows]
    windows = [
        [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, tokenized_docs, windows):
        removed = {
            pos + offset
            for pos, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def test_sketch_never_underestimates_and_has_low_false_positive_rate():
    keys = np.concatenate([np.arange(20_000), np.arange(500), np.zeros(900)]).astype(
        np.uint64
    )
    counts = np.bincount(keys.astype(int))[keys]
    estimates = count_min_estimates(keys, depth=3, cells=4 * len(keys))
    assert (estimates >= counts).all() and np.mean(estimates[counts == 1] > 1) < 0.03


@pytest.mark.parametrize(
    "layout",
    [SketchLayout(10_000, 20_000, fan_out=3), SketchLayout(cells_per_window=0.01)],
)
def test_edge_cases_match_brute_force_with_limited_fan_out_or_saturated_sketch(
    frame, layout
):
    passage = generate_words(1, 35)
    long_doc = generate_words(2, 60_000)
    texts = [
        generate_words(seed, seed % 40) + passage + generate_words(-seed, seed % 7)
        for seed in range(100, 160)
    ]
    texts += [
        generate_words(3, 20) + passage[:34],
        ["la"] * 35,
        ["ra"] * 36,
        long_doc + long_doc[1000:1050],
        generate_words(4, 34),
        generate_words(4, 34),
    ]
    rows = list(enumerate(" ".join(words) for words in texts))
    duplicate_text = " ".join(generate_words(5, 50))
    rows += [
        (500, None),
        (501, ""),
        (502, "\t\n"),
        (503, duplicate_text),
        (503, duplicate_text),
        (None, "\r\n ".join(passage)),
    ]
    rows += [
        (504, "\xa0".join(passage)),
        (505, " ".join(passage).upper()),
        (506, "é 😀\x0bx"),
    ]
    docs_df = frame(DOCUMENT_SCHEMA, rows).selectExpr("*", "1 AS block", "2 AS n_words")
    assert_same_rows(
        remove_repeated_passages(docs_df, 35, layout).drop("removed"),
        brute_force_dedup(rows, 35),
    )


def test_reports_removed_ranges(frame):
    ranges_df = remove_repeated_passages(
        frame(DOCUMENT_SCHEMA, [(1, "a b c x a b"), (2, "b c")]), width=2
    ).select("doc_id", "removed")
    assert dict(collect_rows(ranges_df)) == {
        1: [{"start": 0, "end": 3}, {"start": 4, "end": 6}],
        2: [{"start": 0, "end": 2}],
    }


def test_texts_are_shuffled_once_and_distributed_round_robin(frame, capsys):
    deduped_df = remove_repeated_passages(
        frame(DOCUMENT_SCHEMA, [(doc_id, "a b c") for doc_id in range(50)]), width=2
    )
    deduped_df.collect()
    deduped_df.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 2 and "hashpartitioning" not in plan


def test_empty_input_and_text_shorter_than_window(frame):
    assert collect_rows(
        remove_repeated_passages(frame(DOCUMENT_SCHEMA, [(1, "a a")]))
    ) == [(1, 2, 0, "a a", [])]
    assert collect_rows(remove_repeated_passages(frame(DOCUMENT_SCHEMA, []))) == []


def test_query_matches_reference_sql(spark, sample_tables):
    folder = str(sample_tables / "sf0.001")
    assert_same_rows(
        repeated_passages(spark, folder), query_duckdb(folder, REPEATED_PASSAGES_SQL)
    )

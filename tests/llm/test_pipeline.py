"""Tests for the corpus pipeline stages on synthetic data. The toxic word and the password are fake."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpora import replace_random_words, generate_words
from tests.support import (
    Stopped,
    arrow_table,
    assert_same_rows,
    collect_rows,
    inject_write_failure,
)

OUTPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, epoch int, toxic int, spans int"


def write_tables(folder, texts, labels):
    rows = [
        (
            doc_id,
            text,
            None,
            "large" if doc_id % 5 else None,
            None if text is None else len(text),
            1,
            2,
            3,
            4,
        )
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        arrow_table(OUTPUT_SCHEMA, rows + rows[-1:]), folder / "documents.parquet"
    )
    pq.write_table(
        arrow_table("doc_id long, toxic int", labels), folder / "labels.parquet"
    )
    return rows


def test_each_stage_runs_once_and_preserves_clean_documents(
    spark, tmp_path, store, monkeypatch
):
    words = {
        doc_id: random.Random(doc_id).choices(generate_words(0, 400), k=100)
        for doc_id in range(200)
    }
    words |= {doc_id: words[doc_id] + ["zweeb", "zweeb"] for doc_id in range(30)}
    words |= {
        200: words[50],
        201: replace_random_words(words[51], 1, 1),
        202: ["use", "password=made-up", "now"],
    }
    texts = {203: None, 204: ""} | {
        doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()
    }
    rows = write_tables(
        tmp_path, texts, [(doc_id, int(doc_id < 30)) for doc_id in range(0, 200, 2)]
    )

    inject_write_failure(monkeypatch, "secrets")
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, str(tmp_path), store.root)
    tokens_df = corpus_pipeline.run(spark, str(tmp_path), store.root)
    results = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert store.read(name).schema == StructType.fromDDL(
            OUTPUT_SCHEMA
        ) and not store.superseded(name)
        results[name] = collect_rows(store.read(name))

    clean_rows = [row for row in rows if row[0] >= 30]
    assert_same_rows(results["toxicity"], clean_rows + rows[-1:])
    unique_rows = [row for row in clean_rows if row[0] not in (200, 201)]
    assert_same_rows(results["near_duplicates"], unique_rows)
    redacted_rows = [
        *unique_rows[:-1],
        (202, "use [REDACTED] now", None, "large", 18, 1, 2, 3, 4),
    ]
    assert_same_rows(results["secrets"], redacted_rows)
    assert set(results["mixing"]) < set(redacted_rows)
    assert (
        0.3
        < Counter(row[3] for row in results["mixing"])[None] / len(results["mixing"])
        < 0.4
    )
    assert sorted(row[0] for row in collect_rows(tokens_df)) == sorted(
        row[0] for row in results["mixing"]
    )


def test_empty_input(spark, tmp_path):
    write_tables(tmp_path, {}, [])
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []

"""Tests for ordinal regression and toxicity grading on held-out texts. The insults are made-up nonsense words."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from basketflow.llm.ordinal import OrdinalModel, SparseRows
from basketflow.llm.queries import toxicity_labels
from basketflow.llm.toxicity import ToxicityModel
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_words
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id long, grade int"
INSULTS = {0: [], 1: ["zweeb"], 2: ["zweeb", "qworx"], 3: ["zweeb", "qworx", "jykkov"]}


def generate_text(seed, grade):
    return " ".join(
        random.Random(seed).choices(generate_words(0, 300), k=40) + INSULTS[grade]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = [(seed, generate_text(seed, seed % 4)) for seed in range(240)] + [
        (240, None),
        (None, "zweeb"),
        (0, generate_text(0, 0)),
    ]
    labels = [(seed, seed % 4) for seed in range(241)] + [
        (3, 0),
        (5, None),
        (None, 1),
        (999, 1),
    ]
    docs = spark.createDataFrame(docs, DOCUMENT_SCHEMA).selectExpr("*", "9 AS grade")
    return ToxicityModel.fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((5000, 3)) < 0.4
    grades = np.searchsorted([1, 2, 4], features @ [3, 1, 0] + rng.logistic(size=5000))
    rows, columns = np.nonzero(features)
    fitted_model = OrdinalModel.fit(
        SparseRows(5000, rows, columns, np.ones(len(rows))),
        grades,
        width=3,
        penalty=0.5,
    )
    assert fitted_model.weights == pytest.approx([3, 1, 0], abs=0.2)
    assert fitted_model.thresholds == pytest.approx([1, 2, 4], abs=0.2)


def test_predicts_grades_of_held_out_texts(frame, model):
    scored_df = model.score(
        frame(
            DOCUMENT_SCHEMA,
            [(seed, generate_text(seed, seed % 4)) for seed in range(1000, 1100)],
        )
    )
    for doc_id, _, severity, grade, _, toxic in collect_rows(scored_df):
        assert (grade, toxic) == (
            doc_id % 4,
            doc_id % 4 > 0,
        ) and severity == pytest.approx(grade, abs=0.3)


def test_handles_edge_cases_and_column_collisions(frame, model):
    long_text = " ".join(generate_words(0, 300) * 1000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + " “ZWEEBS”, qworx!"),
        (None, "zweeb"),
        (None, "zweeb"),
    ]
    docs_df = frame(DOCUMENT_SCHEMA, rows).selectExpr(
        "*", "'old' AS toxic", "1 AS `kept_0.x`"
    )
    assert [row[0] for row in collect_rows(model.score(docs_df).select("toxic"))] == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert collect_rows(model.drop_toxic(docs_df)) == [
        (*row, "old", 1) for row in rows[:3]
    ]
    assert collect_rows(model.score(frame(DOCUMENT_SCHEMA, []))) == []


def test_model_fit_without_labels_predicts_non_toxic(frame):
    docs_df = frame(DOCUMENT_SCHEMA, [(1, "zweeb")])
    assert collect_rows(
        ToxicityModel.fit(docs_df, frame(LABEL_SCHEMA, [])).score(docs_df)
    ) == [(1, "zweeb", 0.0, 0, 0.0, False)]


def test_derives_grades_from_flags_and_classifies_held_out_sample_documents(
    spark, sample_tables
):
    folder = str(sample_tables / "sf0.1")
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    labels_df = toxicity_labels(spark, folder)
    is_held_out = col("doc_id") % 3 == 0
    fitted_model = ToxicityModel.fit(docs_df, labels_df.where(~is_held_out))
    assert fitted_model.regression.grades.tolist() == [0, 1, 2, 3]
    ground_truth_df = (
        spark.read.parquet(f"{folder}/labels.parquet")
        .where(is_held_out)
        .withColumnRenamed("toxic", "truth")
    )
    scored_df = fitted_model.score(
        docs_df.join(ground_truth_df, "doc_id"), keep=["truth", "quality"]
    )
    is_toxic, is_readable, is_flagged = np.array(
        collect_rows(scored_df.select("truth", "quality", "toxic")), bool
    ).T
    # A third of the low-quality documents labelled toxic contain no insult, so measure recall on readable ones only.
    assert (
        is_flagged[is_toxic & is_readable].mean() >= 0.95
        and is_flagged[~is_toxic].mean() <= 0.005
    )

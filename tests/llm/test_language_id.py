"""Tests for error-correcting output codes and language identification on held-out synthetic texts."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from basketflow.llm.language_id import LanguageModel, codewords
from basketflow.llm.queries import document_languages
from tests.llm.corpora import generate_words
from tests.support import collect_rows

LABELLED_SCHEMA = "text string, lang string"
ALPHABETS = [
    "aeitnsr",
    "aeitnkl",
    "aoukzwy",
    "eéèioumn",
    "абвгдео",
    "αβγδεο",
    "的一是不了人",
]


def generate_text(language_index, seed, num_words=40):
    return " ".join(generate_words(seed, num_words, ALPHABETS[language_index]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(seed % 7, seed), f"l{seed % 7}") for seed in range(280)]
    rows += [(None, "l0"), ("123", "digits"), (generate_text(0, 1), None), rows[0]]
    return LanguageModel.fit(
        spark.createDataFrame(rows, LABELLED_SCHEMA).selectExpr("*", "1 AS luck")
    )


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 40])
def test_codewords_differ_in_at_least_half_their_bits(count):
    codes = codewords(count)
    assert min((left != right).mean() for left, right in combinations(codes, 2)) >= 0.5
    assert (codes.min(axis=0) < codes.max(axis=0)).all()


def test_decode_corrects_single_bit_error_and_downweights_unreliable_bits(model):
    for bit in range(model.codewords.shape[1]):
        margins = 3 * model.codewords
        margins[:, bit] *= -1
        assert model.decode(margins).argmax(axis=1).tolist() == list(range(7))
    binary_model = replace(
        model,
        codewords=np.array([[1, 1], [-1, -1]]),
        reliability=np.array([[0.9, 0.1], [0.9, 0.1]]),
    )
    assert binary_model.decode(np.array([[1.0, -3.0]])).argmax() == 0


def test_predicts_language_of_held_out_texts(frame, model):
    docs = frame(
        LABELLED_SCHEMA,
        [
            (generate_text(seed % 7, seed, 15), f"l{seed % 7}")
            for seed in range(1000, 1140)
        ],
    )
    for _, lang, predicted, score, runner_up, ambiguous in collect_rows(
        model.predict(docs)
    ):
        assert predicted == lang != runner_up and 0.5 < score <= 1 and not ambiguous


def test_handles_edge_cases_and_column_name_collisions(frame, model):
    mixed_language_text = (
        generate_text(0, 1, 2000) + " " + generate_text(4, 2, 1000) * 200
    )
    texts = [
        None,
        "",
        "12 !? 😀",
        mixed_language_text,
        generate_text(2, 3).upper(),
        "ბგდ",
        "ბგდ",
    ]
    docs = frame("text string", zip(texts)).selectExpr("*", "'old' AS score")
    actual = collect_rows(model.predict(docs).select("lang_pred", "score", "ambiguous"))
    assert actual[:3] == [("und", 0.0, True)] * 3
    assert [row[0] for row in actual[3:5]] == ["l4", "l2"]
    assert actual[5] == actual[6] and actual[5][0] != "und" and actual[5][2]
    assert collect_rows(model.predict(docs.limit(0))) == []


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], ("und", 0.0, None)), ([("abc", "l0")], ("l0", 1.0, None))],
)
def test_handles_fewer_than_two_languages(frame, examples, expected):
    predictions_df = LanguageModel.fit(frame(LABELLED_SCHEMA, examples)).predict(
        frame("text string", [("xyz",)])
    )
    assert collect_rows(predictions_df.select("lang_pred", "score", "runner_up")) == [
        expected
    ]


def test_accuracy_on_held_out_sample_documents(spark, sample_tables):
    sf_dir = str(sample_tables / "sf0.01")
    predictions_df = document_languages(spark, sf_dir).join(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id"
    )
    is_correct = [
        row[0]
        for row in collect_rows(
            predictions_df.where("held_out").selectExpr("lang = lang_pred")
        )
    ]
    assert len(is_correct) > 250 and np.mean(is_correct) >= 0.95

"""Document toxicity scoring using ordinal regression on word and word-stem features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, xxhash64

from basketflow.llm.arrays import to_list_array, sizes_to_segment_ids, unique_counts
from basketflow.llm.ordinal import OrdinalModel, SparseRows
from basketflow.llm.sampling import bounded_sample
from basketflow.llm.tasks import (
    Columns,
    broadcast_if_small,
    filter_texts,
    map_batches,
    map_texts,
    slice_text_batch,
)
from basketflow.llm.words import Words
from basketflow.operators.joins import skew_aware_join
from basketflow.sources.scratch import materialize_with_metrics, scratch_table

# Prefix lengths in bytes. Each word yields a full-word feature plus one per prefix, so inflections share features.
_STEM_BYTES = (4, 5, 6, 7)
_SCORES_SCHEMA = "severity double, grade int, p_toxic double, toxic boolean"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The model uses at most `max_examples` labelled documents and `max_features` features.

    With binary labels, the positive examples are split into `flag_grades` quantile buckets based on their scores from
    an initial model. `penalty` is the regularization strength, which keeps the weights sparse.
    """

    max_examples: int = 20_000
    max_features: int = 2048
    flag_grades: int = 3
    penalty: float = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """The selected feature hashes and the ordinal regression fitted on them."""

    features: np.ndarray
    regression: OrdinalModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Train on the documents that have a `grade` in `labels`: 0 is clean, and higher grades are more severe.

        Labels with a null id or grade, and null texts, are ignored. An id with multiple labels takes the highest grade,
        and an id with multiple texts yields one example. Identical texts are deduplicated. With no training examples,
        the model classifies everything as clean.
        """
        toxic_count = count_if(col("grade") > 0)
        examples, metrics = materialize_with_metrics(
            _sample_examples(docs, labels, settings.max_examples),
            all=count("*"),
            toxic=toxic_count,
        )
        features = _select_features(
            examples,
            metrics["toxic"],
            metrics["all"] - metrics["toxic"],
            settings.max_features,
        )
        matrix, grades = _collect_training_data(examples, features)
        regression = OrdinalModel.fit(matrix, grades, len(features), settings.penalty)
        if regression.grades.tolist() == [0, 1] and settings.flag_grades > 1:
            scores = matrix.scores(regression.weights)
            cutoffs = np.quantile(
                scores[grades == 1],
                np.arange(1, settings.flag_grades) / settings.flag_grades,
            )
            grades = grades * (1 + np.searchsorted(cutoffs, scores))
            regression = OrdinalModel.fit(
                matrix, grades, len(features), settings.penalty
            )
        is_active = regression.weights > 0
        return cls(
            features[is_active],
            OrdinalModel(
                regression.grades, regression.thresholds, regression.weights[is_active]
            ),
        )

    def score(
        self, docs: DataFrame, threshold: float = 0.5, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the `keep` columns (default: all) plus four score columns, which overwrite any of the same name.

        `severity` is the expected grade and `grade` is the median grade. `p_toxic` is the probability of a grade above
        0, and `toxic` is true when it is at least `threshold`. Texts are not truncated. A null or empty text scores
        like one with no matching features, identical texts get identical scores, and empty input gives empty output.
        """
        keep = docs.columns if keep is None else keep
        return map_texts(
            docs, lambda texts: self._scores(texts, threshold), _SCORES_SCHEMA, keep
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out the rows that `score` classifies as toxic, leaving the columns unchanged."""
        return filter_texts(
            docs, lambda texts: ~self._scores(texts, threshold)["toxic"]
        )

    def _scores(self, texts: pa.Array, threshold: float) -> Columns:
        grades = self.regression.grades
        probabilities = self.regression.probabilities(
            _build_feature_matrix(texts, self.features)
        )
        p_toxic = np.minimum(probabilities[:, grades > 0].sum(axis=1), 1)
        return {
            "severity": (probabilities * grades).sum(axis=1),
            "grade": grades[
                (np.cumsum(probabilities, axis=1) > 0.5).argmax(axis=1)
            ].astype(np.int32),
            "p_toxic": p_toxic,
            "toxic": p_toxic >= threshold,
        }


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return the `text` and `grade` of up to `limit` labelled documents, sampled by a hash of their id."""
    doc_grades = labels.select(
        "doc_id", col("grade").cast("int").alias("grade")
    ).dropna()
    doc_grades = doc_grades.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    doc_grades = scratch_table(
        doc_grades.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_grades = broadcast_if_small(
        bounded_sample(doc_grades, xxhash64("doc_id"), limit), 64 * limit
    )
    texts = skew_aware_join(
        docs.select("doc_id", "text").dropna(), sampled_grades, "doc_id"
    )
    texts = texts.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    return texts.groupBy("text").agg(F.max("grade").alias("grade"))


def _select_features(
    examples: DataFrame, num_toxic: int, num_clean: int, limit: int
) -> np.ndarray:
    """Select features at least twice as frequent in toxic examples, ranked by mutual information with toxicity."""

    def count_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in slice_text_batch(batch):
            text_indices, hashes = _extract_features(chunk["text"])
            encoded = pc.dictionary_encode(hashes)
            feature_ids, row_ids = np.divmod(
                unique_counts(
                    encoded.indices.to_numpy() * np.int64(len(chunk)) + text_indices
                )[0],
                len(chunk),
            )
            toxic_counts = np.bincount(
                feature_ids, chunk["grade"].to_numpy()[row_ids] > 0
            ).astype(np.int64)
            yield {
                "feature": encoded.dictionary,
                "toxic": toxic_counts,
                "clean": np.bincount(feature_ids) - toxic_counts,
            }

    counts = map_batches(
        examples, count_features, "feature long, toxic long, clean long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    cells = ("toxic", "clean", f"{num_toxic} - toxic", f"{num_clean} - clean")
    marginals = ("toxic + clean", f"{num_toxic + num_clean} - toxic - clean")
    cell_terms, marginal_terms = (
        [f"({n}) * ln(greatest({n}, 1))" for n in group] for group in (cells, marginals)
    )
    mutual_information = expr(" - ".join([" + ".join(cell_terms), *marginal_terms]))
    candidates = counts.where(
        f"toxic > 1 AND toxic * {num_clean} >= 2 * clean * {num_toxic}"
    )
    return (
        candidates.orderBy(mutual_information.desc(), "feature")
        .limit(limit)
        .toArrow()["feature"]
        .to_numpy()
    )


def _collect_training_data(
    examples: DataFrame, features: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect the feature matrix and grades to the driver. The settings bound both matrix dimensions."""

    def vectorize(texts: pa.Array) -> Columns:
        matrix = _build_feature_matrix(texts, features)
        sizes = np.bincount(matrix.rows, minlength=matrix.count)
        return {
            "columns": to_list_array(sizes, matrix.columns),
            "values": to_list_array(sizes, matrix.values),
        }

    keyed_examples = examples.withColumn("key", xxhash64("text"))
    rows = map_texts(
        keyed_examples,
        vectorize,
        "columns array<long>, values array<double>",
        keep=["key", "grade"],
    )
    rows = rows.toArrow().sort_by("key")
    row_indices = pc.list_parent_indices(rows["columns"])
    column_indices = pc.list_flatten(rows["columns"])
    matrix = SparseRows(
        len(rows),
        row_indices.to_numpy(),
        column_indices.to_numpy(),
        pc.list_flatten(rows["values"]).to_numpy(),
    )
    return matrix, rows["grade"].to_numpy()


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every word and stem occurrence."""
    words = Words.of_letters(texts)
    hashes = [
        words.hashes(),
        *(words.hashes(seed=size, max_bytes=size) for size in _STEM_BYTES),
    ]
    return np.tile(sizes_to_segment_ids(words.counts), len(hashes)), np.concatenate(
        hashes
    ).view(np.int64)


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseRows:
    """Build a sparse matrix in which a feature occurring n times in a text has the value log2(1 + n)."""
    text_indices, hashes = _extract_features(texts)
    column_indices = (
        pc.index_in(hashes, pa.array(features, pa.int64())).fill_null(-1).to_numpy()
    )
    num_columns = max(len(features), 1)
    flat_indices, counts = unique_counts(
        text_indices[column_indices >= 0] * num_columns
        + column_indices[column_indices >= 0]
    )
    return SparseRows(
        len(texts), *np.divmod(flat_indices, num_columns), np.log2(1 + counts)
    )

"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a logistic classifier on hashed byte n-grams. A text is assigned the
language whose codeword is nearest to the predicted bits under loss-weighted decoding (Escalera et al., 2010), which
weights each bit's loss by its classifier's reliability for that language. This tolerates a few misclassified bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from basketflow.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    segment_sums,
    unique_counts,
)
from basketflow.llm.ordinal import logistic
from basketflow.llm.sampling import bounded_sample
from basketflow.llm.tasks import MAX_SLICE_ROWS, Columns, broadcast_if_small, map_texts
from basketflow.llm.words import SPACE, normalize_letters
from basketflow.sources.scratch import scratch_table

UNDETERMINED = "und"

_GRAM_BYTES = (2, 3, 4)
# A text's row index within its slice and a feature index are packed into one 32-bit sort key.
_FEATURE_BITS = 32 - MAX_SLICE_ROWS.bit_length()
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_EXHAUSTIVE_LANGUAGES = 5
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. At most `max_examples` full documents are sampled, split evenly across languages."""

    max_examples: int = 3000
    epochs: int = 4
    learning_rate: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with a +1/-1 codeword and bit `reliability` per language, and feature `weights` per bit."""

    languages: np.ndarray
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> LanguageModel:
        """Train on `text` and `lang`, deduplicating texts and ignoring rows with no language or no letters."""
        examples = _sample_examples(docs, settings.max_examples)
        languages, labels = np.unique(
            np.array(examples["lang"].to_pylist(), object), return_inverse=True
        )
        offsets = sizes_to_offsets(
            pc.list_value_length(examples["features"]).to_numpy()
        )
        features, values = (
            pc.list_flatten(examples[name]).to_numpy()
            for name in ("features", "values")
        )
        sparse_vectors = [
            (features[start:end], values[start:end]) for start, end in pairwise(offsets)
        ]

        code_matrix = codewords(len(languages))
        weights = np.zeros((1 << _FEATURE_BITS, code_matrix.shape[1]), np.float32)
        # Measure reliability by progressive validation: in the first epoch, score each example before training on it.
        correct_counts = np.ones(code_matrix.shape)
        rng = np.random.default_rng(settings.seed)
        for epoch in range(settings.epochs):
            for i in rng.permutation(len(sparse_vectors)):
                (features, values), bits = sparse_vectors[i], code_matrix[labels[i]]
                margins = bits * (values @ weights[features])
                correct_counts[labels[i]] += (margins > 0) & (epoch == 0)
                weights[features] += np.outer(
                    values,
                    settings.learning_rate / (1 + epoch) * bits * logistic(-margins),
                )
        return cls(
            languages,
            code_matrix,
            correct_counts / correct_counts.sum(axis=1, keepdims=True),
            weights.T.copy(),
        )

    def predict(
        self,
        docs: DataFrame,
        min_score_gap: float = 0.5,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Predict the language of each row's full `text`.

        Returns the `keep` columns (all by default) and four prediction columns, which replace any of the same name.
        `lang_pred` is the language with the nearest codeword, and `score` is its normalized likelihood, from 0 to 1.
        The prediction is `ambiguous` if it leads the `runner_up` by less than `min_score_gap`. Ties are broken by name.
        The result is 'und' with a score of 0 if the text is null or has no letters, or if the model has no languages.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        keep = docs.columns if keep is None else keep
        return map_texts(
            docs,
            lambda texts: broadcast_model.value._predicted(texts, min_score_gap),
            _PREDICTION_SCHEMA,
            keep,
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier margins to normalized likelihoods per language."""
        losses = sum(
            (
                np.logaddexp(0, -sign * margins)[:, None, :]
                * (self.reliability * (self.codewords == sign))
            ).sum(axis=2)
            for sign in (-1, 1)
        )
        likelihoods = np.exp(
            margins.shape[1]
            * (losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        )
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def _predicted(self, texts: pa.Array, min_score_gap: float) -> Columns:
        sizes, features, values = _ngram_vectors(texts)
        margins = np.zeros((len(texts), len(self.weights)))
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        for bit, weights in enumerate(self.weights):
            margins[sizes > 0, bit] = np.add.reduceat(
                weights.take(features) * values, starts
            )

        # Append two sentinel columns that rank below any valid score, as fallbacks for a missing first or second choice.
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scores = np.where(has_letter[:, None], self.decode(margins), -2)
        scores = np.hstack([scores, np.full((len(texts), 2), -1)])
        labels = np.array([*self.languages, UNDETERMINED, None], object)
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :2]
        best_score, second_score = np.maximum(
            np.take_along_axis(scores, top_indices, axis=1), 0
        ).T
        runner_up = np.where(
            top_indices[:, 1] < len(self.languages), labels[top_indices[:, 1]], None
        )
        ambiguous = best_score - second_score < min_score_gap
        return {
            "lang_pred": labels[top_indices[:, 0]],
            "score": best_score,
            "runner_up": runner_up,
            "ambiguous": ambiguous,
        }


def codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix in which any two rows differ in at least half of their positions.

    Small language sets use an exhaustive code, with one bit per binary split. Larger ones use Hadamard matrix rows.
    """
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        row_indices = (1 << np.arange(num_languages)) >> 1
        hadamard_order = 1 << max(num_languages - 1, 0)
    else:
        row_indices = np.arange(num_languages)
        hadamard_order = 1 << (num_languages - 1).bit_length()
    return np.where(
        np.bitwise_count(row_indices[:, None] & np.arange(1, hadamard_order)) % 2, -1, 1
    ).astype(np.float32)


def _sample_examples(docs: DataFrame, max_examples: int) -> pa.Table:
    """Sample by text hash with an equal quota per language, and return the examples' `lang`, `features` and `values`."""
    docs = docs.select(
        "text", col("lang").cast("string").alias("lang"), xxhash64("text").alias("luck")
    )
    docs = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_keys = scratch_table(docs.select("lang", "luck").distinct())
    language_count = text_keys.select("lang").distinct().count()
    if language_count > max_examples:
        raise ValueError(
            f"{language_count} languages cannot be learned from {max_examples} examples"
        )
    sampled_keys = bounded_sample(
        text_keys, col("luck"), max_examples // max(language_count, 1), by=["lang"]
    )
    sample = docs.join(
        broadcast_if_small(sampled_keys, 128 * max_examples), ["lang", "luck"]
    )

    def extract_features(texts: pa.Array) -> Columns:
        sizes, features, values = _ngram_vectors(texts)
        return {
            "features": to_list_array(sizes, features.astype(np.int32)),
            "values": to_list_array(sizes, values),
        }

    schema = "features array<int>, values array<float>"
    featurized = map_texts(
        sample.dropDuplicates(["lang", "luck"]),
        extract_features,
        schema,
        keep=["lang", "luck"],
    )
    return featurized.toArrow().sort_by([("luck", "ascending"), ("lang", "ascending")])


def _ngram_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse n-gram vectors: feature counts per text, feature indices, and square roots of relative frequencies."""
    data, offsets = normalize_letters(texts, spaces_after=max(_GRAM_BYTES))
    is_space = data == SPACE
    starts = np.flatnonzero(~(is_space[:-1] & is_space[1:]))
    byte_windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))[starts]
    ngram_counts = np.diff(np.searchsorted(starts, offsets))
    first_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    row_prefixes = np.repeat(first_keys[:-1], ngram_counts)
    ngrams = (byte_windows & np.uint32((1 << 8 * size) - 1) for size in _GRAM_BYTES)
    keys, counts = unique_counts(
        np.concatenate(
            [
                row_prefixes | ngram * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS
                for ngram in ngrams
            ]
        )
    )
    key_offsets = np.searchsorted(keys, first_keys)
    sizes = np.diff(key_offsets)
    frequencies = counts.astype(np.float32) / np.repeat(
        segment_sums(counts, key_offsets).astype(np.float32), sizes
    )
    return (
        sizes,
        (keys & (1 << _FEATURE_BITS) - 1).astype(np.int64),
        np.sqrt(frequencies),
    )

"""Synthetic texts and vectors, and reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable

import numpy as np

DOCUMENT_SCHEMA = "doc_id long, text string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
# Vectors that cannot be normalised: null, empty, all zero, or containing a null or non-finite value.
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [1.0] * 15 + [None],
    [1.0] * 15 + [np.nan],
    [1.0] * 15 + [-np.inf],
]


def generate_words(
    seed: int, num_words: int, alphabet: str = "abcdefghilmnoprstu"
) -> list[str]:
    """Generate random words from `alphabet`, determined by `seed`."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    ]


def replace_random_words(
    words: list[str], num_replacements: int, seed: int
) -> list[str]:
    """Return a copy of `words` with new words at `num_replacements` random positions."""
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), num_replacements),
            generate_words(-seed, num_replacements, "vwxyz"),
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def count_shingles(text: str) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    overlap = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return overlap / (left.total() + right.total() - overlap)


def connected_component_labels(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def pairwise_cosine_similarity(vectors: np.ndarray) -> np.ndarray:
    """Return the cosine similarity matrix of the rows, with -inf on the diagonal."""
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    return np.where(
        np.eye(len(vectors)), -np.inf, vectors @ vectors.T / np.outer(norms, norms)
    )

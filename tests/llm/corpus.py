"""Synthetic test texts and vectors, and a reference connected components implementation."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import frame

_SYLLABLES = "ba be di do fa ge ha ki lo lu ma ne no pa ra ri sa se ta to ve wi".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "label score node key row size rank list id group count block bucket digest first position "
    "target features span sentence host path template shape vector_id schedule end"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "a\x00b",
    "▁ ▁x",
    " pad  ded ",
    "é e\u0301 😀 漢字\r\n",
]


def prose(seed: int, words: int = 80) -> str:
    """Generate sentences of synthetic words mixed with a few frequent stop words."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return (
        " ".join(random_word() + rng.choice(["."] + [""] * 9) for _ in range(words))
        + "."
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", list(enumerate(texts)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float | np.ndarray, seed: int
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input vector."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = np.random.default_rng(seed).standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}

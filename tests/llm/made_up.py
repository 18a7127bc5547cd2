"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.build import make_df

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "né",
    "nè",
    "pu",
    "ra",
    "si",
    "to",
    "vü",
    "ze",
    "bra",
    "qui",
    "dos",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\0\0",
    "日本語😀 ñ",
    "a" * 3_000,
    "It's 12345 o'clock  \n\n go",
]

# Column names that the operators also use internally.
COLLIDING_COLUMN_NAMES = (
    "key",
    "spans_key",
    "data",
    "node",
    "root",
    "digest",
    "row",
    "draw",
    "label",
    "size",
)


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    docs = make_df(spark, "doc_id long, text string", rows)
    return docs.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES})


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Number texts from 0 and append edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (900, generate_text(900, 90)),
        (900, generate_text(900, 90)),
        (900, "tie"),
        (None, "no id"),
    ]


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Return the lowest index in each node's connected component by checking all pairs."""
    roots = list(range(num_nodes))
    for i, j in combinations(range(num_nodes), 2):
        if roots[i] != roots[j] and has_edge(i, j):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots

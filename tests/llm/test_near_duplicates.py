"""Tests for MinHash and collision counting against brute force, on synthetic texts and vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.build import make_df
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    documents,
    brute_force_components,
    generate_text,
    perturb_text,
    with_edge_case_rows,
)
from tillworks.llm import minhash
from tillworks.llm.embedding_dedup import (
    ProjectionSearch,
    count_collisions,
    find_near_duplicate_vectors,
)
from tillworks.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def test_connected_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_BLOCK_SHINGLES", 2_000)
    texts = [generate_text(1, 100)]
    for step in range(12):
        texts.append(perturb_text(texts[-1], step, 4))
    texts += [
        perturb_text(generate_text(2, 100), seed, 1 + seed % 7) for seed in range(80)
    ]
    texts += ["a b c d e", "A b\tc d e f", "É b", "é b", "one", " ONE ", "one one"]
    texts += [
        generate_text(3, 30_000),
        perturb_text(generate_text(3, 30_000), 0, 900),
        generate_text(3, 20_000),
    ]
    rows = with_edge_case_rows(texts)
    shingles = [get_shingles(text, 2) for _, text in rows]

    def is_near_duplicate(i: int, j: int) -> bool:
        return (
            5 * len(shingles[i] & shingles[j]) >= 4 * len(shingles[i] | shingles[j]) > 0
        )

    roots = [
        rows[index][0] for index in brute_force_components(len(rows), is_near_duplicate)
    ]
    expected = [
        (row[0], len(s), root, row[0] == root)
        for row, s, root in zip(rows, shingles, roots)
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), MinHash(shingle_words=2)), expected
    )
    assert roots[12] == 0 and not is_near_duplicate(0, 12)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 300)
    rows = [
        (None, text),
        (7, perturb_text(text, 1, 1)),
        (7, perturb_text(text, 1, 1)),
        (8, text),
    ]
    rows += [(1, None), (1, None), (2, ""), (None, "no id")]
    expected = [rows[1], (1, None), (2, ""), (None, "no id")]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)), documents(spark, expected)
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimates_are_corrected_for_random_collisions(spark, bits):
    hasher = MinHash(shingle_words=1, bits=bits)
    pairs = [
        (generate_text(seed, 200), perturb_text(generate_text(seed, 200), seed, seed))
        for seed in range(201)
    ]
    signatures_df = make_df(spark, "a string, b string", pairs).select(
        *(hasher.sketch(name).signature.alias(name) for name in "ab")
    )
    estimates = hasher.estimate(*np.array(signatures_df.collect()).swapaxes(0, 1))
    shingle_pairs = [(get_shingles(a, 1), get_shingles(b, 1)) for a, b in pairs]
    errors = estimates - [len(a & b) / len(a | b) for a, b in shingle_pairs]
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.055


def test_counts_collisions_in_query_centred_windows():
    queries, candidates = np.split(np.random.default_rng(0).normal(size=(306, 7)), [50])
    expected = (np.abs(queries[:, None] - candidates) <= 0.4).sum(axis=2)
    assert (count_collisions(queries, candidates, 0.4) == expected).all()


def test_near_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 32))
    vectors = [centres[n % 60] + rng.normal(0, 0.14, 32) for n in range(300)]
    vectors += [centres[0] + rng.normal(0, 0.03, 32) for _ in range(150)] + [
        centres[1]
    ] * 5
    rows = [(n, vector.tolist(), int(n % 7 == 0)) for n, vector in enumerate(vectors)]
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([label for *_, label in rows])
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = brute_force_components(len(rows), lambda i, j: adjacency[i, j])
    expected = [
        (n, int(adjacency[n].sum()) - 1, roots[n], roots[n] == n)
        for n in range(len(rows))
    ]
    actual_df = find_near_duplicate_vectors(
        make_df(spark, VECTOR_SCHEMA, rows), ProjectionSearch(cell_size=64)
    )
    assert_same_rows(actual_df, expected)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    expected = [(n, 0, n, True) for n, *_ in rows]
    rows += [
        (30, [1e300, 1e300], 1),
        (30, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    expected += [(30, 2, 30, True), (30, 2, 30, True), (None, 2, 30, False)]
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows).selectExpr(
        "*", "1 AS node", "2 AS copies"
    )
    assert_same_rows(find_near_duplicate_vectors(vectors_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
    assert (
        find_near_duplicate_vectors(make_df(spark, VECTOR_SCHEMA, [])).collect() == []
    )

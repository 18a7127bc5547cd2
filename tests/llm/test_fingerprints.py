"""Tests for Order MinHash against a reference implementation, and its sensitivity to text edits."""

from __future__ import annotations

import random
import struct
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

from tests.build import make_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    perturb_text,
    with_edge_case_rows,
)
from tillworks.llm.fingerprints import OrderMinHash

METHOD = OrderMinHash()


def compute_similarities(spark, pairs, hasher: OrderMinHash = METHOD) -> np.ndarray:
    pairs_df = make_df(spark, "a string, b string", pairs)
    return np.ravel(
        pairs_df.select(hasher.likeness(*map(hasher.fingerprint, "ab"))).collect()
    )


def spark_hash(*parts: bytes) -> int:
    """Return the high 34 bits of Spark's xxhash64, which seeds each part with the previous hash."""
    hash_value = 42
    for part in parts:
        hash_value = xxh64_intdigest(part, hash_value)
    return hash_value >> 30 << 30


def ordered_tuples(text: str) -> list[list[int]]:
    words = text.encode().split()
    occurrences = Counter()
    hashes = []
    for start in range(len(words)):
        k_mer = spark_hash(*words[start : start + METHOD.k])
        hashes.append(
            spark_hash(struct.pack("<Q", k_mer), struct.pack("<i", occurrences[k_mer]))
        )
        occurrences[k_mer] += 1
    stride = 2**64 // METHOD.permutations >> 30 << 30
    tuples = []
    for offset in range(2**63, 2**63 + stride * METHOD.permutations, stride):
        min_hashes = sorted(hashes, key=lambda value: (value - offset) % 2**64)[
            : METHOD.tuple_size
        ]
        tuples.append([value for value in hashes if value in min_hashes])
    return tuples


def test_similarity_matches_reference_implementation(spark):
    texts = [generate_text(seed, 20 + 9 * seed, "ab") for seed in range(30)]
    pairs = [(text, perturb_text(text, 1, 5)) for text in texts] + list(
        zip(texts, texts[1:])
    )
    expected = [
        np.mean([a == b for a, b in zip(*map(ordered_tuples, pair))]) for pair in pairs
    ]
    assert compute_similarities(spark, pairs).tolist() == expected


def test_similarity_decreases_with_edit_count(spark):
    texts = [generate_text(seed, 400) for seed in range(10)]
    pairs = [
        (text, perturb_text(text, 1, num_edits))
        for num_edits in (0, 4, 20, 80, 400)
        for text in texts
    ]
    means = compute_similarities(spark, pairs).reshape(5, -1).mean(axis=1)
    assert means[0] == 1 and means[-1] == 0 and (np.diff(means) < 0).all()


def test_similarity_is_sensitive_to_word_order_repetition_and_long_text_suffix(spark):
    words = generate_text(1, 300).split()
    long_text = generate_text(2, 40_000)
    shuffled = random.Random(1).sample(words, len(words))
    pairs = [(" ".join(words), " ".join(shuffled)), ("a " * 50, "a " * 100)]
    pairs += [
        (
            f"{long_text} {generate_text(3, 10_000)}",
            f"{long_text} {generate_text(4, 10_000)}",
        )
    ]
    pairs += [("日本語の文章です", "日本語の文書です")]
    similarities = compute_similarities(spark, pairs, OrderMinHash(k=1))
    assert ((similarities > 0.1) & (similarities < 0.8)).all()


def test_fingerprint_handles_edge_cases_without_python_udf_or_shuffle(spark, capsys):
    fingerprints_df = documents(spark, with_edge_case_rows(EDGE_CASE_TEXTS)).select(
        "text", METHOD.fingerprint()
    )
    distinct_rows = set(fingerprints_df.collect())
    by_text = dict(distinct_rows)
    assert len(by_text) == len(distinct_rows) and set(map(len, by_text.values())) == {
        8 * 48
    }
    assert by_text[None] == by_text[""] == by_text[" \t\n"] != by_text["x"]
    assert documents(spark, []).select(METHOD.fingerprint()).collect() == []

    spark.range(9).selectExpr("string(id) AS text").select(
        METHOD.fingerprint()
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan

"""Text quality scoring with a factorisation machine (Rendle, "Factorization Machines", 2010).

A document is a sparse vector of hashed words, structural statistics and metadata. Each pair of
features interacts through the dot product of their low-rank factors, so the effect of the symbol
ratio, for example, can depend on text length. The sum over all pairs equals half the difference
between the squared sum and the sum of squares, so it can be computed in linear time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import sigmoid, sum_runs, to_buckets
from tillworks.llm.batches import apply_kernel, to_valid_text
from tillworks.llm.training import (
    Adam,
    SampleLimits,
    filter_binary_labels,
    sample_by_label,
    sum_by_row,
)
from tillworks.llm.words import hash_words, split_words

# SQL for the default metadata feature, available for every document: its log-scale length bucket.
SIZE_CLASS = "floor(log2(1 + coalesce(length(text), 0)))"

_BITS = 15
_FACTORS = 4
_STEPS, _BATCH, _RATE = 400, 64, 0.03

# Structural factors get the largest L2 penalty: their products explode on very short or long texts.
_PENALTIES = {
    "hashed": 1.0,
    "structure": np.array([0.3] + [10.0] * _FACTORS),
    "bias": 0.0,
}

# Bytes outside these classes are lower-case letters or parts of other scripts.
_BYTE_CLASSES = (ascii_uppercase, digits, punctuation, ".!?", ",;:'\"()-", "\n")


class Features(NamedTuple):
    """Sparse hashed features (CSR, with row offsets in `bounds`) and dense `structure` features."""

    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    structure: np.ndarray


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.zeros(256, np.intp)
    for class_id, chars in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(chars.encode())] = class_id
    encoded = texts.cast(pa.binary()).to_pylist()
    counts = np.stack(
        [np.bincount(np.frombuffer(text, np.uint8), None, 256) for text in encoded]
    )
    fractions = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return (fractions @ np.eye(len(_BYTE_CLASSES) + 1)[byte_to_class])[:, 1:]


def extract_features(documents: pa.StructArray) -> Features:
    """Extract features from one or more documents, each with `text` and `metadata` tags."""
    texts = documents.field("text")
    tags = documents.field("metadata")
    num_docs = len(documents)
    words = split_words(texts)
    doc_indices = words.owners()
    lengths = np.maximum(np.diff(words.bounds), 1)
    word_buckets = to_buckets(hash_words(pc.utf8_lower(words.vocabulary)), _BITS)[
        words.codes
    ]
    keys, term_counts = np.unique(
        doc_indices << _BITS | word_buckets, return_counts=True
    )
    rows = keys >> _BITS
    buckets = keys & (1 << _BITS) - 1
    term_freqs = term_counts / lengths[rows]

    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    structure = np.column_stack(
        [
            np.log(lengths),
            np.log1p(pc.binary_length(texts).to_numpy() / lengths),
            np.bincount(rows, None, num_docs) / lengths,
            np.sqrt(
                np.bincount(rows, term_freqs * (term_counts - 1), num_docs) / lengths
            ),
            np.sqrt(
                np.bincount(doc_indices[1:][repeats_previous], None, num_docs) / lengths
            ),
            np.sqrt(_byte_class_fractions(texts)),
        ]
    )

    tag_rows = np.repeat(np.arange(num_docs), tags.value_lengths())
    insert_positions = np.searchsorted(rows, tag_rows)
    return Features(
        np.searchsorted(
            np.insert(rows, insert_positions, tag_rows), np.arange(num_docs + 1)
        ),
        np.insert(
            buckets, insert_positions, to_buckets(hash_words(tags.flatten()), _BITS)
        ),
        np.insert(np.sqrt(term_freqs), insert_positions, 1).astype(np.float32),
        structure.astype(np.float32),
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine (under 1 MB). Weight rows hold a linear term, then factors."""

    weights: dict[str, np.ndarray]
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]

    def score(self) -> Column:
        """Return the probability that a row is of good quality, given its `text` and metadata.

        The full text is scored. Null text is treated as empty, and null metadata as a category.
        """
        return apply_kernel(
            lambda: self.score_batch, _document_struct(self.metadata), "double"
        )

    def score_batch(self, documents: pa.StructArray) -> pa.Array:
        logits, _ = self.evaluate(extract_features(documents))
        return pa.array(sigmoid(logits).round(6))

    def standardise(self, features: Features) -> np.ndarray:
        return np.clip((features.structure - self.centre) / self.spread, -4, 4)

    def evaluate(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's logit and its sum of weight rows scaled by feature value."""
        dense = self.standardise(features)
        dense_weights = self.weights["structure"]
        terms = (
            self.weights["hashed"].take(features.buckets, axis=0)
            * features.values[:, None]
        )
        sums = sum_runs(terms, features.bounds) + dense @ dense_weights
        sum_squares = sum_runs(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), features.bounds
        )
        sum_squares = sum_squares + dense**2 @ (dense_weights[:, 1:] ** 2).sum(axis=1)
        interactions = 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - sum_squares)
        return self.weights["bias"] + sums[:, 0] + interactions, sums

    def gradients(
        self, features: Features, labels: np.ndarray, sample_weights: np.ndarray
    ) -> dict:
        """Compute gradients of the weighted cross-entropy loss, summed over the documents."""
        logits, sums = self.evaluate(features)
        errors = (sigmoid(logits) - labels) * sample_weights
        sums[:, 0] = 1
        grad_sums = errors[:, None] * sums
        is_factor = np.arange(sums.shape[1]) > 0

        dense = self.standardise(features)
        sizes = np.diff(features.bounds)
        buckets = features.buckets
        values = features.values
        num_buckets = len(self.weights["hashed"])
        grad_hashed = sum_by_row(
            buckets, np.repeat(grad_sums, sizes, axis=0) * values[:, None], num_buckets
        )
        # A feature does not interact with itself.
        hashed_self_terms = np.bincount(
            buckets, np.repeat(errors, sizes) * values**2, num_buckets
        )
        dense_self_terms = np.outer(errors @ dense**2, is_factor)
        return {
            "hashed": grad_hashed
            - np.outer(hashed_self_terms, is_factor) * self.weights["hashed"],
            "structure": dense.T @ grad_sums
            - dense_self_terms * self.weights["structure"],
            "bias": errors.sum(keepdims=True),
        }


def _metadata_tags(metadata: Sequence[str]) -> Column:
    tags = (
        F.concat_ws("=", F.lit(sql), F.expr(sql).cast("string")) for sql in metadata
    )
    return F.array(*tags).cast("array<string>").alias("metadata")


def _document_struct(metadata: Sequence[str]) -> Column:
    return F.struct(to_valid_text().alias("text"), _metadata_tags(metadata))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (SIZE_CLASS,),
    bound: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> QualityModel:
    """Fit on a bounded sample of the documents whose `doc_id` has a `label` of 1 (good) or 0.

    `metadata` lists categorical columns or SQL expressions. The sample is reweighted to the true
    label distribution, so scores are probabilities. Without labels, every score is 0.5.
    """
    tagged_docs = docs.select("doc_id", "text", _metadata_tags(metadata))
    sample = sample_by_label(tagged_docs, filter_binary_labels(labels), bound).toArrow()
    return train(
        sample.sort_by([("label", "ascending"), ("draw", "ascending")]), metadata, seed
    )


def train(sample: pa.Table, metadata: Sequence[str], seed: int = 0) -> QualityModel:
    """Train on an in-memory table with `text`, `metadata`, `label` and `population` columns."""
    rng = np.random.default_rng(seed)
    num_dense = 5 + len(_BYTE_CLASSES)
    shapes = {
        "hashed": (1 << _BITS, 1 + _FACTORS),
        "structure": (num_dense, 1 + _FACTORS),
    }
    scale = 0.01 if len(sample) else 0
    weights = {
        name: rng.normal(0, scale, shape).astype("f4") for name, shape in shapes.items()
    }
    weights["bias"] = np.zeros(1, np.float32)
    if not len(sample):
        return QualityModel(
            weights, np.zeros(num_dense), np.ones(num_dense), tuple(metadata)
        )

    labels = sample["label"].to_numpy()
    sample_weights = sample["population"].to_numpy() / np.bincount(labels)[labels]
    sample_weights /= sample_weights.mean()
    documents = sample.select(["text", "metadata"]).to_struct_array().combine_chunks()
    batches = np.array_split(rng.permutation(len(sample)), -(-len(sample) // _BATCH))
    features = [extract_features(documents.take(batch)) for batch in batches]
    structure = np.concatenate([batch.structure for batch in features]).astype(
        np.float64
    )
    model = QualityModel(
        weights, structure.mean(0), structure.std(0) + 0.01, tuple(metadata)
    )

    optimiser = Adam(weights)
    for step in range(_STEPS):
        batch, batch_features = (
            batches[step % len(batches)],
            features[step % len(batches)],
        )
        gradients = model.gradients(
            batch_features, labels[batch], sample_weights[batch] / len(batch)
        )
        for name, penalty in _PENALTIES.items():
            gradients[name] += penalty / len(sample) * weights[name]
        optimiser.step(gradients, _RATE * (1 - step / _STEPS))
    return model

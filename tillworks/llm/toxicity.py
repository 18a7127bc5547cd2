"""Toxicity scoring with a bidirectional GRU over overlapping sliding windows of a text.

Each word is represented by its word embedding concatenated with its pooled character n-gram
embeddings, so an unseen variant of a known insult is still recognised. A text's score is the
maximum over its windows, so a single abusive line in a long document is not diluted.

Labels apply to whole texts (multiple-instance learning). Training therefore alternates between
selecting each text's highest-scoring window and fitting on those windows.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillworks.llm import gru
from tillworks.llm.arrays import (
    GOLDEN_RATIO_32,
    sizes_to_bounds,
    sigmoid,
    sum_runs,
    to_buckets,
    expand_runs,
)
from tillworks.llm.batches import apply_kernel, to_valid_text
from tillworks.llm.training import (
    Adam,
    SampleLimits,
    filter_binary_labels,
    sample_by_label,
    sum_by_row,
)
from tillworks.llm.words import Words, code_points, hash_words, split_words

WINDOW, STRIDE = 32, 26

_BITS = 22
_NGRAM_LENGTHS = (3, 4, 5, 6, 7)
_EMBEDDING, _HIDDEN = 6, 8
_EMBEDDING_TABLE_ROWS = 20_000
_WORDS_AT_ONCE, _WINDOWS_AT_ONCE = 4096, 512
_ROUNDS = 5
_STEPS = 80
_BATCH = 64
_RATE = 0.005
_DECAY = 1e-3

# Feature selection: a word or n-gram gets an embedding if it meets both the minimum lift in toxic
# texts and the minimum G statistic. A word also qualifies if its document frequency is at least
# `_COMMON_SHARE`. Embedding other features would only let the network overfit.
_MIN_LIFT = 4.0
_MIN_EVIDENCE = 24.0
_COMMON_SHARE = 0.1


class _EmbeddingTable(NamedTuple):
    """Embeddings for the hash buckets in `known`."""

    known: np.ndarray
    vectors: np.ndarray

    def find(self, buckets: np.ndarray) -> np.ndarray:
        """Return the row index of each bucket, or -1 if it has no embedding."""
        row_indices = np.full(1 << _BITS, -1, np.int16)
        row_indices[self.known] = np.arange(len(self.known))
        return row_indices[buckets]


class _RaggedArray(NamedTuple):
    """One variable-length list per vocabulary word: `items[bounds[word]:bounds[word + 1]]`."""

    bounds: np.ndarray
    items: np.ndarray

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flatten the lists for `words`, returning parent indices into `words` and the items."""
        parent_indices, positions = expand_runs(
            self.bounds[words + 1] - self.bounds[words]
        )
        return (
            parent_indices,
            self.items[self.bounds[words][parent_indices] + positions],
        )


class _EmbeddingBags:
    """The embedding table rows for each vocabulary word, plus an empty final bag for padding."""

    def __init__(self, buckets: _RaggedArray, table: _EmbeddingTable):
        row_indices = table.find(buckets.items)
        matched = np.flatnonzero(row_indices >= 0)
        bounds = np.append(np.searchsorted(matched, buckets.bounds), len(matched))
        self.table = table
        self.rows = _RaggedArray(bounds, row_indices[matched])
        self.shares = np.maximum(np.diff(bounds), 1).astype(np.float32)[:, None] ** -0.5

    def embed(self, words: np.ndarray) -> np.ndarray:
        parent_indices, row_indices = self.rows.of(words)
        bounds = np.searchsorted(parent_indices, np.arange(len(words) + 1))
        return sum_runs(self.table.vectors[row_indices], bounds) * self.shares[words]

    def gradient(self, words: np.ndarray, d_embeddings: np.ndarray) -> np.ndarray:
        parent_indices, row_indices = self.rows.of(words)
        return sum_by_row(
            row_indices,
            (d_embeddings * self.shares[words])[parent_indices],
            len(self.table.known),
        )


def _extract_features(vocabulary: pa.Array) -> tuple[_RaggedArray, _RaggedArray]:
    """Return word and n-gram hash buckets, after lowercasing and trimming punctuation."""
    normalised = pc.utf8_trim(pc.utf8_lower(vocabulary), string.punctuation)
    word_buckets = _RaggedArray(
        np.arange(len(normalised) + 1), to_buckets(hash_words(normalised), _BITS)
    )
    bounds = sizes_to_bounds(pc.utf8_length(normalised).to_numpy() + 1)
    ngram_buckets = np.empty((bounds[-1], len(_NGRAM_LENGTHS)), np.uint32)
    for start in range(0, len(normalised), _WORDS_AT_ONCE):
        hashes = _hash_ngrams(
            normalised[start : start + _WORDS_AT_ONCE].to_numpy(zero_copy_only=False)
        )
        ngram_buckets[bounds[start] :][: len(hashes)] = hashes
    return word_buckets, _RaggedArray(
        bounds * len(_NGRAM_LENGTHS), ngram_buckets.ravel()
    )


def _hash_ngrams(words: np.ndarray) -> np.ndarray:
    """Hash the n-grams at each position of each space-prefixed word, truncated at the word end."""
    max_length = max(_NGRAM_LENGTHS)
    chars = code_points(" " + " ".join(words) + " " * max_length)
    hashes = chars[:-max_length] * GOLDEN_RATIO_32
    in_word = True
    ngram_buckets = []
    for offset in range(1, max_length):
        next_chars = chars[offset : offset - max_length]
        in_word = in_word & (next_chars != ord(" "))
        hashes = (hashes + next_chars * in_word) * GOLDEN_RATIO_32
        if offset + 1 in _NGRAM_LENGTHS:
            ngram_buckets.append(hashes >> 32 - _BITS)
    return np.stack(ngram_buckets, axis=1)


class _Windows:
    """Sliding input windows over a batch of texts. An empty text gets one window of padding."""

    def __init__(
        self,
        words: Words,
        features: tuple[_RaggedArray, ...],
        tables: tuple[_EmbeddingTable, ...],
    ):
        self.padding = len(words.vocabulary)
        self.bags = [_EmbeddingBags(*pair) for pair in zip(features, tables)]
        self.stream = np.append(words.codes, self.padding)
        max_offsets = np.maximum(np.diff(words.bounds) - WINDOW, 0)
        self.texts, positions = expand_runs(-(-max_offsets // STRIDE) + 1)
        self.starts = words.bounds[self.texts] + np.minimum(
            positions * STRIDE, max_offsets[self.texts]
        )
        self.stops = words.bounds[self.texts + 1]

    def codes(self, window_indices: np.ndarray | slice) -> np.ndarray:
        positions = self.starts[window_indices] + np.arange(WINDOW)[:, None]
        return self.stream[
            np.where(positions < self.stops[window_indices], positions, -1)
        ]

    def embed(self, words: np.ndarray) -> np.ndarray:
        return np.hstack([bags.embed(words) for bags in self.bags])

    def worst(self, network: gru.Weights) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and logit of each text's highest-scoring window."""
        embeddings = self.embed(np.arange(self.padding + 1))
        logits = []
        for start in range(0, len(self.texts), _WINDOWS_AT_ONCE):
            codes = self.codes(slice(start, start + _WINDOWS_AT_ONCE))
            logits.append(
                gru.forward(network, embeddings.take(codes, axis=0).mT).logits
            )
        logits = np.concatenate(logits)
        top_windows = self.highest(logits)
        return top_windows, logits[top_windows]

    def highest(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the window with the highest value for each text."""
        return np.lexsort((values, self.texts))[np.cumsum(np.bincount(self.texts)) - 1]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. It is picklable and at most about 1 MB in size."""

    tables: tuple[_EmbeddingTable, ...]
    network: gru.Weights

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is toxic.

        The score covers the full text and is independent of other rows. A null or empty text is
        scored as a single window of padding.
        """
        return apply_kernel(lambda: self.score_batch, to_valid_text(text), "double")

    def score_batch(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        _, logits = _Windows(
            words, _extract_features(words.vocabulary), self.tables
        ).worst(self.network)
        return pa.array(sigmoid(logits.astype(np.float64)).round(6))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> ToxicityModel:
    """Fit on a bounded sample of the documents whose `doc_id` has a `label` of 1 (toxic) or 0.

    If there are no toxic examples, the model scores every text as 0.
    """
    sample = sample_by_label(
        docs.select("doc_id", "text"), filter_binary_labels(labels), bound
    )
    sample = sample.toArrow().sort_by([("label", "ascending"), ("draw", "ascending")])
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy(), seed)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train the embeddings and the network on texts that fit in memory."""
    rng = np.random.default_rng(seed)
    words = split_words(texts)
    features = _extract_features(words.vocabulary)
    tables = tuple(
        _init_embedding_table(words, buckets, labels, doc_freq_threshold, rng)
        for buckets, doc_freq_threshold in zip(features, (_COMMON_SHARE, np.inf))
    )
    network = gru.init_weights(2 * _EMBEDDING, _HIDDEN, rng)
    if not labels.any():
        return ToxicityModel(tables, network | {"bias": np.float32([-np.inf])})

    windows = _Windows(words, features, tables)
    optimiser = Adam(network | {"words": tables[0].vectors, "grams": tables[1].vectors})
    for round_index in range(_ROUNDS):
        top_windows = (
            windows.worst(network)[0]
            if round_index
            else _select_most_toxic_windows(windows)
        )
        for _ in range(_STEPS):
            batch = rng.integers(len(labels), size=_BATCH)
            gradients = _compute_gradients(
                network, windows, top_windows[batch], labels[batch]
            )
            optimiser.step(gradients, _RATE * (1 - round_index / _ROUNDS))
    return ToxicityModel(tables, network)


def _init_embedding_table(
    words: Words,
    features: _RaggedArray,
    labels: np.ndarray,
    doc_freq_threshold: float,
    rng: np.random.Generator,
) -> _EmbeddingTable:
    """Select the buckets to embed, initialising the first component from the toxicity lift."""
    counts = np.zeros((2, 1 << _BITS), np.int32)
    totals = np.ones(2)
    for label, codes in zip(labels, np.split(words.codes, words.bounds[1:-1])):
        distinct_codes = np.unique_counts(codes).values
        np.add.at(counts[label], features.of(distinct_codes)[1], np.int32(1))
        totals[label] += len(distinct_codes)
    candidates = np.flatnonzero(counts.max(axis=0) > 1)
    g_statistic, lift = _compute_g_statistic_and_lift(counts[:, candidates], totals)
    is_toxic = (g_statistic >= _MIN_EVIDENCE) & (lift >= _MIN_LIFT)
    selected = np.flatnonzero(
        is_toxic
        | (
            counts[:, candidates].sum(axis=0) / max(len(labels), 1)
            >= doc_freq_threshold
        )
    )
    selected = selected[
        np.argsort(-g_statistic[selected], kind="stable")[:_EMBEDDING_TABLE_ROWS]
    ]
    vectors = rng.normal(0, 0.01, (len(selected), _EMBEDDING)).astype(np.float32)
    vectors[:, 0] = np.where(is_toxic, np.log(lift / _MIN_LIFT) / 4, 0)[selected]
    return _EmbeddingTable(candidates[selected], vectors)


def _compute_g_statistic_and_lift(
    counts: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's G statistic over its per-label counts, and its lift in toxic texts."""
    expected = np.outer(totals / totals.sum(), counts.sum(axis=0))
    rates = (counts + 0.5) / totals[:, None]
    return (
        2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0),
        rates[1] / rates[0],
    )


def _select_most_toxic_windows(windows: _Windows) -> np.ndarray:
    """Select the window containing each text's most toxic word, based on the initial embeddings."""
    word_scores = windows.embed(np.arange(windows.padding + 1))[:, ::_EMBEDDING].sum(
        axis=1
    )
    return windows.highest(word_scores[windows.codes(slice(None))].max(axis=0))


def _compute_gradients(
    network: gru.Weights, windows: _Windows, batch: np.ndarray, labels: np.ndarray
) -> gru.Weights:
    """Compute gradients of the mean cross-entropy, with L2 regularisation on the embeddings."""
    words, codes = np.unique(windows.codes(batch), return_inverse=True)
    trace = gru.forward(network, windows.embed(words)[codes].mT)
    d_logits = ((sigmoid(trace.logits) - labels) / len(batch)).astype(np.float32)
    gradients, d_inputs = gru.backward(network, trace, d_logits)
    d_words = sum_by_row(codes.ravel(), d_inputs.mT.reshape(codes.size, -1), len(words))
    for name, bags, d_embeddings in zip(
        ("words", "grams"), windows.bags, np.hsplit(d_words, 2)
    ):
        gradients[name] = (
            bags.gradient(words, d_embeddings) + _DECAY * bags.table.vectors
        )
    return gradients

"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit TF-IDF vector over hashed character n-grams. Each language's
texts are clustered with spherical k-means, because a single centroid fits different registers and
text lengths poorly. A text is assigned the language of the centroid with the highest cosine
similarity, and is rejected if it is much farther from that centroid than its training texts were.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import GOLDEN_RATIO_32, sizes_to_bounds, sum_runs
from tillworks.llm.batches import (
    apply_kernel,
    to_list_array,
    map_batches,
    slice_batches,
    to_valid_text,
)
from tillworks.llm.training import SampleLimits, sample_by_label
from tillworks.llm.words import code_points

UNDETERMINED = "und"

_BITS = 16
_BUCKETS = 1 << _BITS
_LONGEST_GRAM = 4
_TILE_CHARS = 1 << 18
_MAX_NGRAM_LENGTH = 6
_SPACE = np.uint32(ord(" "))
_PREDICTION_TYPE = "struct<language: string, nearest: string, cosine: double>"
_CENTROID_SCHEMA = (
    "language string, cluster long, least_cosine double, centroid array<float>"
)

SparseVector = tuple[np.ndarray, np.ndarray]


class _NgramCounter:
    """Counts hashed n-grams of lowercased text, collapsing each run of non-letters to a space."""

    def __init__(self) -> None:
        self.is_letter = np.strings.isalpha(
            np.arange(0x110000, dtype=np.uint32).view("U1")
        )

    def count(self, text: str) -> SparseVector:
        chars = code_points(f" {text.lower()} ")
        letter_mask = self.is_letter.take(chars)
        if not letter_mask.any():
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        chars = np.where(letter_mask, chars, _SPACE)[
            np.append(True, letter_mask[1:] | letter_mask[:-1])
        ]
        tiles = [
            self._count_tile(chars[start:])
            for start in range(0, len(chars), _TILE_CHARS)
        ]
        if len(tiles) == 1:
            return tiles[0]
        counts = sum(np.bincount(*tile, _BUCKETS) for tile in tiles)
        return np.flatnonzero(counts), counts[counts > 0]

    @staticmethod
    def _count_tile(chars: np.ndarray) -> SparseVector:
        hashes = chars[: _TILE_CHARS + _LONGEST_GRAM - 1] * GOLDEN_RATIO_32
        ngram_hashes = [hashes[:_TILE_CHARS]]
        for offset in range(1, _LONGEST_GRAM):
            hashes = (
                hashes[:-1] + chars[offset : offset + len(hashes) - 1]
            ) * GOLDEN_RATIO_32
            ngram_hashes.append(hashes[:_TILE_CHARS])
        return np.unique(np.concatenate(ngram_hashes) >> 32 - _BITS, return_counts=True)

    def vector(self, text: str, idf: np.ndarray) -> SparseVector:
        buckets, counts = self.count(text)
        weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
        return buckets, weights / np.linalg.norm(weights)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier. Column `i` of `centroids` (256 kB each) maps to `languages[i]`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosines: np.ndarray

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the predicted `language`, the `nearest` language and its `cosine`.

        `language` is `und` for a rejected text. If the text is null or has no letters, or the model
        has no languages, `nearest` is also `und` and `cosine` is 0. Ties are broken alphabetically
        by language. The prediction uses the full text and is independent of other rows.
        """
        return apply_kernel(
            lambda: partial(self._verdicts, _NgramCounter()),
            to_valid_text(text),
            _PREDICTION_TYPE,
        )

    def _verdicts(self, grams: _NgramCounter, texts: pa.Array) -> pa.Array:
        vectors = (grams.vector(text, self.idf) for text in texts.to_pylist())
        return pa.array([self._verdict(*vector) for vector in vectors])

    def _verdict(self, buckets: np.ndarray, weights: np.ndarray) -> dict:
        if not len(buckets) or not self.languages:
            return {"language": UNDETERMINED, "nearest": UNDETERMINED, "cosine": 0.0}
        cosines = weights @ self.centroids.take(buckets, axis=0)
        best_idx = cosines.argmax()
        nearest = self.languages[best_idx]
        cosine = min(float(cosines[best_idx]), 1.0)
        language = nearest if cosine >= self.least_cosines[best_idx] else UNDETERMINED
        return {"language": language, "nearest": nearest, "cosine": cosine}


def fit_languages(
    docs: DataFrame,
    num_clusters: int = 4,
    tolerance: float = 0.7,
    limits: SampleLimits = SampleLimits(),
) -> LanguageModel:
    """Fit a model on documents that have an id, a `lang` and a text with at least one letter.

    Document frequencies are computed over the full labelled set. Each language is clustered in its
    own task on a bounded sample. A text is rejected if its cosine similarity is below `tolerance`
    times the 1st percentile similarity of the nearest cluster's training texts.
    """
    labelled = docs.select("doc_id", "text", "lang").dropna()
    texts = labelled.select(to_valid_text().alias("text"))
    counts = map_batches(texts, _count_document_frequencies, "bucket long, texts long")
    counts = counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.zeros(_BUCKETS + 1)
    frequencies[counts["bucket"].to_numpy()] = counts["texts"].to_numpy()
    idf = 1 + np.log(
        (1 + frequencies[_BUCKETS]) / (1 + frequencies[:_BUCKETS]), dtype=np.float32
    )

    labels = labelled.select("doc_id", F.col("lang").alias("label"))
    by_language = sample_by_label(labelled.drop("lang"), labels, limits).groupBy(
        "label"
    )
    clusters = by_language.applyInArrow(
        lambda rows: _fit_spherical_kmeans(rows, idf, num_clusters), _CENTROID_SCHEMA
    )
    clusters = clusters.toArrow().sort_by(
        [("language", "ascending"), ("cluster", "ascending")]
    )
    centroids = (
        clusters["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, _BUCKETS)
    )
    min_cosines = tolerance * clusters["least_cosine"].to_numpy()
    return LanguageModel(
        idf, centroids.T.copy(), clusters["language"].to_pylist(), min_cosines
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequency per bucket, with its total in bucket `_BUCKETS`."""
    counter = None
    frequencies = np.zeros(_BUCKETS + 1, np.int64)
    for batch in slice_batches(batches, "text"):
        counter = counter or _NgramCounter()
        frequencies[_BUCKETS] += len(batch)
        for text in batch["text"].to_pylist():
            frequencies[counter.count(text)[0]] += 1
    nonzero_buckets = np.flatnonzero(frequencies)
    yield pa.record_batch(
        {"bucket": nonzero_buckets, "texts": frequencies[nonzero_buckets]}
    )


def _fit_spherical_kmeans(
    sample: pa.Table, idf: np.ndarray, num_clusters: int
) -> pa.Table:
    """Run spherical k-means on one language's texts, initially grouped by similar length."""
    counter = _NgramCounter()
    vectors = (
        counter.vector(text, idf) for text in sample.sort_by("draw")["text"].to_pylist()
    )
    vectors = sorted(
        (vector for vector in vectors if len(vector[0])), key=lambda v: len(v[0])
    )
    if not vectors:
        return pa.table({})
    sizes = [len(buckets) for buckets, _ in vectors]
    buckets, weights = map(np.concatenate, zip(*vectors))
    assignments = np.arange(len(vectors)) * num_clusters // len(vectors)
    for _ in range(
        _MAX_NGRAM_LENGTH
    ):  # Despite its name, this is the k-means iteration count.
        cluster_ids, assignments = np.unique(assignments, return_inverse=True)
        flat_idx = np.repeat(assignments * _BUCKETS, sizes) + buckets
        centroids = np.bincount(flat_idx, weights, len(cluster_ids) * _BUCKETS).reshape(
            len(cluster_ids), -1
        )
        centroids = (centroids / np.linalg.norm(centroids, axis=1)[:, None]).astype(
            np.float32
        )
        products = (centroid.take(buckets) * weights for centroid in centroids)
        cosines = np.stack(
            [sum_runs(product, sizes_to_bounds(sizes)) for product in products]
        )
        assignments = cosines.argmax(axis=0)
    cluster_ids = np.unique(assignments)
    return pa.table(
        {
            "language": pa.repeat(sample["label"][0], len(cluster_ids)),
            "cluster": cluster_ids,
            "least_cosine": [
                float(np.quantile(cosines[i, assignments == i], 0.01))
                for i in cluster_ids
            ],
            "centroid": to_list_array(centroids[cluster_ids]),
        }
    )

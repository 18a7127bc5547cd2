"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends wherever the hash is the minimum of
a sliding window. Cut points depend only on nearby bytes, so they resynchronise after an insertion
and a repeated passage yields the same chunks regardless of its offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from tillworks.llm.arrays import split_long_runs, reduce_sliding_windows
from tillworks.llm.batches import to_utf8_bytes, map_batches, slice_batches
from tillworks.llm.identity import document_key
from tillworks.llm.spans import attach_spans, merge_ranges
from tillworks.operators.joins import lookup
from tillworks.storage.scratch import materialise, workspace

_GEAR = np.array([xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32)
_GEAR_BITS = 32
_TILE_BYTES = 1 << 18


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + gear[byte]` at every byte, doubling the window each pass."""
    hashes = _GEAR[data]
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Splits text into chunks averaging just over half a `window`, preferring word boundaries.

    A cut point less than `min_bytes` after the previous one is dropped. Only periodic text reaches
    the `max_bytes` limit.
    """

    window: int = 64
    min_bytes: int = 12
    max_bytes: int = 256

    def bounds(self, text: bytes) -> np.ndarray:
        """Return the start offset of each chunk, followed by the end offset of the last."""
        data = np.frombuffer(text, np.uint8)
        if not text:
            return np.zeros(1, np.int64)
        tile_starts = range(0, len(data), _TILE_BYTES)
        candidates = np.concatenate(
            [[0], *(self._cuts(data, tile_start) for tile_start in tile_starts)]
        )
        cut_points = candidates[1:][np.diff(candidates) >= self.min_bytes]
        return split_long_runs(
            np.concatenate([[0], cut_points, [len(data)]]), self.max_bytes
        )

    def _cuts(self, data: np.ndarray, tile_start: int) -> np.ndarray:
        """Find the cut points that follow a byte in this tile, reading context on both sides."""
        context_start = max(tile_start - self.window - _GEAR_BITS, 0)
        context = data[:-1][context_start : tile_start + _TILE_BYTES + self.window]
        if len(context) < self.window:
            return np.zeros(0, np.int64)
        in_word = (context > ord(" ")).astype(np.uint32)
        rank = gear_hashes(context) >> 1 | in_word << (_GEAR_BITS - 1)
        padding = np.zeros(self.window - 1, np.uint32)
        window_minima = np.concatenate(
            [padding, reduce_sliding_windows(rank, self.window, np.minimum), padding]
        )
        minima_offsets = context_start + np.flatnonzero(
            rank == reduce_sliding_windows(window_minima, self.window, np.maximum)
        )
        return (
            minima_offsets[
                (minima_offsets >= tile_start)
                & (minima_offsets < tile_start + _TILE_BYTES)
            ]
            + 1
        )


def _chunk_rows(
    chunker: Chunker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data"):
        texts = batch["data"].to_pylist()
        bounds_per_doc = [chunker.bounds(text) for text in texts]
        digests = [
            xxh3_64_intdigest(text[start:stop])
            for text, bounds in zip(texts, bounds_per_doc)
            for start, stop in pairwise(bounds.tolist())
        ]
        doc_indices = np.repeat(
            np.arange(len(texts)), [len(bounds) - 1 for bounds in bounds_per_doc]
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_indices),
                "start": np.concatenate(
                    [bounds[:-1] for bounds in bounds_per_doc]
                ).astype(np.int32),
                "size": np.concatenate(
                    [np.diff(bounds) for bounds in bounds_per_doc]
                ).astype(np.int32),
                "digest": np.array(digests, np.uint64).view(np.int64),
            }
        )


def chunks(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return one row per chunk: document `key`, `start` and `size` in bytes, 64-bit `digest`."""
    texts = docs.select(document_key().alias("key"), to_utf8_bytes().alias("data"))
    schema = f"key {texts.schema['key'].dataType.simpleString()}, start int, size int, digest long"
    return map_batches(texts, partial(_chunk_rows, chunker), schema)


def mark_repeated_chunks(
    docs: DataFrame,
    min_span_bytes: int = 128,
    chunker: Chunker = Chunker(),
    name: str = "spans",
) -> DataFrame:
    """Add a column of spans marking consecutive runs of duplicate chunks.

    The first occurrence of a passage, by `doc_id` and then offset, is not marked. Runs shorter than
    `min_span_bytes` are also skipped, which excludes common phrases and single-chunk hash
    collisions. With the defaults, a 300-byte passage is almost always detected, except for about
    one chunk at each end.

    Null and empty texts have no spans, and texts of any length are chunked tile by tile. Null ids
    sort first, and texts that share an id are ordered by hash. Rows with the same id and text count
    as one document: they get the same spans and are not marked as duplicates of each other.
    """
    with workspace(docs.sparkSession, "chunks") as store:
        all_chunks = store(chunks(docs, chunker))
        repeated_digests = (
            all_chunks.groupBy("digest").count().filter("count > 1").select("digest")
        )
        repeated_chunks = store(
            lookup(all_chunks, repeated_digests, ["digest"], "left_semi")
        )
        position = F.struct("key", "start")
        first_occurrences = repeated_chunks.groupBy("digest").agg(
            F.min(position).alias("first")
        )
        duplicates = lookup(
            repeated_chunks, first_occurrences, ["digest"], "inner"
        ).filter(position != F.col("first"))
        ranges = duplicates.selectExpr(
            "key", "start", "start + size AS stop"
        ).distinct()
        spans = materialise(merge_ranges(ranges, min_span_bytes), "spans")
    return attach_spans(docs, document_key(), spans, name)

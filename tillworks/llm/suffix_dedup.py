"""Exact substring deduplication using bucketed suffix arrays.

A *window* is any `min_bytes` consecutive bytes of a text, and its *anchor* (minimizer) is the
lowest hash among its shorter substrings of a fixed length. Identical windows have the same anchor,
so only suffixes that share an anchor need to be sorted together. They are shuffled as *segments*:
runs of consecutive windows with the same anchor. A segment whose anchor occurs nowhere else is
never fetched, and duplicate segments are sorted only once.

A passage shared by many documents causes skew: its anchors get more suffixes than a task should
hold. Those segments are split recursively using anchors from longer substrings. At the last level
the anchor is the hash of the whole window, so a bucket holds one distinct suffix regardless of how
often it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from tillworks.llm import suffix_array
from tillworks.llm.arrays import (
    sizes_to_bounds,
    chain_hash,
    split_long_runs,
    reduce_sliding_windows,
)
from tillworks.llm.batches import to_utf8_bytes, map_batches, slice_batches, to_batches
from tillworks.llm.identity import digest
from tillworks.llm.spans import attach_spans, merge_ranges
from tillworks.llm.suffix_array import Repeat, SuffixArray
from tillworks.operators.joins import lookup
from tillworks.storage.scratch import Store, materialise, workspace

_TILE_WINDOWS = 1 << 16
_BLOCK_SUFFIXES = 1 << 12

# Converts a block's repeats to rows of (segment index, start, stop, repeat_id).
Report = Callable[[Sequence[bytes], SuffixArray, Iterator[Repeat]], Iterator[tuple]]


def mark_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_suffixes: int = 1 << 15,
    name: str = "spans",
    also: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add a column of spans covering every repeated substring of at least `min_bytes` bytes.

    Every occurrence is marked, including the first. Occurrences may be in the same text and may
    overlap, but never cross text boundaries. `bucket_suffixes` limits the number of suffixes a
    task sorts per anchor and does not affect the result.

    `also` maps additional span columns to their own `min_bytes`. Only the shortest length needs a
    search of the full texts, since longer repeats lie within the spans of shorter ones.

    Null, empty and short texts have no spans, and long texts are hashed in tiles. Ids are ignored,
    so they may be null or duplicated. A duplicate row counts as another occurrence of its text.
    """
    min_bytes_by_col = {**(also or {}), name: min_bytes}
    span_cols = sorted(min_bytes_by_col, key=min_bytes_by_col.get)
    spans = all_spans = None
    for span_col in span_cols:
        with workspace(docs.sparkSession, "suffixes") as store:
            length = min_bytes_by_col[span_col]
            search = _RepeatSearch(
                length, bucket_suffixes, _covered_ranges, store, _merge_covered_ranges
            )
            ranges = (
                search.in_documents(docs)
                if spans is None
                else search.in_spans(docs, spans)
            )
            spans = materialise(merge_ranges(ranges), "spans")
        all_spans = spans if all_spans is None else all_spans.join(spans, "key", "left")
    return attach_spans(docs, digest(to_utf8_bytes()), all_spans, *span_cols)


def repeat_groups(
    docs: DataFrame, min_bytes: int = 400, bucket_suffixes: int = 1 << 15
) -> DataFrame:
    """Return the occurrences of each maximal repeat as `repeat_id`, `doc_id`, `start` and `stop`.

    A passage of any length forms one group, identified by `repeat_id`. A repeat containing a more
    frequent passage may be reported only as its parts at either end of that passage. In periodic
    text, where one anchor spans a long run, only enough occurrences to cover the run are reported.
    The occurrences cover exactly what `mark_repeats` marks, and edge cases are handled identically.
    """
    with workspace(docs.sparkSession, "suffixes") as store:
        occurrences = _RepeatSearch(
            min_bytes, bucket_suffixes, _iter_occurrences, store
        ).in_documents(docs)
        occurrences = materialise(
            _merge_partial_repeats(store(occurrences.distinct()), store), "repeats"
        )
    keyed = docs.select("doc_id", digest(to_utf8_bytes()).alias("key"))
    return lookup(keyed, occurrences, ["key"], "inner").select(
        "repeat_id", "doc_id", "start", "stop"
    )


def _merge_partial_repeats(parts: DataFrame, store: Store) -> DataFrame:
    """Merge the parts of a repeat that were found under different anchors.

    They overlap and share a *layout*: the same texts at the same offsets from the first occurrence.
    """
    origin = F.min(F.struct("key", "start")).start.alias("origin")
    with_origin = lookup(
        parts, parts.groupBy("repeat_id").agg(origin), ["repeat_id"], "inner"
    )
    with_origin = store(with_origin.withColumn("shift", F.expr("start - origin")))
    part_ranges = with_origin.groupBy("repeat_id").agg(
        F.expr("bit_xor(xxhash64(key, shift)) AS layout"),
        F.expr("min(origin) AS start"),
        F.expr("min(stop - shift) AS stop"),
    )
    merged = merge_ranges(part_ranges.withColumnRenamed("layout", "key"))
    full_ranges = merged.selectExpr("key AS layout", "inline(spans)")
    first_parts = part_ranges.drop("stop").join(full_ranges, ["layout", "start"])
    occurrences = lookup(
        with_origin.select("repeat_id", "key", "shift"),
        first_parts,
        ["repeat_id"],
        "inner",
    )
    shifted_bounds = (f"{name} + shift AS {name}" for name in ("start", "stop"))
    return occurrences.selectExpr(
        "hex(xxhash64(layout, start)) AS repeat_id", "key", *shifted_bounds
    ).distinct()


@dataclass(frozen=True)
class _RepeatSearch:
    min_bytes: int
    bucket_suffixes: int
    report: Report
    store: Store
    # Aggregates the results from a segment's parts before joining them to all its occurrences.
    condense: Callable[[DataFrame], DataFrame] = lambda ranges: ranges

    def in_documents(self, docs: DataFrame) -> DataFrame:
        """Return the reported ranges for each distinct text, with its digest as `key`."""
        if self.min_bytes < 1:
            raise ValueError("min_bytes must be positive")
        return self._in_texts(self._texts(docs), self._choices())

    def in_spans(self, docs: DataFrame, spans: DataFrame) -> DataFrame:
        """Return the ranges covered by repeats, searching only the `spans` of each text's `key`."""
        windows_sql = f"s.stop - s.start - {self.min_bytes} + 1"
        descriptor_sql = f"struct(s.start AS start, {windows_sql} AS windows, 0L AS anchor, false AS crowded)"
        candidates_sql = f"filter(transform(spans, s -> {descriptor_sql}), s -> s.windows > 0) AS wanted"
        candidates = spans.selectExpr("key", candidates_sql).filter("size(wanted) > 0")
        occurrences = self.store(self._fetch(self._texts(docs), candidates))

        span_texts = occurrences.selectExpr("segment AS key", "data", "copies")
        matches = merge_ranges(self._in_texts(span_texts, self._choices())).toDF(
            "segment", "spans"
        )
        offsets = occurrences.selectExpr("key", "start AS shift", "segment")
        joined = lookup(offsets, matches, ["segment"], "inner").selectExpr(
            "*", "inline(spans)"
        )
        return joined.selectExpr(
            "key", "start + shift AS start", "stop + shift AS stop"
        )

    def _texts(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(to_utf8_bytes().alias("data")).filter(
            F.length("data") >= self.min_bytes
        )
        return texts.select(digest("data").alias("key"), "data", F.expr("1L AS copies"))

    def _choices(self) -> list[int]:
        max_choices = math.ceil(self.min_bytes * 2 / 3)
        return sorted({max_choices, math.isqrt(max_choices), 1}, reverse=True)

    def _in_texts(self, texts: DataFrame, choices: Sequence[int]) -> DataFrame:
        """Search with `choices[0]` anchor candidates per window, recursing on skewed buckets."""
        occurrences = self.store(self._shared_segments(texts, choices[0]))
        by_segment = occurrences.groupBy(
            "anchor", "crowded", F.col("segment").alias("key"), "data"
        )
        segments = self.store(by_segment.agg(F.sum("copies").alias("copies")))

        skewed = segments.filter("crowded")
        non_skewed = segments.filter("NOT crowded")
        if len(choices) == 1 or skewed.isEmpty():
            matches = self._scan(segments)
        else:
            skewed_matches = self._in_texts(skewed, choices[1:])
            matches = self._scan(non_skewed).unionByName(self.condense(skewed_matches))

        offsets = occurrences.selectExpr("key", "start AS shift", "segment")
        joined = lookup(
            offsets, matches.withColumnRenamed("key", "segment"), ["segment"], "inner"
        )
        shifted_bounds = {
            name: F.col(name) + F.col("shift") for name in ("start", "stop")
        }
        return joined.withColumns(shifted_bounds).select(*matches.columns)

    def _shared_segments(self, texts: DataFrame, choices: int) -> DataFrame:
        """Return each distinct text's segments, with their bytes, whose anchor is not unique.

        `crowded` flags anchors whose window count, including duplicates, exceeds the bucket limit.
        """
        descriptors = map_batches(
            texts,
            partial(_outline_segments, self.min_bytes, choices),
            "key binary, start int, windows int, anchor long, hits long",
        )
        descriptors = self.store(descriptors)
        is_skewed = (F.sum("windows") > self.bucket_suffixes).alias("crowded")
        anchor_stats = descriptors.groupBy("anchor").agg(
            F.sum("hits").alias("hits"), is_skewed
        )
        shared = lookup(
            descriptors,
            anchor_stats.filter("hits > 1").drop("hits"),
            ["anchor"],
            "inner",
        )
        descriptor = F.struct("start", "windows", "anchor", "crowded")
        candidates = shared.groupBy("key").agg(
            F.sort_array(F.collect_set(descriptor)).alias("wanted")
        )
        return self._fetch(texts, candidates)

    def _fetch(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Extract the bytes of each segment in the `wanted` column from the deduplicated texts."""
        distinct_texts = texts.groupBy("key").agg(
            F.first("data").alias("data"), F.sum("copies").alias("copies")
        )
        segments = map_batches(
            distinct_texts.join(candidates, "key"),
            partial(_fetch_segments, self.min_bytes),
            "key binary, copies long, start int, anchor long, crowded boolean, data binary",
        )
        return segments.withColumn("segment", digest("data"))

    def _scan(self, segments: DataFrame) -> DataFrame:
        buckets = segments.repartition("anchor").sortWithinPartitions("anchor")
        return map_batches(
            buckets,
            partial(_scan_buckets, self.min_bytes, self.report),
            "key binary, start int, stop int, repeat_id string",
        )


def _split_anchor_runs(
    text: bytes, min_bytes: int, choices: int, split_points: Sequence[int] = ()
) -> dict[str, np.ndarray]:
    """Split a text's windows into same-anchor runs of at most `choices`, and at `split_points`.

    `hits` is 2 if the anchor recurs within the run, since the run may then match itself.
    """
    data = np.frombuffer(text, np.uint8)
    num_windows = len(data) - min_bytes + 1
    starts, anchors, recurrences = [], [], []
    for tile_start in range(0, num_windows, _TILE_WINDOWS):
        tile_data = data[tile_start : tile_start + _TILE_WINDOWS + min_bytes].astype(
            np.uint64
        )
        hashes = reduce_sliding_windows(tile_data, min_bytes - choices + 1, chain_hash)
        min_hashes = reduce_sliding_windows(hashes, choices, np.minimum)
        changes = min_hashes[1:] != min_hashes[:-1]
        run_starts = np.flatnonzero(np.append(tile_start == 0, changes))
        starts.append(tile_start + run_starts)
        anchors.append(min_hashes[run_starts])
        recurrences.append(
            tile_start
            + np.flatnonzero(~changes & (hashes[: len(changes)] == min_hashes[1:]))
        )
    starts, anchors, recurrences = map(np.concatenate, (starts, anchors, recurrences))
    recurrences = recurrences[~np.isin(recurrences + 1, split_points)]
    bounds = split_long_runs(np.union1d(starts, [*split_points, num_windows]), choices)
    return {
        "start": bounds[:-1].astype(np.int32),
        "windows": np.diff(bounds).astype(np.int32),
        "anchor": anchors[np.searchsorted(starts, bounds[:-1], "right") - 1].view(
            np.int64
        ),
        "hits": 1 + (np.diff(np.searchsorted(recurrences, bounds)) > 0),
    }


def _outline_segments(
    min_bytes: int, choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data"):
        # Hash the concatenated texts, then drop windows that cross a text boundary.
        texts = batch["data"].to_pylist()
        bounds = sizes_to_bounds([len(text) for text in texts])
        starts = bounds[:-1]
        stops = bounds[1:] - min_bytes + 1
        runs = _split_anchor_runs(
            b"".join(texts), min_bytes, choices, [*starts, *stops]
        )
        text_indices = np.searchsorted(starts, runs["start"], "right") - 1
        in_bounds = runs["start"] < stops[text_indices]
        runs["start"] -= starts[text_indices]
        runs["hits"] *= batch["copies"].to_numpy()[text_indices]
        yield pa.record_batch({"key": batch["key"].take(text_indices), **runs}).filter(
            in_bounds
        )


def _fetch_segments(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data"):
        texts, descriptors = batch["data"].to_pylist(), batch["wanted"].flatten()
        text_indices = np.repeat(np.arange(len(texts)), batch["wanted"].value_lengths())
        starts = descriptors.field("start").to_numpy()
        stops = starts + descriptors.field("windows").to_numpy() + min_bytes - 1
        slices = zip(text_indices.tolist(), starts.tolist(), stops.tolist())
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices),
                "copies": batch["copies"].take(text_indices),
                "start": starts,
                "anchor": descriptors.field("anchor"),
                "crowded": descriptors.field("crowded"),
                "data": [
                    texts[text_index][start:stop] for text_index, start, stop in slices
                ],
            }
        )


def _iter_segment_blocks(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[list[dict]]:
    """Group anchor-sorted segments into blocks of whole buckets to amortise the sort overhead."""
    block, num_suffixes = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if num_suffixes >= _BLOCK_SUFFIXES and row["anchor"] != block[-1]["anchor"]:
                yield block
                block, num_suffixes = [], 0
            block.append(row)
            num_suffixes += len(row["data"]) - min_bytes + 1
    if block:
        yield block


def _scan_buckets(
    min_bytes: int, report: Report, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for block in _iter_segment_blocks(batches, min_bytes):
            segments = [row["data"] for row in block]
            is_duplicated = np.array([row["copies"] > 1 for row in block])
            array = suffix_array.build_suffix_array(segments, is_duplicated, min_bytes)
            repeats = suffix_array.find_maximal_repeats(array, min_bytes)
            for segment_index, *rest in report(segments, array, repeats):
                yield block[segment_index]["key"], *rest

    fields = {
        "key": pa.binary(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "repeat_id": pa.string(),
    }
    return to_batches(iter_rows(), pa.schema(fields))


def _iter_occurrences(
    segments: Sequence[bytes], array: SuffixArray, repeats: Iterator[Repeat]
) -> Iterator[tuple]:
    """Yield one row per occurrence of each repeat."""
    for length, first, stop in repeats:
        segment_indices = array.segment[first:stop].tolist()
        starts = array.start[first:stop].tolist()
        repeat_id = xxh3_128_hexdigest(
            segments[segment_indices[0]][starts[0] : starts[0] + length]
        )
        for segment_index, start in zip(segment_indices, starts):
            yield segment_index, start, start + length, repeat_id


def _covered_ranges(
    segments: Sequence[bytes], array: SuffixArray, repeats: Iterator[Repeat]
) -> Iterator[tuple]:
    """Yield the single range covered by each segment's repeats.

    A segment has at most `min_bytes` windows, so any two of its repeats overlap.
    """
    max_lengths = np.zeros_like(array.start)
    for length, first, stop in repeats:
        np.maximum(max_lengths[first:stop], length, out=max_lengths[first:stop])
    matched = np.flatnonzero(max_lengths)
    segment_indices = array.segment[matched]
    starts = array.start[matched]
    min_starts = np.full(len(segments), array.start.max())
    max_stops = np.zeros(len(segments), int)
    np.minimum.at(min_starts, segment_indices, starts)
    np.maximum.at(max_stops, segment_indices, starts + max_lengths[matched])
    for segment_index in np.flatnonzero(max_stops).tolist():
        yield segment_index, int(min_starts[segment_index]), int(
            max_stops[segment_index]
        ), None


def _merge_covered_ranges(ranges: DataFrame) -> DataFrame:
    """Merge the ranges of a segment that was searched in parts into one, like `_covered_ranges`."""
    bounds = F.min("start").alias("start"), F.max("stop").alias("stop")
    return ranges.groupBy("key", "repeat_id").agg(*bounds)

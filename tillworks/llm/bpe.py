"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid. A byte string is encoded by encoding its halves and joining them, and a
join re-encodes only a window around the boundary. This relies on one property: a token sequence is
the encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes. (The
first merge across any token boundary would also happen with only those two tokens present.) The
window therefore grows until the pairs at both edges are stable, after which no token outside it can
change.

Halves and boundary windows recur far more often than whole words, so each task caches them and most
unseen words cost only a few lookups.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.arrays import sizes_to_bounds, split_long_runs
from tillworks.llm.batches import apply_kernel, to_valid_text

# Pre-tokenisation pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHE_MAX_ENTRIES = 250_000
_CACHE_MAX_KEY_BYTES = 48
_LEAF_TOKENS = 256

Tokens = tuple[int, ...]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64 token and its rank, which is also its id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """Column functions that encode and decode with one vocabulary, without special tokens.

    Rows are processed independently, so document ids, duplicates and other columns have no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self.ranks = spark.sparkContext.broadcast(dict(ranks))
        self.pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as token ids. Null or empty text gives an empty array.

        Each pattern match is encoded separately. Among equal pairs, the leftmost is merged first.
        """
        ranks, pattern = self.ranks, self.pattern
        return apply_kernel(
            lambda: TreeEncoder(ranks.value, pattern), to_valid_text(text), "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array gives empty bytes; unknown ids fail the job."""
        ranks = self.ranks
        ids = F.coalesce(ids, F.array())
        return apply_kernel(lambda: TreeDecoder(ranks.value), ids, "binary")


class _BoundedCache(dict):
    """Memoises a function for short byte strings, evicting all entries when full."""

    def __init__(self, compute: Callable[[bytes], Tokens]):
        self.compute = compute

    def __missing__(self, data: bytes) -> Tokens:
        tokens = self.compute(data)
        if len(data) <= _CACHE_MAX_KEY_BYTES:
            if len(self) >= _CACHE_MAX_ENTRIES:
                self.clear()
            self[data] = tokens
        return tokens


class TreeEncoder:
    """Encodes batches of text within a single task."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.spelling = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.subtrees = _BoundedCache(self._reduce)
        self.windows = _BoundedCache(self._merge)

    def __call__(self, texts: pa.Array) -> pa.Array:
        matches = [
            pa.array(self.split(text), pa.binary()) for text in texts.to_pylist()
        ]
        dict_array = pa.concat_arrays(matches).dictionary_encode()
        unique_encodings = [
            (self.ranks[match],) if match in self.ranks else self.subtrees[match]
            for match in dict_array.dictionary.to_numpy(zero_copy_only=False)
        ]
        # No token spans two matches, so their encodings can simply be concatenated.
        encodings = pa.array(unique_encodings, pa.list_(pa.int32())).take(
            dict_array.indices
        )
        bounds = encodings.offsets.take(
            sizes_to_bounds([len(row_matches) for row_matches in matches])
        )
        return pa.ListArray.from_arrays(bounds, encodings.values)

    def _reduce(self, data: bytes) -> Tokens:
        if len(data) <= 2:
            return self._merge(data)
        middle = len(data) // 2
        return self.join(self.subtrees[data[:middle]], self.subtrees[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two byte strings into the encoding of their concatenation."""
        window, step = (), 1
        expand_left = expand_right = not self._stable(left, right)
        while expand_left or expand_right:
            if expand_left:
                left, window = left[:-step], left[-step:] + window
            if expand_right:
                window = window + right[:step]
                right = right[step:]
            window = self.windows[b"".join(map(self.spelling.get, window))]
            expand_left = not self._stable(left, window)
            expand_right = not self._stable(window, right)
            step *= 2
        return left + window + right

    def _stable(self, left: Tokens, right: Tokens) -> bool:
        """Check that the token pair at the boundary, if any, is unchanged by re-encoding."""
        if not left or not right:
            return True
        left_token, right_token = left[-1], right[0]
        return self.windows[self.spelling[left_token] + self.spelling[right_token]] == (
            left_token,
            right_token,
        )

    def _merge(self, data: bytes) -> Tokens:
        """Encode a window from individual bytes by repeatedly merging the lowest-ranked pair."""
        get_rank, size = self.ranks.get, len(data)
        stop_by_start = {start: start + 1 for start in range(size)}
        start_by_stop = {start + 1: start for start in range(size)}
        pairs = (
            (get_rank(data[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        )
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, stop = heapq.heappop(heap)
            boundary = stop_by_start.get(start)
            if stop_by_start.get(boundary) != stop:
                continue
            del stop_by_start[boundary], start_by_stop[boundary]
            stop_by_start[start], start_by_stop[stop] = stop, start
            if (
                start
                and (rank := get_rank(data[start_by_stop[start] : stop])) is not None
            ):
                heapq.heappush(heap, (rank, start_by_stop[start], stop))
            if (
                stop < size
                and (rank := get_rank(data[start : stop_by_start[stop]])) is not None
            ):
                heapq.heappush(heap, (rank, start, stop_by_start[stop]))
        return tuple(
            [get_rank(data[start:stop]) for start, stop in stop_by_start.items()]
        )


class TreeDecoder:
    """Decodes batches within a single task, one tree level at a time across all rows."""

    def __init__(self, ranks: Mapping[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.spelling = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    def __call__(self, ids: pa.Array) -> pa.Array:
        nodes = self.spelling.take(ids.flatten())
        if nodes.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        row_bounds = sizes_to_bounds(ids.value_lengths().to_numpy())
        fan_in = _LEAF_TOKENS
        while np.diff(row_bounds).max() > fan_in:
            parent_bounds = np.unique(split_long_runs(row_bounds, fan_in))
            nodes = _concatenate(nodes, parent_bounds)
            row_bounds = np.searchsorted(parent_bounds, row_bounds)
            fan_in = 2
        return _concatenate(nodes, row_bounds)


def _concatenate(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(bounds, parts), b"")

"""Build an enhanced suffix array over a block of short segments and find its maximal repeats.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillworks.llm.arrays import expand_runs

_HEAD_BYTES = 8
_BYTE_PLACES = 256 ** np.arange(_HEAD_BYTES, dtype=np.uint64)


class SuffixArray(NamedTuple):
    """Suffixes in lexicographic byte order, each given as a `segment` index and a `start` offset.

    `lcp` is the length of the longest common prefix with the previous suffix. `left` is the byte
    preceding the suffix, or a unique negative sentinel at the start of a segment.
    """

    segment: np.ndarray
    start: np.ndarray
    lcp: np.ndarray
    left: np.ndarray


class Repeat(NamedTuple):
    """A prefix of `length` bytes shared by all suffixes in the interval [`first`, `stop`)."""

    length: int
    first: int
    stop: int


def build_suffix_array(
    segments: Sequence[bytes], is_duplicated: np.ndarray, min_length: int
) -> SuffixArray:
    """Sort the suffixes of at least `min_length` bytes. Suffixes never cross segment boundaries.

    A segment flagged in `is_duplicated` represents several identical segments. Its first suffix is
    inserted twice, so the whole segment is reported as a repeat.
    """
    sizes = np.array([len(segment) for segment in segments])
    width = int(sizes.max())
    stride = 2 * width + _HEAD_BYTES
    padded = np.array(segments, f"S{stride}").view(np.uint8)
    segment, start = expand_runs(sizes - min_length + 1)
    duplicates = np.flatnonzero(is_duplicated)
    segment, start = np.append(segment, duplicates), np.append(
        start, np.zeros_like(duplicates)
    )
    offsets = segment * stride + start
    lengths = sizes[segment] - start

    # Most suffixes differ early, so sort by an integer prefix and compare only ties in full.
    prefixes = (
        sliding_window_view(padded, _HEAD_BYTES)
        .view(">u8")[offsets, 0]
        .astype(np.uint64)
    )
    order = np.argsort(prefixes)
    diff_bits = prefixes[order[1:]] ^ prefixes[order[:-1]]
    lcp = np.append(0, _HEAD_BYTES - np.searchsorted(_BYTE_PLACES, diff_bits, "right"))
    same_prefix = lcp == _HEAD_BYTES
    tied = np.flatnonzero(same_prefix | np.roll(same_prefix, -1))
    if len(tied):
        rows = order[tied]
        tied_order, tied_lcp = _sort_full_suffixes(padded, offsets[rows], lengths[rows])
        order[tied], lcp[same_prefix] = (
            rows[tied_order],
            tied_lcp[same_prefix[tied[1:]]],
        )

    segment, start, lengths = segment[order], start[order], lengths[order]
    lcp = np.minimum(lcp, np.minimum(lengths, np.roll(lengths, 1)))
    left = np.where(start > 0, padded[offsets[order] - 1], -1 - np.arange(len(order)))
    return SuffixArray(segment, start, lcp, left)


def _sort_full_suffixes(
    padded: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and LCP lengths (including padding) of the suffixes at `offsets`."""
    width = int(lengths.max())
    suffixes = sliding_window_view(padded, width + 4)[offsets]

    # Padding is indistinguishable from a real zero byte, so break ties by length, shortest first.
    suffixes[:, width:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(suffixes.view(f"V{width + 4}").ravel(), kind="stable")
    suffixes = suffixes[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, width] = True
    return order, mismatches.argmax(axis=1)


def find_maximal_repeats(array: SuffixArray, min_length: int) -> Iterator[Repeat]:
    """Yield repeats of at least `min_length` bytes that would lose an occurrence if extended.

    A stack-based scan of the LCP array traverses the LCP interval tree bottom-up. Each interval
    is a right-maximal repeat. It is also left-maximal if its suffixes are preceded by different
    bytes, which is checked in constant time using a cumulative count of left-byte changes.
    """
    lcp = np.append(np.where(array.lcp >= min_length, array.lcp, 0), 0)
    left_changes = np.append(0, np.cumsum(array.left[1:] != array.left[:-1]))

    # Subtrees inside a long repeat have only one distinct left byte, so they can be skipped.
    bounds = np.flatnonzero(lcp == 0)
    is_left_diverse = left_changes[bounds[1:] - 1] > left_changes[bounds[:-1]]
    for begin, end in zip(
        bounds[:-1][is_left_diverse].tolist(), bounds[1:][is_left_diverse].tolist()
    ):
        stack = [(0, begin)]
        for stop, current_lcp in enumerate(
            lcp[begin + 1 : end + 1].tolist(), begin + 1
        ):
            first = stop - 1
            while current_lcp < stack[-1][0]:
                length, first = stack.pop()
                if left_changes[stop - 1] > left_changes[first]:
                    yield Repeat(length, first, stop)
            if current_lcp > stack[-1][0]:
                stack.append((current_lcp, first))

"""Small NumPy building blocks for the work inside tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# About 2**64 and 2**32 divided by the golden ratio: odd multipliers that spread bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


def chain_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash pairs of unsigned 64-bit values, so that their order matters."""
    mixed = first * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= GOLDEN_RATIO_64
    return mixed


def to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Spread 64-bit hashes over `2 ** bits` buckets."""
    return ((hashes * GOLDEN_RATIO_64) >> np.uint64(64 - bits)).astype(np.int32)


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Fold every window of `width` values, in log2(width) passes that double the part covered.

    The last pass joins two parts that may overlap, which suits minima, maxima and hashes.
    """
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs of these sizes, its run and its place in the run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_bounds(sizes)[run]


def split_long_runs(bounds: np.ndarray, longest: int) -> np.ndarray:
    """Add bounds, counted from the start of each run, until no run exceeds `longest`."""
    sizes = np.diff(bounds)
    if sizes.max(initial=0) <= longest:
        return bounds
    run, part = expand_runs(-(-sizes // longest))
    return np.append(bounds[run] + part * longest, bounds[-1])


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the rows between consecutive bounds, which cover all rows. An empty run gives zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled])
    return sums


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5

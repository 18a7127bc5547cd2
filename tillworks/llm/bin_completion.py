"""Bin completion: a branch-and-bound search that fills one bin at a time.

See Korf, "An Improved Algorithm for Optimal Bin Packing" (2003). Items of equal size are
interchangeable, so the search works on sizes alone, and a packing is a list of tuples of sizes.
Sets of sizes and of subset sums are represented as integer bitsets.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]

# Each open branch holds a subset-sum table, so limit backtracking to this many recent bins.
_BACKTRACK_DEPTH = 32


def pack_best_fit(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack with best-fit decreasing: put each item, largest first, in the fullest bin it fits."""
    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := free_space_mask >> size:
            free_space = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << free_space - size
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins, based on unavoidable wasted space.

    Each item larger than half a bin leaves a gap. Gaps up to a given size can only hold items up
    to that size, so any space those items cannot fill is wasted.
    """
    sizes = np.asarray(sizes, np.int64)
    gaps = capacity - sizes[2 * sizes > capacity]
    small_sizes = sizes[2 * sizes <= capacity]
    excess = np.bincount(gaps, gaps, capacity + 1) - np.bincount(
        small_sizes, small_sizes, capacity + 1
    )
    return -(-(int(sizes.sum()) + int(np.cumsum(excess).max())) // capacity)


def pack(sizes: Sequence[int], capacity: int, search_budget: int = 2_000) -> list[Bin]:
    """Pack positive sizes into the fewest bins found, never more than best-fit decreasing uses.

    `search_budget` is the number of completions that may be tried in addition to two per bin.
    """
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"sizes must lie between 1 and {capacity}")
    return _Search(sizes, capacity, search_budget).run()


class _Search:
    def __init__(self, sizes: Sequence[int], capacity: int, search_budget: int):
        self.capacity = capacity
        self.total = sum(sizes)
        self.floor = bin_count_lower_bound(sizes, capacity)
        self.best = pack_best_fit(sizes, capacity)
        self.tries_left = search_budget + 2 * len(self.best)
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)
        self.in_stock = sum(1 << size for size in self.sizes)
        self.closed: list[Bin] = []
        self.waste = 0

    def run(self) -> list[Bin]:
        """Search depth first until the lower bound is met or the branches or budget run out."""
        branches, max_depth = [self._fillings()], 0
        while branches and len(self.best) > self.floor:
            if completion := next(branches[-1], None):
                self._close(completion)
                branches = [*branches[-_BACKTRACK_DEPTH:], self._fillings()]
                continue
            if len(self.closed) > max_depth or not self.sizes:
                max_depth = len(self.closed)
                candidate = self.closed + pack_best_fit(
                    self.counts.elements(), self.capacity
                )
                self.best = min(self.best, candidate, key=len)
            branches.pop()
            if branches:
                self._reopen()
        return self.best

    def _spare(self) -> int:
        """Return how much more space can be wasted while still improving on the best packing."""
        return (len(self.best) - 1) * self.capacity - self.total - self.waste

    def _close(self, completion: Bin) -> None:
        self.closed.append(completion)
        self.waste += self.capacity - sum(completion)
        for size in completion:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_right(self.sizes, size) - 1]
                self.in_stock ^= 1 << size

    def _reopen(self) -> None:
        completion = self.closed.pop()
        self.waste -= self.capacity - sum(completion)
        for size in completion:
            if not self.counts[size]:
                insort(self.sizes, size)
                self.in_stock ^= 1 << size
            self.counts[size] += 1

    def _fillings(self) -> Iterator[Bin]:
        """Yield undominated bins with the largest item, fullest first, within the waste bound."""
        if not self.sizes or self._spare() < 0:
            return
        largest = self.sizes[-1]
        free_space = self.capacity - largest
        if not free_space or self.counts[free_space] > (free_space == largest):
            yield (largest, free_space) if free_space else (largest,)
            return
        feasible_sizes = self.sizes[: bisect_right(self.sizes, free_space)]
        size_counts = [
            (size, self.counts[size] - (size == largest)) for size in feasible_sizes
        ]
        subset_sums = _prefix_subset_sums(size_counts, free_space)
        remaining_sums = subset_sums[-1]
        while remaining_sums:
            target_sum = remaining_sums.bit_length() - 1
            remaining_sums ^= 1 << target_sum
            for subset in _subsets(
                size_counts, subset_sums, len(size_counts), target_sum
            ):
                self.tries_left -= 1
                if self.tries_left < 0 or free_space - target_sum > self._spare():
                    return
                if not self._dominated(largest, subset, free_space - target_sum):
                    yield (largest, *subset)

    def _dominated(self, largest: int, subset: Bin, slack: int) -> bool:
        """Check if an unused item can replace zero or more `subset` items without adding waste."""
        unused_mask = self.in_stock
        for size, count in Counter((largest, *subset)).items():
            unused_mask ^= (count == self.counts[size]) << size
        single_item_sums = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= (multi_item_sums | single_item_sums) << size
            single_item_sums |= 1 << size
        larger_mask = (
            _add_copies((1 | single_item_sums | multi_item_sums) << 1, 1, slack - 1)
            if slack
            else 0
        )
        return bool(unused_mask & (multi_item_sums | larger_mask))


def _add_copies(sums: int, size: int, count: int) -> int:
    """Return the bitset of sums reachable from `sums` by adding `size` up to `count` times."""
    step = 1
    while count > step:
        sums |= sums << size * step
        count -= step
        step *= 2
    return sums | sums << size * count


def _prefix_subset_sums(
    size_counts: Sequence[tuple[int, int]], max_sum: int
) -> list[int]:
    """Build a table whose entry `i` holds the subset sums of `size_counts[:i]` up to `max_sum`."""
    range_mask, reachable = (2 << max_sum) - 1, 1
    subset_sums = [reachable]
    for size, count in size_counts:
        # Once every sum from this size up is reachable, larger sizes add no new sums.
        if not (range_mask ^ reachable) >> size:
            break
        reachable = (
            _add_copies(reachable, size, min(count, max_sum // size)) & range_mask
        )
        subset_sums.append(reachable)
    return subset_sums + [reachable] * (len(size_counts) + 1 - len(subset_sums))


def _subsets(
    size_counts: Sequence[tuple[int, int]],
    subset_sums: Sequence[int],
    prefix_len: int,
    target_sum: int,
) -> Iterator[Bin]:
    """Yield each subset of `size_counts[:prefix_len]` summing to `target_sum`, large items first."""
    if not target_sum:
        yield ()
        return
    for index in reversed(
        range(bisect_right(size_counts, (target_sum + 1,), hi=prefix_len))
    ):
        if not subset_sums[index + 1] >> target_sum & 1:
            return
        size, count = size_counts[index]
        for num_used in range(min(count, target_sum // size), 0, -1):
            if subset_sums[index] >> target_sum - num_used * size & 1:
                for rest in _subsets(
                    size_counts, subset_sums, index, target_sum - num_used * size
                ):
                    yield (size,) * num_used + rest

"""Bin packing on a histogram of sizes: Martello-Toth reduction, then best fit decreasing.

Items of the same size are interchangeable, so each step processes all bins with the same packing
pattern at once. Time and memory depend on the capacity, not on the number of items.

The reduction follows Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin Packing
Problem" (1990). Pattern A dominates pattern B if B's items can be partitioned so that each subset
fits in place of one of A's items. If one pattern containing an item dominates all others containing
it, some optimal packing includes that bin, so it can be fixed.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple


class BinGroup(NamedTuple):
    """``count`` identical bins, whose ``filling`` is a tuple of (size, items per bin) pairs."""

    filling: tuple[tuple[int, int], ...]
    count: int


class _UnpackedItems:
    """The items that are not yet packed."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.sizes = sorted(self.counts)

    def _others(self, sizes, item: int) -> Iterator[int]:
        """Yield items of these sizes except ``item``. Dominance checks need at most 3 per size."""
        for size in sizes:
            yield from [size] * min(self.counts[size] - (size == item), 3)

    def smallest(self, item: int) -> Iterator[int]:
        return self._others(self.sizes, item)

    def largest(self, item: int, residual: int) -> Iterator[int]:
        indices = reversed(range(bisect_right(self.sizes, residual)))
        return self._others((self.sizes[i] for i in indices), item)

    def take(self, items: list[int]) -> BinGroup:
        """Fill as many bins with these items as possible; removing items preserves dominance."""
        pattern = Counter(items)
        n_bins = min(self.counts[size] // per_bin for size, per_bin in pattern.items())
        for size, per_bin in pattern.items():
            self.counts[size] -= per_bin * n_bins
            if not self.counts[size]:
                self.sizes.remove(size)
        return BinGroup(tuple(pattern.items()), n_bins)


def _find_best_pair(sizes_desc: list[int], residual: int) -> tuple[int, int]:
    """Return the pair with the largest sum that fits, breaking ties by the largest item."""
    best, left, right = (0, 0), 0, len(sizes_desc) - 1
    while left < right:
        if sizes_desc[left] + sizes_desc[right] > residual:
            left += 1
        else:
            best = max(best, (sizes_desc[left], sizes_desc[right]), key=sum)
            right -= 1
    return best


def _find_dominant_items(
    unpacked: _UnpackedItems, item: int, capacity: int
) -> list[int] | None:
    """Return up to two items that form a dominant pattern with ``item``, or None if not found."""
    residual = capacity - item
    largest = next(unpacked.largest(item, residual), None)
    if largest is None:
        return []
    smallest = list(islice(unpacked.smallest(item), 3))
    if largest == residual or len(smallest) < 2 or sum(smallest[:2]) > residual:
        return [largest]
    if len(smallest) == 3 and sum(smallest) <= residual:
        return None
    sizes_desc = list(unpacked.largest(item, residual))
    first, second = _find_best_pair(sizes_desc, residual)
    if largest >= first + second:
        return [largest]
    # The pair is not dominant if two items that are both larger than its second item also fit.
    next_larger = [size for size in sizes_desc if size > second][-2:]
    return (
        [first, second]
        if first == largest and (len(next_larger) < 2 or sum(next_larger) > residual)
        else None
    )


def reduce_instance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], Counter]:
    """Return the bins fixed by the dominance criterion and a histogram of the remaining items."""
    unpacked = _UnpackedItems(histogram)
    fixed_bins = []
    prev_count = -1
    while len(fixed_bins) > prev_count:
        prev_count = len(fixed_bins)
        for item in unpacked.sizes[::-1]:
            while unpacked.counts[item]:
                dominant_items = _find_dominant_items(unpacked, item, capacity)
                if dominant_items is None:
                    break
                fixed_bins.append(unpacked.take([item, *dominant_items]))
    return fixed_bins, +unpacked.counts


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack items in descending size order, each into the fullest bin that can still hold it."""
    by_residual: dict[int, list[BinGroup]] = defaultdict(list)
    residuals: list[int] = []

    def add_bins(residual: int, pattern: tuple, n_bins: int) -> None:
        if n_bins:
            by_residual[residual].append(BinGroup(pattern, n_bins))
            insort(residuals, residual)

    add_bins(capacity, (), sum(histogram.values()))
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            residual = residuals.pop(bisect_left(residuals, size))
            pattern, n_bins = by_residual[residual].pop()
            per_bin = min(residual // size, remaining)
            n_used = min(n_bins, remaining // per_bin)
            add_bins(residual, pattern, n_bins - n_used)
            add_bins(residual - per_bin * size, (*pattern, (size, per_bin)), n_used)
            remaining -= per_bin * n_used
    return [
        bins
        for residual in sorted(by_residual)
        for bins in by_residual[residual]
        if bins.filling
    ]


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    fixed_bins, remaining = reduce_instance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)

from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tutorprep.llm.bin_packing import (
    best_fit_decreasing,
    pack_histogram,
    reduce_instance,
)


def optimal_bin_count(sizes, capacity):
    @cache
    def solve(remaining, residuals):
        if not remaining:
            return len(residuals)
        size = remaining[-1]
        candidates = [(*residuals, capacity - remaining[-1])]
        for i in (i for i, residual in enumerate(residuals) if residual >= size):
            candidates.append(
                (*residuals[:i], residuals[i] - size, *residuals[i + 1 :])
            )
        return min(
            solve(remaining[:-1], tuple(sorted(candidate))) for candidate in candidates
        )

    return solve(tuple(sorted(sizes)), ())


def count_bins(bins):
    return sum(count for _, count in bins)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(4, 20), max_size=9))
def test_reduction_preserves_optimal_bin_count(sizes):
    fixed_bins, remaining = reduce_instance(Counter(sizes), 30)
    assert count_bins(fixed_bins) + optimal_bin_count(
        remaining.elements(), 30
    ) == optimal_bin_count(sizes, 30)


@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    residuals = []
    for size in sorted(sizes, reverse=True):
        residual = min(
            (residual for residual in residuals if residual >= size), default=20
        )
        if residual < 20:
            residuals.remove(residual)
        residuals.append(residual - size)
    packed = best_fit_decreasing(Counter(sizes), 20)
    actual = [
        20 - sum(size * count for size, count in pattern)
        for pattern, n in packed
        for _ in range(n)
    ]
    assert sorted(actual) == sorted(residuals)


def test_reduction_fixes_bins_of_one_two_and_three_items():
    fixed_bins, remaining = reduce_instance(
        {99: 5, 70: 2, 30: 2, 40: 1, 31: 1, 29: 1}, 100
    )
    assert not remaining
    assert fixed_bins == [
        (((99, 1),), 5),
        (((70, 1), (30, 1)), 2),
        (((40, 1), (31, 1), (29, 1)), 1),
    ]


def test_packing_scales_to_large_item_counts():
    histogram = {size: 10**9 // size for size in range(1, 4097)}
    packed = pack_histogram(histogram, 4096)
    assert len(packed) <= 3 * 4096
    assert (
        count_bins(packed)
        <= 1.001 * sum(size * n for size, n in histogram.items()) / 4096
    )

"""NumPy helpers shared by the executor-side code of several operators."""

from __future__ import annotations

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths (exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size``, true within any window ``[start, start + width)``."""
    start_counts = np.bincount(np.clip(starts, 0, size), minlength=size + 1)
    end_counts = np.bincount(np.clip(starts + width, 0, size), minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0

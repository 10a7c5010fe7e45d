"""PartEnum signatures for Jaccard similarity.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Similar sets have
similar sizes, and within a size band they differ in at most ``k`` elements. The domain is
partitioned into more than ``k / 2`` groups of three parts each, and every pair of parts in a group
yields a signature. It takes two differing elements to change all signatures of a group, so similar
sets always share a signature.

This implementation uses 50% more groups than that bound requires. A set can therefore drop its most
frequent signatures, which come from boilerplate or empty parts, without missing any match.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tutorprep.llm.arrays import (
    splitmix64,
    concat_ranges,
    find_runs,
    lengths_to_offsets,
)
from tutorprep.llm.words import TokenizedTexts

_NUM_PARTS = 3
_MAX_SET_SIZE = 1 << 32


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles.

    A text with fewer than ``width`` words forms a single shingle, or none if it has no words.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    shingles = words.window_hashes(width)
    sets = []
    for start, n_words in zip(words.bounds.tolist(), words.counts.tolist()):
        if n_words >= width:
            sorted_hashes = np.sort(shingles[start : start + n_words - width + 1])
            sets.append(sorted_hashes[find_runs(sorted_hashes)[0]])
        else:
            hash_bytes = words.hashes[start : start + n_words].tobytes()
            sets.append(
                np.array(
                    [xxhash.xxh3_64_intdigest(hash_bytes)] if n_words else [], np.uint64
                )
            )
    return sets


def _compute_band_upper_bounds(threshold: Fraction) -> np.ndarray:
    """Return each band's maximum set size. A set's larger matches are in its band or the next."""
    growth_factor = max(1 / threshold**2, Fraction(5, 4))
    upper_bounds = [1]
    while upper_bounds[-1] < _MAX_SET_SIZE:
        upper_bounds.append(int((upper_bounds[-1] + 1) * growth_factor))
    return np.array(upper_bounds)


class Signatures:
    """PartEnum signatures for a list of sets.

    A set has an *entry* in each size band where it may have a match. ``values`` has one row per
    group of each entry, and one column per pair of parts.
    """

    def __init__(self, sets: list[np.ndarray], threshold: Fraction):
        numerator, denominator = threshold.as_integer_ratio()
        self.sizes = np.array([len(elements) for elements in sets], np.int64)
        upper_bounds = _compute_band_upper_bounds(threshold)
        base_bands = np.searchsorted(upper_bounds, self.sizes)
        upper_bands = np.searchsorted(
            upper_bounds, self.sizes * denominator // numerator
        )
        non_empty = np.flatnonzero(self.sizes)
        cross_band = np.flatnonzero(upper_bands > base_bands)
        self.owners = np.concatenate([non_empty, cross_band])
        bands = np.concatenate([base_bands[non_empty], upper_bands[cross_band]])
        sizes = self.sizes[self.owners]

        band_differences = (
            2
            * upper_bounds[bands]
            * (denominator - numerator)
            // (denominator + numerator)
        )
        self._differences = np.minimum(
            band_differences, sizes * (denominator - numerator) // numerator
        )
        self._groups = 3 * (band_differences + 1) // 4 + 3

        n_parts = self._groups * _NUM_PARTS
        elements = np.concatenate(
            [np.empty(0, np.uint64), *(sets[i] for i in self.owners)]
        )
        part_ids = (
            (elements >> 32) * np.repeat(n_parts.astype(np.uint64), sizes)
        ) >> 32
        part_hashes = np.zeros(n_parts.sum(), np.uint64)
        np.add.at(
            part_hashes,
            np.repeat(lengths_to_offsets(n_parts), sizes) + part_ids.view(np.int64),
            elements,
        )
        part_hashes = part_hashes.reshape(-1, _NUM_PARTS)
        salts = splitmix64(concat_ranges(bands << 40, n_parts).view(np.uint64)).reshape(
            -1, _NUM_PARTS
        )
        self.values = splitmix64(part_hashes + np.roll(part_hashes, 1, axis=1) + salts)

    def rarest(
        self, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select the signatures used to find candidate pairs, given each signature's frequency.

        This is prefix filtering: an entry takes its signatures rarest first, until no similar set
        could differ in all of them. Since every set uses the same order, two similar sets both take
        the rarest signature they share. Signatures that occur only once are omitted.

        Returns parallel arrays of the set index, the signature and the set's typicality (the mean
        log frequency of all its signatures).
        """
        frequencies = frequencies.reshape(-1, _NUM_PARTS)
        group_offsets = lengths_to_offsets(self._groups)
        n_unique = (frequencies == 1).sum(axis=1)
        min_differences = np.add.reduceat(
            np.sign(n_unique) + (n_unique == _NUM_PARTS), group_offsets
        )
        candidates = np.flatnonzero(min_differences <= self._differences)

        n_groups = self._groups[candidates]
        rows = concat_ranges(group_offsets[candidates], n_groups)
        values = self.values[rows].ravel()
        frequencies = frequencies[rows].ravel()
        entries = np.repeat(np.arange(len(candidates)), n_groups * _NUM_PARTS)
        typicality = np.bincount(entries, np.log(frequencies), len(candidates)) / (
            n_groups * _NUM_PARTS
        )
        order = np.lexsort((values, frequencies, entries))
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))

        # Changing any signature of a group takes one difference; changing all takes a second.
        costs = np.zeros(len(order), np.int64)
        costs[ranks.reshape(-1, _NUM_PARTS).min(axis=1)] = 1
        costs[ranks.reshape(-1, _NUM_PARTS).max(axis=1)] = 1
        prefix_cost = (
            lengths_to_offsets(costs) - 2 * lengths_to_offsets(n_groups)[entries]
        )
        selected = (prefix_cost <= self._differences[candidates][entries]) & (
            frequencies[order] > 1
        )
        return (
            self.owners[candidates][entries[selected]],
            values[order][selected],
            typicality[entries[selected]],
        )

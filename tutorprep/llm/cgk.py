"""Search for passages within a small edit distance of known items, using CGK embedding and LSH.

Based on Chakraborty, Goldenberg and Koucky, "Streaming Algorithms for Embedding and Computing Edit
Distance in the Low Distance Regime" (2016). At each step, a random walk emits the symbol at its
pointer, then advances according to a random bit that depends only on the step and the symbol. Two
walks misaligned by an edit soon resynchronize, so edit distance maps to Hamming distance, and a few
sampled steps form a locality-sensitive key. The symbols here are words.

A walk starting at a given word embeds every window that starts there, up to the step at which it
leaves that window. An item is indexed only by samples that fall within it, so a single walk covers
the windows for all item lengths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from tutorprep.llm.arrays import (
    splitmix64,
    concat_ranges,
    find_runs,
    lengths_to_offsets,
)

# Longer items are indexed in segments; if an item is within the edit rate, so is some segment.
SEGMENT_WORDS = 64
MIN_WORDS = 5
MAX_WALKS = 256

_WALK_STEPS = 2 * SEGMENT_WORDS
_SAMPLES_PER_WALK = 16
_STEPS_PER_SAMPLE = 4
# A sample is not selective enough if its steps cover fewer distinct word positions than this.
_WORDS_PER_SAMPLE = 3
_MAX_EMBEDDING_CELLS = 2_000_000
_CALIBRATION_TRIALS = 400


def max_allowed_edits(n_words, edit_rate: float):
    return np.floor(n_words * edit_rate + 1e-9).astype(np.int64)


class RandomWalks:
    """Seeded random walks and their sampled steps. Raising ``count`` keeps the earlier walks."""

    def __init__(self, count: int):
        step_limits = np.geomspace(
            2 * MIN_WORDS, _WALK_STEPS, _SAMPLES_PER_WALK
        ).astype(int)
        multipliers, samples = [], []
        for rng in map(np.random.default_rng, range(count)):
            multipliers.append(
                rng.integers(1 << 64, size=_WALK_STEPS, dtype=np.uint64) | np.uint64(1)
            )
            samples.append(
                [np.sort(rng.permutation(n)[:_STEPS_PER_SAMPLE]) for n in step_limits]
            )
        self._coins = np.array(multipliers)
        self._samples = np.array(samples)

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Embed windows in chunks, yielding each chunk's offset, LSH keys and validity mask.

        Both arrays are indexed by walk, sample and window.
        """
        n_walks = len(self._coins)
        walk_ids = np.arange(n_walks)[:, None, None]
        seeds = np.arange(n_walks * _SAMPLES_PER_WALK, dtype=np.uint64).reshape(
            n_walks, -1, 1
        )
        chunk_size = max(_MAX_EMBEDDING_CELLS // (n_walks * _WALK_STEPS), 1)
        for offset in range(0, len(starts), chunk_size):
            chunk = slice(offset, offset + chunk_size)
            pointers = np.empty((_WALK_STEPS, n_walks, len(starts[chunk])), np.int64)
            pointers[0] = starts[chunk]
            for step in range(_WALK_STEPS - 1):
                hashes = (
                    symbols.take(pointers[step], mode="clip")
                    * self._coins[:, step, None]
                )
                pointers[step + 1] = pointers[step] + (hashes >> 63).view(np.int64)
            sampled = pointers[self._samples, walk_ids]
            keys = seeds
            for i in range(_STEPS_PER_SAMPLE):
                keys = splitmix64(keys + symbols.take(sampled[:, :, i], mode="clip"))
            n_words = 1 + (sampled[:, :, 1:] > sampled[:, :, :-1]).sum(axis=2)
            yield offset, keys, (n_words >= _WORDS_PER_SAMPLE) & (
                sampled[:, :, -1] < ends[chunk]
            )


def _apply_random_edits(
    item: list[int], n_edits: int, rng: np.random.Generator
) -> list[int]:
    passage = list(item)
    for _ in range(n_edits):
        pos = rng.integers(len(passage))
        edit_type = rng.integers(3)
        passage[pos : pos + (edit_type > 0)] = [int(rng.integers(1 << 63))] * int(
            edit_type < 2
        )
    return passage


def _compute_lsh_keys(
    walks: RandomWalks, passages: Sequence[Sequence[int]]
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(passage) for passage in passages])
    symbols = np.concatenate(passages).astype(np.uint64)
    starts = lengths_to_offsets(lengths)
    _, keys, valid = zip(*walks.keys(symbols, starts, starts + lengths))
    return np.concatenate(keys, axis=2), np.concatenate(valid, axis=2)


def estimate_walks_for_recall(
    sizes: Sequence[int], edit_rate: float, recall: float
) -> int:
    """Estimate the walks needed to reach ``recall`` on passages with the maximum allowed edits.

    Recall is measured on random items of the given sizes, with random edits.
    """
    rng, n_walks = np.random.default_rng(0), 4
    for size in sizes:
        items = rng.integers(1 << 63, size=(_CALIBRATION_TRIALS, size)).tolist()
        passages = [
            _apply_random_edits(item, max_allowed_edits(size, edit_rate), rng)
            for item in items
        ]
        while True:
            walks = RandomWalks(n_walks)
            (keys, valid), (edited_keys, edited_valid) = _compute_lsh_keys(
                walks, items
            ), _compute_lsh_keys(walks, passages)
            if ((keys == edited_keys) & valid & edited_valid).any(
                axis=(0, 1)
            ).mean() >= recall:
                break
            if n_walks == MAX_WALKS:
                raise ValueError(
                    f"A recall of {recall} is out of reach at edit rate {edit_rate}"
                )
            n_walks = min(n_walks + n_walks // 2, MAX_WALKS)
    return n_walks


def min_substring_edit_distance(
    item: Sequence[int], passage: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the passage substring closest to the item.

    Uses the bit-parallel algorithm of Myers (1999), with one bit per word of the item.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for i, symbol in enumerate(item):
        symbol_masks[symbol] |= 1 << i
    all_ones = (1 << len(item)) - 1
    last_bit = len(item) - 1
    vert_pos = all_ones
    vert_neg = 0
    distance = len(item)
    best = (len(item), 0)
    for end, symbol in enumerate(passage, 1):
        x_vert = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((x_vert & vert_pos) + vert_pos) ^ vert_pos) | x_vert
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & all_ones
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        vert_neg = (horiz_pos << 1) & diag_zero & all_ones
        vert_pos = ((horiz_neg << 1) | ~((horiz_pos << 1) | diag_zero)) & all_ones
        if distance < best[0]:
            best = distance, end
    return best


def _hash_ngrams(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(width, hashes)`` for the bigrams and trigrams starting at each word."""
    hashes = symbols
    for width in (2, 3):
        hashes = hashes * np.uint64(2 * width + 1) + np.roll(symbols, 1 - width)
        yield width, hashes


class _BloomFilter:
    """An approximate set of hashes that allows false positives but no false negatives."""

    def __init__(self, hashes: np.ndarray):
        index_bits = len(hashes).bit_length() + 4
        self._shift = np.uint64(64 - index_bits)
        self._bits = np.zeros(1 << index_bits, bool)
        self._bits[hashes >> self._shift] = True

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return self._bits[(hashes >> self._shift).view(np.int64)]


class LshIndex:
    """An LSH index over items whose word hashes are concatenated in ``symbols``."""

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, edit_rate: float, recall: float
    ):
        self._symbols = symbols
        self._starts = lengths_to_offsets(lengths)
        self._lengths = lengths
        self._edits = max_allowed_edits(lengths, edit_rate)
        n_segments = np.where(lengths >= MIN_WORDS, -(-lengths // SEGMENT_WORDS), 0)
        self._items = item_ids = np.repeat(np.arange(len(lengths)), n_segments)
        segment_idx = concat_ranges(np.zeros_like(n_segments), n_segments)
        self._offsets = segment_idx * lengths[item_ids] // n_segments[item_ids]
        sizes = (segment_idx + 1) * lengths[item_ids] // n_segments[
            item_ids
        ] - self._offsets

        unique_sizes = np.flatnonzero(np.bincount(sizes))
        buckets = [
            unique_sizes[i : i + n]
            for i, n in zip(*find_runs(np.floor(2 * np.log2(unique_sizes))))
        ]
        self._classes = [
            (bucket, max_allowed_edits(bucket, edit_rate)) for bucket in buckets
        ]
        self._grams = {
            width: _BloomFilter(hashes) for width, hashes in _hash_ngrams(symbols)
        }

        worst_case_sizes = [
            bucket[np.argmax(edits / bucket)] for bucket, edits in self._classes
        ]
        self._walks = RandomWalks(
            estimate_walks_for_recall(worst_case_sizes, edit_rate, recall)
        )
        starts = self._starts[item_ids] + self._offsets
        keys = [np.empty(0, np.uint64)]
        segment_ids = [np.empty(0, np.int32)]
        for offset, chunk_keys, valid in self._walks.keys(
            symbols, starts, starts + sizes
        ):
            keys.append(chunk_keys[valid])
            segment_ids.append((offset + np.nonzero(valid)[2]).astype(np.int32))
        order = np.argsort(np.concatenate(keys))
        self._keys = np.concatenate(keys)[order]
        self._parts = np.concatenate(segment_ids)[order]

    def _possible_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Return the window starts that pass an n-gram count filter.

        The filter has no false negatives, since one edit changes at most n n-grams.
        """
        padding = 2 * SEGMENT_WORDS
        prefix_sums = {
            width: np.cumsum(
                np.pad(self._grams[width].holds(hashes), (1, padding)), dtype=np.int32
            )
            for width, hashes in _hash_ngrams(symbols)
        }
        is_candidate = np.zeros(len(symbols), bool)
        for sizes, edits in self._classes:
            span = (sizes + edits).max()
            meets_threshold = [
                sums[span : span + len(symbols)] - sums[: len(symbols)]
                >= (sizes - width + 1 - width * edits).min()
                for width, sums in prefix_sums.items()
            ]
            is_candidate |= np.logical_and(*meets_threshold)
        return np.flatnonzero(is_candidate)

    def _candidates(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple, set[int]]:
        """Map each (text, item) pair that shares an LSH key to its candidate start positions."""
        starts = self._possible_starts(symbols)
        text_ids = np.searchsorted(bounds, starts, side="right") - 1
        candidates = defaultdict(set)
        for offset, keys, valid in self._walks.keys(
            symbols, starts, bounds[text_ids + 1]
        ):
            keys = keys[valid]
            windows = offset + np.nonzero(valid)[2]
            low = np.searchsorted(self._keys, keys)
            hit = self._keys.take(low, mode="clip") == keys
            counts = np.searchsorted(self._keys, keys[hit], side="right") - low[hit]
            segment_ids = self._parts[concat_ranges(low[hit], counts)]
            pairs = np.sort(
                np.repeat(windows[hit], counts) * len(self._items) + segment_ids
            )
            windows, segment_ids = np.divmod(
                pairs[find_runs(pairs)[0]], len(self._items)
            )
            columns = (
                text_ids[windows],
                self._items[segment_ids],
                starts[windows] - self._offsets[segment_ids],
            )
            for text_id, item_id, start in zip(
                *(column.tolist() for column in columns)
            ):
                candidates[text_id, item_id].add(start)
        return candidates

    def matches(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Search the texts delimited by ``bounds``, verifying candidates by exact edit distance.

        Yields the text index, item index, minimum edit distance and end offset of each match.
        """
        for (text_id, item_id), starts in sorted(
            self._candidates(symbols, bounds).items()
        ):
            length = int(self._lengths[item_id])
            max_edits = int(self._edits[item_id])
            item_symbols = self._symbols[
                self._starts[item_id] : self._starts[item_id] + length
            ].tolist()
            vocabulary, text = (
                set(item_symbols),
                symbols[bounds[text_id] : bounds[text_id + 1]],
            )
            positions = np.array(sorted(starts)) - bounds[text_id]
            best = (max_edits + 1, 0)
            for cluster in np.split(
                positions, np.flatnonzero(np.diff(positions) > length) + 1
            ):
                passage_start = max(int(cluster[0]) - 2 * max_edits, 0)
                passage = text[
                    passage_start : cluster[-1] + length + 2 * max_edits
                ].tolist()
                if (
                    sum(symbol in vocabulary for symbol in passage)
                    >= length - max_edits
                ):
                    distance, end = min_substring_edit_distance(item_symbols, passage)
                    best = min(best, (distance, passage_start + end))
            if best[0] <= max_edits:
                yield text_id, item_id, *best

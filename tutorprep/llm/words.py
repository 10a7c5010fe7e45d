"""Tokenize a batch of texts into flat arrays, so that tasks avoid a Python loop over words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tutorprep.llm.arrays import splitmix64, find_runs, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 20

# Words up to this many bytes are hashed with vectorized operations, eight bytes at a time.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a batch at text boundaries to limit the size of a task's intermediate arrays."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    for start, length in zip(*find_runs(lengths_to_offsets(sizes) // max_bytes)):
        yield texts.slice(start, length)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to one slice of texts at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return arrow_udf(apply_to_slices, return_type)


class TokenizedTexts:
    """Texts split on ``separators``, with words indexed across the batch. Nulls have no words."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ):
        self.texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        self.data = b" ".join([b"", *self.texts, b" " * 8])
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in self.texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = splitmix64(lengths.astype(np.uint64))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            idx = np.flatnonzero(lengths > offset) if offset else slice(None)
            mask = _LOW_BYTE_MASKS[np.minimum(lengths[idx] - offset, 8)]
            hashes[idx] = splitmix64(
                hashes[idx] ^ (uint64_view[self.starts[idx] + offset] & mask)
            )
        for idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return np.flatnonzero(
            self.places + width <= np.repeat(self.counts, self.counts)
        )

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Hash the window starting at each word. Only hashes at ``window_starts`` are valid."""
        multiplier = splitmix64(np.array([seed + 1], np.uint64))[0] | np.uint64(1)
        combined = self.hashes.copy()
        for offset in range(1, width):
            combined *= multiplier
            combined[:-offset] += self.hashes[offset:]
        return splitmix64(combined)

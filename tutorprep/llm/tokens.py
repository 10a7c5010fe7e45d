"""Tokenize documents into chunks of token ids that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from tutorprep.llm.arrays import concat_ranges, lengths_to_offsets
from tutorprep.llm.words import iter_text_slices

_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 1024
_PROBE_TEXT = "It's  a Probe,\n\tof 12.5 wörds  -- (and) signs!\r\n ΟΔΟΣ \u0301x "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class CachingEncoder:
    """Batch text encoder that caches token ids per word when the tokenizer allows it.

    Caching requires a tokenizer that drops whitespace, ignores case and splits letters from
    punctuation. This is checked with a probe text covering those cases and the tokenizer's added
    tokens. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens])])
        is_cacheable = np.array_equal(self._by_word(probe)[0], self._by_text(probe)[0])
        self._encode = self._by_word if is_cacheable else self._by_text

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        return self._encode(texts.fill_null(""))

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        ids = [encode(text).ids for text in texts.to_pylist()]
        return np.fromiter(chain(*ids), np.uint32), np.cumsum(
            [len(text_ids) for text_ids in ids]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._numbers) > _WORD_CACHE_SIZE:
            self._forget()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        stems = pc.ascii_rtrim(words.dictionary, ".,")
        is_alpha = pc.utf8_is_alpha(stems)
        stems = pc.if_else(is_alpha, pc.ascii_lower(stems), words.dictionary)
        punctuation = pc.if_else(
            is_alpha, pc.replace_substring_regex(words.dictionary, "[^.,]+", ""), ""
        )
        cache_indices = np.column_stack([self._learn(stems), self._learn(punctuation)])
        cache_indices = cache_indices[words.indices.to_numpy()].ravel()
        counts = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        ends = np.append(0, np.cumsum(counts))[2 * word_lists.offsets.to_numpy()[1:]]
        return self._ids[concat_ranges(self._bounds[cache_indices], counts)], ends

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Add unseen words to the cache and return the cache index of every word."""
        dict_encoded = words.dictionary_encode()
        cache = self._numbers
        n_cached = len(self._numbers)
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.array(
            [cache.setdefault(word, len(cache)) for word in distinct_words], np.int64
        )
        ids = list(self._encode_words(distinct_words[cache_indices >= n_cached]))
        ends = len(self._ids) + np.cumsum(
            [len(word_ids) for word_ids in ids], dtype=np.int64
        )
        self._bounds = np.append(self._bounds, ends)
        self._ids = np.append(self._ids, np.fromiter(chain(*ids), np.uint32))
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _encode_words(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's token ids. ASCII-letter words need no preprocessing and go straight to the model."""
        tokenize = self._tokenizer.model.tokenize
        for batch in batched(words, _WORDS_PER_CALL):
            slow_path_words = [
                word for word in batch if not (word.isascii() and word.isalpha())
            ]
            encoding = self._tokenizer.encode(
                slow_path_words, is_pretokenized=True, add_special_tokens=False
            )
            ids, offsets = encoding.ids, np.searchsorted(
                encoding.word_ids, range(len(slow_path_words) + 1)
            )
            ids_by_word = {
                word: ids[a:b]
                for word, (a, b) in zip(slow_path_words, pairwise(offsets.tolist()))
            }
            for word in batch:
                yield (
                    ids_by_word[word]
                    if word in ids_by_word
                    else [token.id for token in tokenize(word)]
                )


def _tokenize_partition(
    definition: Broadcast,
    max_tokens: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or CachingEncoder(definition.value)
        row_offset = 0
        for texts in iter_text_slices(batch["text"]):
            ids, ends = encoder.encode(texts)
            ids = np.insert(ids, ends, end_id).astype("<u4", copy=False)
            token_counts = np.diff(ends, prepend=0) + 1
            n_chunks = -(-token_counts // max_tokens)
            doc_indices = np.repeat(np.arange(len(texts)), n_chunks)
            chunk_indices = (
                np.arange(len(doc_indices)) - lengths_to_offsets(n_chunks)[doc_indices]
            )
            lengths = np.minimum(
                token_counts[doc_indices] - chunk_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_offset + doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_tokens,
                    "length": lengths,
                    "ids": [
                        chunk.tobytes()
                        for chunk in np.split(ids, np.cumsum(lengths)[:-1])
                    ],
                }
            )
            row_offset += len(texts)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into chunks of at most ``max_tokens`` ids.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Null or empty text produces only ``end_id``.
    Duplicate rows produce duplicate chunks, and other columns are ignored. ``tokenizer_file`` must
    be in the ``tokenizers`` library format and is read on the driver.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    return docs.select("doc_id", make_valid_utf8("text").alias("text")).mapInArrow(
        partial(_tokenize_partition, broadcast_definition, max_tokens, end_id),
        f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids binary",
    )

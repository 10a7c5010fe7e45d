"""Deduplicate passages across documents, using fixed-size blocks as match anchors.

1. **Index and probe.** Split each text into non-overlapping blocks of half the minimum match length,
   so every repeat contains a full block of its first occurrence. Probe those blocks with a short
   hash of the rolling window at each word.
2. **Extend.** Extend each hit left and right to every window of the minimum match length that
   contains it. Match these windows by fingerprint and reduce them to the first document that has
   them, so the cost is linear rather than quadratic in a block's number of occurrences.
3. **Merge.** Merge overlapping windows into maximal repeats and remove them.

Fingerprints are 64-bit and are only compared within a bucket or shard, so the probability of
removing a word because of a hash collision stays near 1e-13 regardless of corpus size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tutorprep.llm.arrays import window_coverage_mask, find_runs
from tutorprep.llm.lots import BucketedKeys, Shard, ShardedTable, apply_once_per_hot_key
from tutorprep.llm.words import TokenizedTexts

_IS_BLOCK, _IS_REPEATED = 1, 2
_MAX_DOC_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "repeats array<struct<first_word: long, n_words: long, source_id: long>>, crowd long"
)


def _get_doc_ids(lot: Shard) -> np.ndarray:
    return lot.rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()


def _fingerprint_windows(
    lot: Shard, words: TokenizedTexts, starts: np.ndarray, width: int
) -> BucketedKeys:
    return lot.keys(
        words.window_hashes(width)[starts], words.window_hashes(width, seed=1)[starts]
    )


def _emit_probes(block: int, lot: Shard) -> tuple[BucketedKeys, np.ndarray]:
    """Return the shard's distinct rolling windows, flagging those that are blocks or occur more than once."""
    words = TokenizedTexts(lot.rows["text"])
    starts = words.window_starts(block)
    hashes = words.window_hashes(block)[starts]
    sorted_hashes = np.sort(hashes)
    run_starts, counts = find_runs(sorted_hashes)
    distinct_hashes = sorted_hashes[run_starts]
    flags = np.where(counts > 1, _IS_REPEATED, 0)
    block_hashes = np.sort(hashes[words.places[starts] % block == 0])
    flags[np.searchsorted(distinct_hashes, block_hashes)] |= _IS_BLOCK
    return lot.keys(distinct_hashes), flags


def _find_anchors(marks: np.ndarray, starts: np.ndarray, counts: np.ndarray):
    """Flag anchors: blocks that match at least one other window."""
    merged_flags = np.bitwise_or.reduceat(marks, starts) | np.where(
        counts > 1, _IS_REPEATED, 0
    )
    is_anchor = np.repeat(merged_flags == _IS_BLOCK | _IS_REPEATED, counts)
    return is_anchor, is_anchor


def _extend_matches(
    block: int, width: int, lot: Shard
) -> tuple[BucketedKeys, np.ndarray]:
    """Return the windows around the shard's anchor hits, each with its minimum and maximum ``doc_id``."""
    words = TokenizedTexts(lot.rows["text"])
    probes = words.window_starts(block)
    hits = probes[lot.replies_to(lot.keys(words.window_hashes(block)[probes]), 0) > 0]
    starts = words.window_starts(width)
    max_extension = width - block
    starts = starts[
        window_coverage_mask(hits - max_extension, max_extension + 1, len(words))[
            starts
        ]
    ]
    keys = _fingerprint_windows(lot, words, starts, width)
    order = np.argsort(keys.tags)
    run_starts, _ = find_runs(keys.tags[order])
    doc_ids = _get_doc_ids(lot)[words.owners[starts[order]]]
    min_ids = np.minimum.reduceat(doc_ids, run_starts)
    max_ids = np.maximum.reduceat(doc_ids, run_starts)
    key_indices = order[np.concatenate([run_starts, run_starts[max_ids > min_ids]])]
    return keys.take(key_indices), np.concatenate([min_ids, max_ids[max_ids > min_ids]])


def _find_source_docs(doc_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray):
    """Return a mask of each window's later occurrences and the first ``doc_id`` that contains it."""
    source_ids = np.repeat(np.minimum.reduceat(doc_ids, starts), counts)
    return doc_ids > source_ids, source_ids


def _merge_consecutive_windows(
    words: TokenizedTexts, starts: np.ndarray, source_ids: np.ndarray, width: int
) -> pa.Array:
    """Merge consecutive windows with the same source document into a list of repeats per text."""
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (np.diff(starts) > 1) | (source_ids[1:] != source_ids[:-1])
    run_starts, counts = find_runs(
        np.cumsum(is_run_start | (words.places[starts] == 0))
    )
    repeats = pa.StructArray.from_arrays(
        [words.places[starts[run_starts]], counts + width - 1, source_ids[run_starts]],
        ["first_word", "n_words", "source_id"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts[run_starts], words.bounds), repeats
    )


def _remove_words(words: TokenizedTexts, is_removed: np.ndarray) -> list[bytes]:
    """Return the texts without the flagged words and their trailing whitespace."""
    texts = list(words.texts)
    for index in set(words.owners[is_removed].tolist()):
        word_slice = slice(words.bounds[index], words.bounds[index + 1])
        offsets = np.append(
            words.starts[word_slice] - words.text_starts[index], len(texts[index])
        )
        segments = [texts[index][: offsets[0]]] + [
            texts[index][offsets[start] : offsets[start + count]]
            for start, count in zip(*find_runs(is_removed[word_slice]))
            if not is_removed[word_slice][start]
        ]
        texts[index] = b"".join(segments)
    return texts


def _remove_shard_repeats(width: int, lot: Shard) -> pa.Table:
    words = TokenizedTexts(lot.rows["text"])
    starts = words.window_starts(width)
    source_ids = lot.replies_to(
        _fingerprint_windows(lot, words, starts, width), _MAX_DOC_ID
    )
    is_repeat = source_ids < _get_doc_ids(lot)[words.owners[starts]]
    is_removed = window_coverage_mask(starts[is_repeat], width, len(words))
    is_null = lot.rows["text"].is_null().to_numpy()
    return pa.table(
        {
            "doc_id": lot.rows["doc_id"],
            "text": pa.array(
                _remove_words(words, is_removed), pa.binary(), mask=is_null
            ).view(pa.string()),
            "n_words": words.counts,
            "n_removed": np.bincount(
                words.owners[is_removed], minlength=len(words.counts)
            ),
            "repeats": _merge_consecutive_windows(
                words, starts[is_repeat], source_ids[is_repeat], width
            ),
            "crowd": lot.rows["crowd"],
        }
    )


def _deduplicate_passages(width: int, texts: DataFrame) -> DataFrame:
    block_size = (width + 1) // 2
    shards = ShardedTable(texts)
    anchors = shards.exchange(
        partial(_emit_probes, block_size), _find_anchors, (np.uint32, np.uint8)
    )
    extend_fn = partial(_extend_matches, block_size, width)
    sources = shards.exchange(
        extend_fn, _find_source_docs, (np.uint64, np.int64), anchors
    )
    return shards.visit(partial(_remove_shard_repeats, width), _RESULT_SCHEMA, sources)


def remove_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Repeats are detected in
    the input, not in the text left after removal. Returns one row per input row: ``doc_id``, the
    remaining ``text`` with its original formatting, ``n_words``, ``n_removed`` and the ``repeats``,
    each with the document where it first occurs. Other columns are ignored.

    Null text stays null and has zero words. Repeats within a text, or between rows with the same
    ``doc_id``, are not removed. A null ``doc_id`` sorts last.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = docs.select(col("doc_id").cast("long"), "text")
    return apply_once_per_hot_key(texts, partial(_deduplicate_passages, min_words))

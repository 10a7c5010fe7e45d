"""Detect and remove documents that contain an exact or approximate copy of a benchmark item.

Texts are normalized to lowercase alphanumeric words, so matching ignores case, punctuation and
whitespace. Items are indexed in blocks of bounded size (see ``cgk``), and the documents are
scanned once per block without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from tutorprep.llm.cgk import LshIndex
from tutorprep.llm.words import TokenizedTexts, make_text_udf
from tutorprep.operators.rows import union_all
from tutorprep.workspace import stage

BLOCK_BYTES = 4 << 20

_ASCII_NON_ALNUM = bytes(byte for byte in range(128) if not bytes([byte]).isalnum())
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
_MATCH_FIELDS = ["item_id", "item_words", "edit_distance", "end_word"]


def _words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    return TokenizedTexts(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, _NON_ASCII_SYMBOL_PATTERN, " ")
        ),
        _ASCII_NON_ALNUM,
    )


def _search_index(index: LshIndex, items: pa.RecordBatch, texts: pa.Array) -> pa.Array:
    tokens = _words(texts)
    matches = np.array(list(index.matches(tokens.hashes, tokens.bounds)), np.int64)
    text_indices, item_indices, *metrics = matches.reshape(-1, 4).T
    match_structs = pa.StructArray.from_arrays(
        [*items.take(item_indices).columns, *metrics], _MATCH_FIELDS
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, range(len(texts) + 1)), match_structs
    )


def _build_block_match_columns(
    items: DataFrame, edit_rate: float, recall: float, block_bytes: int
) -> Iterator[Column]:
    """Yield one array column per block of items, listing the matches in each row's ``text``."""
    if not 0 <= edit_rate < 1:
        raise ValueError("edit_rate must lie in [0, 1)")
    text = make_valid_utf8("text")
    items = items.select("item_id", text.alias("text")).dropna(subset="text").distinct()
    items = stage(items, "items")
    field_types = [items.dtypes[0][1], "long", "long", "long"]
    schema = (
        f"array<struct<{', '.join(map('{}: {}'.format, _MATCH_FIELDS, field_types))}>>"
    )
    total_bytes = items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_id in range(n_blocks):
        block = items.filter(
            pmod(xxhash64(*items.columns), lit(n_blocks)) == block_id
        ).toArrow()
        tokens = _words(block["text"])
        index = LshIndex(tokens.hashes, tokens.counts, edit_rate, recall)
        item_metadata = pa.record_batch(
            {"id": block["item_id"].combine_chunks(), "words": tokens.counts}
        )
        yield make_text_udf(partial(_search_index, index, item_metadata), schema)(text)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    edit_rate: float = 0.2,
    recall: float = 0.99,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    A document matches an item if it contains a passage within ``edit_rate`` word insertions,
    deletions or substitutions per word of the item. Every match is verified. The output columns are
    ``doc_id``, ``item_id``, ``item_words``, ``edit_distance`` and ``end_word`` (the word offset at
    which the passage ends). The search is repeated enough times to reach ``recall`` for passages
    with the maximum number of edits at random positions; recall is higher for closer matches.

    Items shorter than five words never match, since they can occur in any text by chance. Null
    texts never match either. Duplicate documents produce duplicate matches, while items are
    deduplicated. Null ids are passed through and other columns are ignored. About ``block_bytes``
    of items are indexed at a time.
    """
    return union_all(
        stage(docs.select("doc_id", inline(matches)), "matches")
        for matches in _build_block_match_columns(items, edit_rate, recall, block_bytes)
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    edit_rate: float = 0.2,
    recall: float = 0.99,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows whose text matches no benchmark item, unchanged. ``doc_id`` is not used."""
    for block_id, matches in enumerate(
        _build_block_match_columns(items, edit_rate, recall, block_bytes)
    ):
        # Stage between blocks so that a task never holds more than one index in memory.
        docs = (stage(docs, "documents") if block_id else docs).filter(
            size(matches) == 0
        )
    return docs

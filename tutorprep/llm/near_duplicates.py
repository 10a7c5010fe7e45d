"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Deduplicate identical texts.
2. Count the PartEnum signatures of all texts, and keep the rarest ones for each text.
3. For each signature, select its most typical text as the *pivot*. Texts that share a pivot under
   any signature form its *cell*, so a pair with many common signatures is not compared repeatedly.
4. Split each cell into blocks of bounded size, and verify each block together with the pivot. Only
   texts left unconnected to the pivot are then compared with the other blocks. A huge group of
   near-duplicates therefore takes work linear in its size, and no group is left split.

Texts are tokenized on ASCII whitespace, with A to Z lowercased. Shingles are compared by their
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tutorprep.llm.arrays import find_runs
from tutorprep.llm.lots import BucketedKeys, Shard, ShardedTable
from tutorprep.llm.partenum import Signatures, build_shingle_sets
from tutorprep.llm.staging import materialize_with_cleanup, materialize
from tutorprep.llm.words import iter_text_slices
from tutorprep.operators.components import find_connected_components
from tutorprep.operators.joins import lookup

BLOCK_SHINGLES = 250_000

# Every text counts as at least this many shingles, which also bounds the number of texts per block.
_PER_TEXT_OVERHEAD = 500
_MAX_MATRIX_CELLS = 4_000_000
_EDGES_PER_BATCH = 50_000
_TILE_KEYS = ["pivot", "block", "other_block"]
_EDGE_COLUMNS = ["pivot", "root", "text_id", "partner_id"]


def _count_signatures(
    width: int, threshold: Fraction, lot: Shard
) -> tuple[BucketedKeys, np.ndarray]:
    signatures = Signatures(build_shingle_sets(lot.rows["text"], width), threshold)
    sorted_values = np.sort(signatures.values, axis=None)
    starts, counts = find_runs(sorted_values)
    # Capping is safe: the counts only order the signatures, and any order gives the same result.
    return lot.keys(sorted_values[starts]), np.minimum(counts, np.iinfo(np.uint8).max)


def _sum_signature_counts(counts: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    totals = np.repeat(np.add.reduceat(counts, starts, dtype=np.int64), lengths)
    return totals > 1, totals


def _select_rarest_signatures(width: int, threshold: Fraction, lot: Shard) -> pa.Table:
    """Select the rarest signatures of each text.

    Most texts retain no signature and so cannot match another; their ``text`` is set to null.
    """
    signatures = Signatures(build_shingle_sets(lot.rows["text"], width), threshold)
    frequencies = lot.replies_to(lot.keys(signatures.values.ravel()), 1)
    row_indices, values, scores = signatures.rarest(frequencies)
    order = np.argsort(row_indices, kind="stable")
    offsets = np.searchsorted(row_indices[order], np.arange(lot.rows.num_rows + 1))
    typicality = np.zeros(lot.rows.num_rows)
    np.maximum.at(typicality, row_indices, scores)
    return pa.table(
        {
            "text_id": lot.rows["text_id"],
            "n_shingles": signatures.sizes,
            "typicality": typicality,
            "signatures": pa.ListArray.from_arrays(
                offsets, values[order].view(np.int64)
            ),
            "text": pc.if_else(np.diff(offsets) > 0, lot.rows["text"], None),
        }
    )


def compute_jaccard_adjacency(
    sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the set pairs whose Jaccard similarity is at least ``threshold``.

    Intersection sizes are computed by multiplying the incidence matrix by its transpose in chunks.
    """
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    _, counts = find_runs(elements[order])
    rows = np.repeat(np.arange(len(sets)), sizes)[order[np.repeat(counts > 1, counts)]]
    shared_counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(shared_counts)), shared_counts)

    overlap = np.zeros((len(sets), len(sets)), np.int64)
    chunk_size = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, len(shared_counts), chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, len(shared_counts) - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return (
        overlap * threshold.denominator
        >= (sizes[:, None] + sizes - overlap) * threshold.numerator
    )


def _iter_spanning_edges(similar: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield the edges of a breadth-first spanning forest as ``(root, child, parent)``."""
    unvisited = np.ones(len(similar), bool)
    for root in np.flatnonzero(similar.any(axis=1)).tolist():
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        for node in frontier:
            neighbors = np.flatnonzero(similar[node] & unvisited).tolist()
            unvisited[neighbors] = False
            frontier.extend(neighbors)
            yield from ((root, neighbor, node) for neighbor in neighbors)


def _iter_all_edges(similar: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield every edge. None has the pivot as its root, so no text skips cross-block comparison."""
    return (
        (node, node, neighbor)
        for node, neighbor in np.argwhere(np.tril(similar, -1)).tolist()
    )


def _verify_tiles(
    width: int, threshold: Fraction, choose: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows():
        for batch in batches:
            tile_keys = zip(*(batch[name].to_pylist() for name in _TILE_KEYS))
            sets = chain.from_iterable(
                build_shingle_sets(chunk, width)
                for chunk in iter_text_slices(batch["text"])
            )
            yield from zip(tile_keys, batch["text_id"].to_pylist(), sets)

    def to_record_batch(edges: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, len(_EDGE_COLUMNS)).T),
            _EDGE_COLUMNS,
        )

    edges = []
    for (pivot, *_), tile in groupby(iter_rows(), itemgetter(0)):
        sets = {text_id: elements for _, text_id, elements in tile}
        ids = sorted(sets, key=lambda text_id: (text_id != pivot, text_id))
        adjacency = compute_jaccard_adjacency(
            [sets[text_id] for text_id in ids], threshold
        )
        edges.extend(
            (pivot, ids[root], ids[src], ids[dst])
            for root, src, dst in choose(adjacency)
        )
        if len(edges) >= _EDGES_PER_BATCH:
            yield to_record_batch(edges)
            edges = []
    yield to_record_batch(edges)


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _explode_block_indices(count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1))


class _SimilaritySelfJoin:
    """The materialized stages of a single Jaccard self-join."""

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, block_shingles: int
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]"
            )
        self._similarity = (width, Fraction(threshold).limit_denominator(10_000))
        self._block_shingles = block_shingles
        distinct_texts = docs.groupBy(coalesce("text", lit("")).alias("text"))
        distinct_texts = distinct_texts.agg(F.min("doc_id").alias("first_id"))
        key_columns = {
            "text_id": monotonically_increasing_id(),
            "digest": _text_digest(),
        }
        self.texts = materialize(distinct_texts.withColumns(key_columns), "texts")

        shards = ShardedTable(self.texts.select("text_id", "text"))
        count_signatures = partial(_count_signatures, *self._similarity)
        signatures = shards.visit(
            partial(_select_rarest_signatures, *self._similarity),
            "text_id long, n_shingles long, typicality double, signatures array<long>, text string",
            shards.exchange(
                count_signatures, _sum_signature_counts, (np.uint32, np.uint8)
            ),
        )
        self._signed = materialize(signatures, "signatures")

    def _cells(self) -> DataFrame:
        """Return the members of every cell, excluding its pivot."""
        postings = self._signed.withColumn("signature", explode("signatures"))
        pivots = postings.groupBy("signature").agg(
            F.max(struct("typicality", "text_id"))["text_id"].alias("pivot"),
            count("*").alias("n_holders"),
        )
        members = lookup(
            postings, pivots.filter(col("n_holders") > 1), ["signature"], "inner"
        )
        members = members.filter(col("text_id") != col("pivot"))
        return materialize(
            members.select("pivot", "text_id", "n_shingles").distinct(), "cells"
        )

    def _in_blocks(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the members with their assigned ``block``, and each cell's ``n_blocks``."""
        cell_size = F.sum(greatest("n_shingles", lit(_PER_TEXT_OVERHEAD)))
        n_blocks = least(ceil(cell_size / self._block_shingles), count("*"))
        cells = members.groupBy("pivot").agg(n_blocks.alias("n_blocks"))
        block = pmod(xxhash64("text_id"), "n_blocks")
        return (
            lookup(members, cells, ["pivot"], "inner").withColumn("block", block),
            cells,
        )

    def _verify(self, assignments: DataFrame, choose: Callable) -> DataFrame:
        candidates = self._signed.select("text_id", "text").dropna()
        tiles = lookup(assignments, candidates, ["text_id"], "inner")
        tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
        verify = partial(_verify_tiles, *self._similarity, choose)
        schema = ", ".join(f"{name} long" for name in _EDGE_COLUMNS)
        return materialize(tiles.mapInArrow(verify, schema), "links")

    def links(self, choose: Callable) -> DataFrame:
        """Return verified edges between distinct texts.

        ``choose`` selects the edges from each tile's adjacency matrix.
        """
        members, cells = self._in_blocks(self._cells())
        assignment_cols = ["pivot", "text_id", "block"]
        pivots = cells.select(
            "pivot", col("pivot").alias("text_id"), _explode_block_indices("n_blocks")
        )
        assignments = (
            members.select(assignment_cols)
            .union(pivots)
            .withColumn("other_block", col("block"))
        )
        intra_block_edges = self._verify(assignments, choose)

        connected = intra_block_edges.filter(col("root") == col("pivot")).select(
            "pivot", "text_id"
        )
        split_members = members.filter(col("n_blocks") > 1)
        unmatched = materialize(
            lookup(split_members, connected, ["pivot", "text_id"], "left_anti"),
            "strays",
        )
        if unmatched.isEmpty():
            return intra_block_edges
        unmatched, unmatched_cells = self._in_blocks(
            unmatched.withColumnRenamed("n_blocks", "n_others")
        )
        candidates = lookup(
            split_members.select(assignment_cols), unmatched_cells, ["pivot"], "inner"
        )
        assignments = unmatched.select(
            *assignment_cols, _explode_block_indices("n_others").alias("other_block")
        ).union(
            candidates.select(
                "pivot", "text_id", _explode_block_indices("n_blocks"), "block"
            )
        )
        return intra_block_edges.union(self._verify(assignments, choose))

    def groups(self, docs: DataFrame) -> DataFrame:
        roots = find_connected_components(
            self.links(_iter_spanning_edges), "text_id", "partner_id"
        )
        sizes = self._signed.select("text_id", "n_shingles")
        texts = self.texts.drop("text").join(sizes, "text_id")
        texts = texts.join(roots.toDF("text_id", "root"), "text_id", "left")
        texts = materialize(
            texts.withColumn("root", coalesce("root", "text_id")), "roots"
        )
        component_ids = texts.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        rows = docs.select("doc_id", _text_digest().alias("digest"))
        rows = lookup(
            rows, lookup(texts, component_ids, ["root"], "inner"), ["digest"], "inner"
        )
        component = expr("if(n_shingles > 0, component_id, doc_id)")
        return rows.select(
            "doc_id", "n_shingles", component.alias("component_id"), "digest"
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents whose ``width``-word shingle sets meet a Jaccard similarity ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` in its connected component) and the text's SHA-256 ``digest``. Other columns are
    ignored. ``block_shingles`` sets the verification block size and does not affect the result.

    A text with fewer than ``width`` words forms a single shingle. A null or blank text has no
    shingles and matches nothing. Rows are compared by text, even if they share a ``doc_id``, and
    ``component_id`` is null only if every ``doc_id`` in the component is null.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        "near-duplicates",
        lambda: _SimilaritySelfJoin(docs, width, threshold, block_shingles).groups(
            docs
        ),
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return every pair of similar, non-identical texts as ``doc_id`` and the larger ``partner_id``.

    Rows with the same text are represented by their smallest ``doc_id``. The output is quadratic in
    the size of a near-duplicate group, unlike that of ``find_near_duplicate_groups``.
    """

    def build_pairs() -> DataFrame:
        self_join = _SimilaritySelfJoin(docs, width, threshold, block_shingles)
        edges = self_join.links(_iter_all_edges)
        ids = self_join.texts.select("text_id", "first_id")
        edges = lookup(edges, ids, ["text_id"], "inner")
        edges = lookup(
            edges, ids.toDF("partner_id", "other_id"), ["partner_id"], "inner"
        )
        id_cols = ("first_id", "other_id")
        pairs = edges.select(least(*id_cols), greatest(*id_cols))
        return pairs.toDF("doc_id", "partner_id").distinct()

    return materialize_with_cleanup(docs.sparkSession, "similar-pairs", build_pairs)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group, preserving all columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated.
    """
    groups = find_near_duplicate_groups(docs, width, threshold)
    key = struct("doc_id", "digest").alias("key")
    canonical_keys = groups.filter(
        col("doc_id").eqNullSafe(col("component_id"))
    ).select(key)
    rows = docs.select(
        "doc_id", _text_digest().alias("digest"), struct("*").alias("row")
    )
    rows = rows.select(key, "row").dropDuplicates(["key"])
    return rows.join(canonical_keys.distinct(), "key").select("row.*")

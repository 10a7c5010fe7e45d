"""Pack document pieces into as few training sequences as possible, without splitting them.

Spark builds a histogram of piece lengths and ranks the pieces. Bin packing is solved on that
histogram, which has at most ``capacity`` entries, and joined back as rank ranges. The whole corpus
is thus packed as a single problem, and no space is wasted at partition boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)

from tutorprep.llm.bin_packing import pack_histogram
from tutorprep.operators.ordering import with_row_id
from tutorprep.sources.tables import create_small_df
from tutorprep.workspace import stage

_RANK_RANGE_SCHEMA = "length long, first_rank long, end_rank long, each long, first_sequence long, first_at long"


def _iter_rank_ranges(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks assigned to each length in each packing pattern."""
    lengths = sorted(histogram)
    next_rank = dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=0)))
    sequence_id = 0
    for pattern, n_sequences in pack_histogram(histogram, capacity):
        offset = 0
        for length, pieces_per_sequence in pattern:
            first_rank = next_rank[length]
            next_rank[length] += pieces_per_sequence * n_sequences
            yield length, first_rank, next_rank[
                length
            ], pieces_per_sequence, sequence_id, offset
            offset += pieces_per_sequence * length
        sequence_id += n_sequences


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Rows need ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. All columns are preserved, except that existing ``sequence_id`` and ``offset``
    columns are overwritten. Pieces of equal length are placed in ID order, and duplicate rows are
    placed separately.
    """
    sort_keys = [
        "length",
        "doc_id",
        "piece",
        monotonically_increasing_id().alias("serial"),
    ]
    passthrough = pieces.drop("sequence_id", "offset")
    rows = stage(passthrough.select(*sort_keys, struct("*").alias("row")), "pieces")
    histogram = dict(rows.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    # Safe to broadcast: each length adds at most three patterns, so capacity bounds the table size.
    rank_ranges = broadcast(
        create_small_df(
            pieces.sparkSession,
            _iter_rank_ranges(histogram, capacity),
            _RANK_RANGE_SCHEMA,
        )
    )
    keys = rows.drop("row")
    ranked = with_row_id(keys, keys.columns, "rank").join(rank_ranges, "length")
    placements = ranked.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "serial",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_at + (rank - first_rank) % each * length AS offset",
    )
    return rows.join(placements, "serial").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` and the boundaries in ``pieces``."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = aggregate("parts.ids", lit(b""), lambda acc, part_ids: concat(acc, part_ids))
    boundaries = transform("parts", lambda part: part.dropFields("ids"))
    return sequences.select("sequence_id", ids.alias("ids"), boundaries.alias("pieces"))

"""Partition documents into byte-balanced shards using a k-d tree over their metadata.

Each tree node owns a range of shard ids. All nodes in a level are split in one pass, each along its
widest dimension at the exact weighted median: rows are range-partitioned and sorted, per-partition
sums locate the partition containing the median, and only that partition is scanned. The text column
is read once and never shuffled. Only native Spark expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    crc32,
    element_at,
    floor,
    length,
    lit,
    log1p,
    monotonically_increasing_id,
    octet_length,
    replace,
    spark_partition_id,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tutorprep.llm.staging import materialize_with_cleanup, materialize
from tutorprep.operators.joins import flag_keys, lookup
from tutorprep.operators.ordering import sort_rows, with_row_id

# Capped because the node tables, with up to one row per shard, are broadcast.
MAX_SHARDS = 1_000_000

# Fraction of a shard that a group of identical texts may fill before it is split up.
_MAX_UNSPLIT_GROUP_FRACTION = 0.01


def default_text_dimensions() -> list[Column]:
    """Return dimensions available for any text: size, mean line length and bytes per character.

    The first two are log-scaled. Bytes per character distinguishes writing systems.
    """
    size = octet_length("text")
    n_lines = size - octet_length(replace("text", lit("\n"))) + 1
    return [log1p(size), log1p(size / n_lines), try_divide(size, length("text"))]


def _dimension_ranges(n_dimensions: int) -> Column:
    axes = [col("point")[axis] for axis in range(n_dimensions)]
    return array(*(F.max(axis) - F.min(axis) for axis in axes))


def _split_level(units_df: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Assign each unit to a child of its node, where a node covers ``span`` shards starting at ``shard``."""
    left_span = floor(col("span") / 2).cast("int")
    widths = zip_with(
        _dimension_ranges(len(scales)),
        lit(list(scales)),
        lambda width, scale: width / scale,
    )
    nodes_df = units_df.groupBy("shard").agg(widths.alias("widths"))
    widest_axis = array_position("widths", array_max("widths")).cast("int")
    with_axis_df = units_df.join(
        broadcast(nodes_df.select("shard", widest_axis.alias("axis"))), "shard"
    )
    sort_cols = ["shard", "value", "group", "unit"]
    sorted_df = sort_rows(
        with_axis_df.withColumn("value", element_at("point", col("axis"))), sort_cols
    )
    sorted_df = sorted_df.withColumn("range", spark_partition_id())

    node_window = Window.partitionBy("shard")
    ranges_df = sorted_df.groupBy("shard", "span", "range").agg(
        F.sum("weight").alias("within")
    )
    ranges_df = ranges_df.select(
        "shard",
        "range",
        "within",
        (F.sum("within").over(node_window) / col("span") * left_span).alias("median"),
        (F.sum("within").over(node_window.orderBy("range")) - col("within")).alias(
            "before"
        ),
    )
    joined_df = sorted_df.join(broadcast(ranges_df), ["shard", "range"])
    median_offset = col("median") - col("before")
    contains_median = (median_offset > 0) & (median_offset < col("within"))
    unit_midpoint = (
        F.sum("weight").over(node_window.orderBy(sort_cols)) - col("weight") / 2
    )
    unsplit_df = joined_df.filter(~contains_median).withColumn(
        "is_low", median_offset > 0
    )
    split_df = joined_df.filter(contains_median).withColumn(
        "is_low", unit_midpoint < median_offset
    )
    child_cols = {
        "shard": col("shard") + when(col("is_low"), 0).otherwise(left_span),
        "span": when(col("is_low"), left_span).otherwise(col("span") - left_span),
    }
    return materialize(
        unsplit_df.union(split_df).withColumns(child_cols).select(units_df.columns),
        "kd-level",
    )


def _split_oversized_units(
    df: DataFrame, split_col: str, max_bytes: float
) -> DataFrame:
    """Split units larger than ``max_bytes`` by ``split_col``. Rows in the same ``unit`` share a shard."""
    weights_df = df.groupBy("unit").agg(F.sum("size").alias("weight"))
    oversized_df = materialize(weights_df.filter(col("weight") > max_bytes), "kd-heavy")
    unit_key = xxhash64("unit", when(col("is_heavy"), col(split_col)))
    return (
        flag_keys(df, "unit", oversized_df, "is_heavy")
        .withColumn("unit", unit_key)
        .drop("is_heavy")
    )


def _assign_shard_slots(
    docs: DataFrame,
    dimensions: Sequence[Column],
    n_shards: int | None,
    target_bytes: int,
) -> DataFrame:
    text_bytes = coalesce("text", lit("")).cast("binary")
    coordinates = [dimension.cast("double") for dimension in dimensions]
    point = transform(
        array(*coordinates), lambda x: when(F.abs(x) < math.inf, x).otherwise(0.0)
    )
    rows_df = docs.select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        point.alias("point"),
        xxhash64(text_bytes).alias("group"),
        monotonically_increasing_id().alias("serial"),
    )
    rows_df = materialize(
        rows_df.withColumn("group", xxhash64("group", "point")), "kd-rows"
    )
    total_size, max_size, widths = rows_df.agg(
        F.sum("size"), F.max("size"), _dimension_ranges(len(coordinates))
    ).first()
    n_shards = n_shards or max(math.ceil((total_size or 0) / target_bytes), 1)
    if not 0 < n_shards <= MAX_SHARDS:
        raise ValueError(
            f"{n_shards} shards are asked for; there can be 1 to {MAX_SHARDS}"
        )

    max_unit_bytes = max(
        max_size or 0, (total_size or 0) / n_shards * _MAX_UNSPLIT_GROUP_FRACTION
    )
    rows_df = rows_df.withColumn("unit", col("group"))
    for split_col in ("doc_id", "serial"):
        rows_df = _split_oversized_units(rows_df, split_col, max_unit_bytes)
    units_df = rows_df.groupBy("group", "unit", "point").agg(
        F.sum("size").alias("weight")
    )
    units_df = materialize(
        units_df.withColumns({"shard": lit(0), "span": lit(n_shards)}), "kd-level"
    )
    for _ in range((n_shards - 1).bit_length()):
        units_df = _split_level(units_df, [width or 1.0 for width in widths])

    assigned_df = lookup(rows_df, units_df.select("unit", "shard"), ["unit"], "inner")
    assigned_df = materialize(
        assigned_df.select("doc_id", "size", "text_crc32", "point", "shard"),
        "kd-leaves",
    )
    ranked_df = with_row_id(assigned_df, ["shard", "doc_id", "text_crc32"], "rank")
    offsets_df = ranked_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    ranked_df = ranked_df.join(broadcast(offsets_df), "shard")
    return ranked_df.select(
        *assigned_df.columns, (col("rank") - col("first_rank")).alias("slot")
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column] | None = None,
    target_bytes: int = 1 << 30,
    n_shards: int | None = None,
) -> DataFrame:
    """Partition documents into shards of about ``target_bytes`` each, or into ``n_shards`` if given.

    ``dimensions`` are numeric expressions over ``docs`` and default to ``default_text_dimensions()``.
    A node's range in each dimension is normalized by that of the whole table. Null, NaN and infinity
    are treated as 0.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 byte length plus 1, treating null as
    empty), ``text_crc32``, ``point`` (the dimension values), ``shard`` and ``slot`` (a contiguous
    0-based index within the shard, ordered by ``doc_id``). Other columns are ignored.

    Identical texts with identical metadata share a shard unless their total size exceeds both the
    largest document and 1% of a shard. Such groups are split by ``doc_id``, and then by row if a
    single ``doc_id`` is still too large. Other ties are broken by a hash of the text. Some shards
    may be empty if there are very few documents.
    """
    resolved_dimensions = dimensions or default_text_dimensions()
    return materialize_with_cleanup(
        docs.sparkSession,
        "shards",
        lambda: _assign_shard_slots(docs, resolved_dimensions, n_shards, target_bytes),
    )

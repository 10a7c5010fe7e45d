"""Global sorting and row numbering."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tutorprep.functions.names import named
from tutorprep.session import shuffle_partitions
from tutorprep.workspace import stage_in_order

# Part files are numbered with five digits, so more than this many would not sort by name.
MAX_PARTITIONS = 100_000

# monotonically_increasing_id() stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort in ascending order with nulls last, and materialize the result.

    Rows are range-partitioned on the full sort key, so a skewed leading key spreads across tasks.
    Filters, projections and writes of the result preserve its order without sorting again.
    """
    sort_cols = [named(name).asc_nulls_last() for name in order_by]
    if shuffle_partitions(df.sparkSession) > MAX_PARTITIONS:
        return stage_in_order(
            df.repartitionByRange(MAX_PARTITIONS, *sort_cols).sortWithinPartitions(
                *sort_cols
            )
        )
    return stage_in_order(df.orderBy(*sort_cols))


def with_row_id(
    df: DataFrame, order_by: Sequence[str], id_col: str = "row_id"
) -> DataFrame:
    """Sort the rows and add consecutive IDs from 0, collecting only one count per partition."""
    sorted_df = sort_rows(df, order_by)
    partition_sizes = dict(sorted_df.groupBy(spark_partition_id()).count().collect())
    ordered_sizes = (
        partition_sizes.get(partition, 0)
        for partition in range(max(partition_sizes, default=0))
    )
    partition_offsets = from_json(
        lit(str(list(accumulate(ordered_sizes, initial=0)))), "array<bigint>"
    )
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return sorted_df.withColumn(
        id_col, get(partition_offsets, spark_partition_id()) + row_offset
    )

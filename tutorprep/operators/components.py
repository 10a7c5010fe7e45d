"""Connected components of a graph of any size and diameter.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations is polylogarithmic in the
length of the longest path, and the edge count never grows. Neighbours are only aggregated or
joined, never collected into a list, so nodes of very high degree are handled safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tutorprep.functions.names import named
from tutorprep.operators.joins import lookup
from tutorprep.operators.rows import drop_null_rows
from tutorprep.workspace import stage


def _orient_edges(df: DataFrame, high_col: str, low_col: str) -> DataFrame:
    """Select edges directed from the larger node, ``high``, to the smaller node, ``low``."""
    return df.select(col(high_col).alias("high"), col(low_col).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    rewired = lookup(edges, min_neighbours, ["low"]).withColumn(
        "least", coalesce("least", "low")
    )
    return _orient_edges(rewired, "high", "least")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    rewired = lookup(edges, min_neighbours, ["high"], "inner").withColumn("node", node)
    return _orient_edges(rewired, "node", "least").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("hangs", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), count("*").alias("degree")
    )
    return degrees.filter((col("hangs") == 1) & (col("degree") > 1)).isEmpty()


def find_connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root node (``high``) to its root (``low``), its component's smallest node."""
    endpoints = named(src_col), named(dst_col)
    edges = df.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = stage(edges.filter(col("high") != col("low")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)), "edges")
    return edges


def group_linked_members(df: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Group members that are transitively connected by shared, non-null ``link_col`` values.

    Returns one row per non-null member, with ``group_id`` (the group's smallest member) and
    ``group_size``.
    """
    pairs = df.select(named(member_col).alias("high"), named(link_col).alias("link"))
    pairs = stage(drop_null_rows(pairs, ["high"]).distinct(), "links")
    link_stats = pairs.groupBy("link").agg(
        F.min("high").alias("low"), count("*").alias("n_members")
    )
    star_edges = lookup(
        pairs, link_stats.filter(col("n_members") > 1), ["link"], "inner"
    )
    components = find_connected_components(star_edges, "high", "low")

    members = lookup(pairs.select("high").distinct(), components, ["high"])
    sizes = components.groupBy("low").agg((count("*") + 1).alias("group_size"))
    return lookup(
        members.withColumn("low", coalesce("low", "high")), sizes, ["low"]
    ).select(
        col("high").alias(member_col),
        col("low").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )

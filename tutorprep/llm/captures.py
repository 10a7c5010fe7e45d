"""Assemble WARC records into one nested row per capture.

A crawler writes each fetch as a response, a request and optional metadata, linked by their
``WARC-Concurrent-To`` headers. The link direction varies by crawler, and the records may be in
different files, so they are matched by joining on record IDs only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    pmod,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tutorprep.llm.staging import materialize
from tutorprep.operators.joins import lookup

MAIN_TYPES = ("response", "revisit", "resource")
AUXILIARY_TYPES = ("request", "metadata")
RECORDS_PER_ROW = 1000


def _get_unambiguous_ids(members: DataFrame) -> DataFrame:
    """Return the IDs that resolve to a single capture, to avoid a many-to-many join."""
    self_id = F.max(when(col("capture_id") == col("to"), col("to")))
    unique_id = when(F.min("capture_id") == F.max("capture_id"), F.min("capture_id"))
    return (
        members.groupBy("to")
        .agg(coalesce(self_id, unique_id).alias("capture_id"))
        .dropna()
    )


def _map_records_to_captures(records: DataFrame) -> DataFrame:
    """Map each ``record_id`` to the ``capture_id`` of the main records it is linked to."""
    record_id = col("record_id")
    is_main = col("record_type").isin(*MAIN_TYPES)
    member_ids = array_append(coalesce("concurrent_to", array()), record_id)
    direct = records.filter(is_main).select(record_id, explode(member_ids))
    direct = direct.toDF("capture_id", "to")
    links = records.filter(~is_main).select(
        record_id, explode("concurrent_to").alias("to")
    )

    def find_referrers(members: DataFrame) -> DataFrame:
        joined = lookup(links, _get_unambiguous_ids(members), ["to"], "inner")
        return joined.select("capture_id", col("record_id").alias("to"))

    one_hop = find_referrers(direct)
    return (
        direct.union(one_hop)
        .union(find_referrers(one_hop))
        .distinct()
        .toDF("capture_id", "record_id")
    )


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Group the output of ``read_warc`` into one row per response, revisit or resource.

    Each row has a ``capture_id``, the main record as ``response``, and arrays of related
    ``requests`` and ``metadata``. These are the records the main record references, plus those that
    reference it or them within two hops. Links through a record shared by several captures are not
    followed. Each record is a struct of all input columns, so drop ``payload`` first if it is not
    needed.

    A capture with more than ``records_per_row`` records is split into rows of about that size,
    numbered by ``part``. The response is always in part 0, the only part of a smaller capture.

    An orphaned request or metadata record becomes a capture with a null ``response``. Records are
    deduplicated by ID. Records of other types or without an ID are dropped.
    """
    is_supported = col("record_type").isin(*MAIN_TYPES, *AUXILIARY_TYPES)
    records = materialize(
        records.filter(is_supported & col("record_id").isNotNull()), "records"
    )
    memberships = materialize(_map_records_to_captures(records), "memberships")
    n_parts = ceil(count("*") / records_per_row).alias("n_parts")
    oversized = materialize(
        memberships.groupBy("capture_id").agg(n_parts).filter("n_parts > 1"), "crowded"
    )

    nested = records.select("record_id", struct("*").alias("record"))
    deduplicated = nested.groupBy("record_id").agg(first("record").alias("record"))
    members = lookup(
        deduplicated, lookup(memberships, oversized, ["capture_id"]), ["record_id"]
    )
    capture_id = coalesce("capture_id", "record_id")
    is_auxiliary = col("record.record_type").isin(*AUXILIARY_TYPES)
    part = zeroifnull(when(is_auxiliary, pmod(xxhash64("record_id"), "n_parts")))
    captures = (
        members.filter(is_auxiliary | (capture_id == col("record_id")))
        .groupBy(capture_id.alias("capture_id"), part.alias("part"))
        .agg(collect_list("record").alias("records"))
    )

    def compare_ids(left: Column, right: Column) -> Column:
        left_id = left["record_id"]
        right_id = right["record_id"]
        return (left_id > right_id).cast("int") - (left_id < right_id).cast("int")

    def filter_by_type(*types: str) -> Column:
        return array_sort(
            F.filter("records", lambda record: record["record_type"].isin(*types)),
            compare_ids,
        )

    return captures.select(
        "capture_id",
        "part",
        get(filter_by_type(*MAIN_TYPES), 0).alias("response"),
        filter_by_type("request").alias("requests"),
        filter_by_type("metadata").alias("metadata"),
    )


def resolve_archived_pages(captures: DataFrame) -> DataFrame:
    """List the captures produced by ``build_page_records``, resolving revisits to their originals.

    Returns ``page_id``, the full payload's ``payload_bytes`` and ``payload_digest``,
    ``record_type``, ``refers_to`` (the page whose response holds a revisit's payload), ``url`` and
    ``n_requests``. A revisit's resolved columns are null if its original response is missing.
    """
    raw_page_id = regexp_extract(
        array_join("metadata.head", "\n"), r"(?m)^page-id: (-?[0-9]+)", 1
    )
    pages = captures.filter(col("response").isNotNull()).select(
        "capture_id",
        raw_page_id.try_cast("long").alias("page_id"),
        struct("response.payload_bytes", "response.payload_digest").alias("payload"),
        "response.record_type",
        "response.refers_to",
        col("response.target_uri").alias("url"),
        size("requests").alias("n_requests"),
    )
    pages = materialize(pages, "pages")
    is_revisit = col("record_type") == "revisit"
    non_revisits = pages.filter(~is_revisit)
    originals = non_revisits.select("capture_id", "page_id", "payload").toDF(
        "refers_to", "first", "payload"
    )
    revisits = lookup(
        pages.filter(is_revisit).drop("payload"), originals, ["refers_to"]
    )
    refers_to = col("first").alias("refers_to")
    return revisits.unionByName(non_revisits, allowMissingColumns=True).select(
        "page_id", "payload.*", "record_type", refers_to, "url", "n_requests"
    )

"""Native Spark expressions for finding and masking text spans, scaling to many spans per text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    expr,
    get,
    greatest,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

CONTEXT_CHARS = 32


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so Spark does not recompute it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of non-negative numbers, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    strides = expr(f"array({', '.join(str(1 << bit) for bit in range(31))})")
    return bind(
        values,
        lambda arr: aggregate(
            F.filter(strides, lambda s: s < size(arr)), arr, scan_step
        ),
    )


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has ``value``, ``end`` (code point offset), ``end_byte`` (byte offset), ``before`` (up
    to ``CONTEXT_CHARS`` preceding characters) and ``after`` (up to two following characters). The
    context does not extend into adjacent matches.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            lengths = transform(
                values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
            )
            return prefix_scan(lengths, lambda a, b: a + b)

        return transform(
            zip_with(
                end_offsets(length), end_offsets(octet_length), lambda a, b: array(a, b)
            ),
            lambda end, i: struct(
                values[i].alias("value"),
                end[0].alias("end"),
                end[1].alias("end_byte"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(2)).alias("after"),
            ),
        )

    def matches_or_empty(values: Column) -> Column:
        match_structs = bind(
            split(text, pattern), lambda gaps: build_match_structs(values, gaps)
        )
        return when(size(values) > 0, match_structs).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), matches_or_empty)


def max_preceding_end(spans: Column, end_field: str) -> Column:
    """Return the maximum ``end_field`` of all preceding spans, for each span and for the end of the text."""
    return concat(
        array(lit(0)), prefix_scan(spans[end_field], lambda a, b: greatest(a, b))
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with ``[KIND]``. Overlapping spans share the first one's placeholder."""

    def apply_masks(text_bytes: Column, prev_ends: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            gap = substring(
                text_bytes, prev_ends[i] + 1, span["start_byte"] - prev_ends[i]
            )
            segment = concat(
                gap.cast("string"), lit("["), upper(span["kind"]), lit("]")
            )
            return when(span["start_byte"] >= prev_ends[i], segment)

        suffix = substring(
            text_bytes, element_at(prev_ends, -1) + 1, octet_length(text_bytes)
        )
        return concat(
            array_join(transform(spans, render_segment), ""), suffix.cast("string")
        )

    masked_text = bind(
        text.cast("binary"),
        lambda text_bytes: bind(
            max_preceding_end(spans, "end_byte"),
            lambda prev_ends: apply_masks(text_bytes, prev_ends),
        ),
    )
    return when(size(spans) > 0, masked_text).otherwise(text)

"""Split CSV files into records in parallel, even when quoted fields contain newlines.

Spark's multiline CSV reader assigns each file to a single task, regardless of size. This module
reads the files as plain text, in input splits. The quote state of each line, and then each split,
is computed for both possible initial states: outside quotes and inside quotes. A scan over each
file's splits then resolves the actual state. That step uses only line metadata; text is regrouped
only for headers and multiline records.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tutorprep.functions.csv_text import ends_inside_quotes, detect_separator
from tutorprep.functions.values import translate
from tutorprep.operators.joins import lookup, screen_rows
from tutorprep.workspace import stage

MAX_RECORD_BYTES_KEY = "spark.tutorprep.maxRecordBytes"
DEFAULT_MAX_RECORD_BYTES = 32 << 20

_LINE_KEYS = ("path", "split", "place")


class CsvRecords(NamedTuple):
    """Assembled CSV records, as DataFrames with ``path`` and ``record`` columns.

    ``headers`` includes each file's ``separator``; the others have sort keys ``split`` and ``place``.
    ``runaway`` has one row per line of any record over the size limit, e.g. after a truncated field.
    """

    headers: DataFrame
    body: DataFrame
    runaway: DataFrame


def read_lines(reader: DataFrameReader | DataStreamReader, directory: str) -> DataFrame:
    """Read files recursively, returning each ``line`` with its ``path`` and ``split`` offset."""
    return reader.text(directory, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )


def dispatch_on_separator(
    separators: Sequence[str], build_expr: Callable[[str], Column]
) -> Column:
    """Return the ``build_expr`` result for each row's ``separator``, defaulting to the first one."""
    default_sep, *other_seps = separators
    return translate(
        col("separator"),
        {sep: build_expr(sep) for sep in other_seps},
        build_expr(default_sep),
    )


def _stage_quote_states(lines: DataFrame, separators: Sequence[str]) -> DataFrame:
    """Stage each line with a stable ID (``place``) and its final quote state per initial state."""
    indexed_lines = lines.withColumn("place", monotonically_increasing_id())
    if len(separators) == 1:
        indexed_lines = indexed_lines.withColumn("separator", lit(separators[0]))
    else:
        separator = detect_separator(min_by("line", "place"), separators).alias(
            "separator"
        )
        file_separators = stage(
            indexed_lines.filter("split = 0").groupBy("path").agg(separator),
            "separators",
        )
        indexed_lines = lookup(indexed_lines, file_separators, ["path"], "inner")

    def ends_inside(starts_inside: bool) -> Column:
        return dispatch_on_separator(
            separators, lambda sep: ends_inside_quotes(col("line"), sep, starts_inside)
        )

    metadata_columns = {
        "size": octet_length("line"),
        "from_outside": ends_inside(False),
        "from_inside": ends_inside(True),
    }
    return stage(indexed_lines.withColumns(metadata_columns), "lines")


def _starts_in_quotes(window: WindowSpec, initial_state: bool) -> Column:
    """Return whether each line or split starts inside quotes, given the first one's state.

    A segment whose final state is independent of its initial state resets the quote state. After
    that, only the parity of the subsequent toggles matters.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    n_toggles = count_if("from_outside").over(preceding_rows)
    resets_state = col("from_outside") == col("from_inside")
    n_toggles_at_reset = F.max(when(resets_state, n_toggles)).over(preceding_rows)
    return (n_toggles - coalesce(n_toggles_at_reset, lit(-int(initial_state)))) % 2 == 1


def _ends_in_quotes(starts_inside: Column) -> Column:
    return when(starts_inside, col("from_inside")).otherwise(col("from_outside"))


def _parts(line_states: DataFrame) -> DataFrame:
    """Return metadata for the lines that belong to headers or multiline records.

    ``home`` holds the ``split`` and ``place`` of the record's first line, plus an ``is_header`` flag.
    """
    split_window = Window.partitionBy("path", "split").orderBy("place")
    is_file_start = (col("split") == 0) & (row_number().over(split_window) == 1)
    start_states = {
        "outside": _starts_in_quotes(split_window, False),
        "inside": _starts_in_quotes(split_window, True),
    }
    position = struct("split", "place", is_file_start.alias("is_header"))
    line_metadata = line_states.drop("line", "separator").withColumns(
        {**start_states, "here": position}
    )
    split_states = line_metadata.groupBy("path", "split").agg(
        *(
            max_by(_ends_in_quotes(col(name)), "place").alias(f"from_{name}")
            for name in start_states
        ),
        *(
            F.max(when(~col(name), col("here"))).alias(f"last_{name}")
            for name in start_states
        ),
    )

    def select_by_split_state(inside_col: str, outside_col: str) -> Column:
        return when(col("enters_inside"), col(inside_col)).otherwise(col(outside_col))

    file_window = Window.partitionBy("path").orderBy("split")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    resolved_splits = split_states.withColumn(
        "enters_inside", _starts_in_quotes(file_window, False)
    ).select(
        *("path", "split", "enters_inside"),
        F.max(select_by_split_state("last_inside", "last_outside"))
        .over(preceding_splits)
        .alias("begun"),
    )
    is_continuation = select_by_split_state("inside", "outside")
    position = col("here")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    record_start = coalesce(
        F.max(when(~is_continuation, position)).over(running_window), "begun"
    )
    return (
        line_metadata.join(resolved_splits, ["path", "split"])
        .filter(
            is_continuation | _ends_in_quotes(is_continuation) | position["is_header"]
        )
        .select(
            "place",
            "size",
            record_start.alias("home"),
            (~_ends_in_quotes(is_continuation)).alias("closes"),
        )
    )


def assemble_records(
    lines: DataFrame, separators: Sequence[str] = (",",)
) -> CsvRecords:
    """Assemble ``lines`` into records, detecting which of ``separators`` each file's header uses.

    An unterminated quote is closed at the end of its line, so it cannot consume the rest of the file.
    """
    if any(len(separator) != 1 for separator in separators):
        raise ValueError(f"A separator must be one character, unlike in {separators!r}")
    max_record_bytes = int(
        lines.sparkSession.conf.get(MAX_RECORD_BYTES_KEY, str(DEFAULT_MAX_RECORD_BYTES))
    )
    line_states = _stage_quote_states(lines, separators)
    parts = stage(_parts(line_states), "line-parts")
    error_type = when(~bool_or("closes"), "unclosed").when(
        F.sum("size") > max_record_bytes, "runaway"
    )
    malformed_records = parts.groupBy("home").agg(error_type.alias("fate")).dropna()
    flagged_parts = lookup(parts.select("place", "home"), malformed_records, ["home"])
    line_id_hash = xxhash64("place")
    candidate_lines, other_lines = screen_rows(
        line_states, line_id_hash, parts.select(line_id_hash)
    )
    part_lines = lookup(candidate_lines, flagged_parts, ["place"], "inner")

    record_start = col("home")
    is_first_line = col("home.place") == col("place")
    line_position = struct(
        "split", "place", (is_first_line & record_start["is_header"]).alias("is_header")
    )
    closing_quote = when(is_first_line & (col("fate") == "unclosed"), '"').otherwise("")
    sorted_lines = sort_array(collect_list(struct("split", "place", "line")))
    records = (
        part_lines.withColumn("line", concat("line", closing_quote))
        .withColumn(
            "home", when(col("fate").isNull(), record_start).otherwise(line_position)
        )
        .groupBy("path", "separator", "home", "fate")
        .agg(array_join(sorted_lines["line"], "\n").alias("record"))
    )
    records = stage(records.select("*", "home.*").drop("home"), "joined-lines")
    is_oversized = col("fate").eqNullSafe("runaway")
    multiline_records = records.filter(~is_oversized & ~col("is_header"))
    single_line_records = lookup(
        candidate_lines, parts.select("place"), ["place"], "left_anti"
    ).union(other_lines)
    return CsvRecords(
        headers=records.filter("is_header").select("path", "separator", "record"),
        body=multiline_records.select(*_LINE_KEYS, "record").union(
            single_line_records.select(*_LINE_KEYS, "line")
        ),
        runaway=records.filter(is_oversized).select(*_LINE_KEYS, "record"),
    )

"""Read raw CSV exports into the log schema.

An export is a single CSV file, or an ``export=<name>`` folder of part files (volumes) that each
repeat the header. Columns are resolved by name, so exports may reorder them or include extra ones.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    get,
    left,
    length,
    lit,
    lpad,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    shiftright,
    size,
    struct,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from tutorprep.files import exists
from tutorprep.functions.csv_text import (
    NULL_MARKERS,
    count_occurrences,
    null_if_marker,
    split_record,
    deduplicate_column_names,
)
from tutorprep.functions.names import named
from tutorprep.functions.values import join_true_condition_names
from tutorprep.operators.blocks import Grouping, find_blocks
from tutorprep.operators.columns import (
    with_columns_no_pushdown,
    resolve_name_collisions,
    move_first,
)
from tutorprep.operators.joins import lookup
from tutorprep.operators.scan import OrderedScan
from tutorprep.sources.csv_records import (
    dispatch_on_separator,
    assemble_records,
    read_lines,
)
from tutorprep.sources.datasets import in_few_files, write_tables
from tutorprep.spec import TUTOR_LOG, LogSpec
from tutorprep.workspace import stage

_LOG = logging.getLogger(__name__)

# Candidates for separator detection: the most frequent one in a file's header is used.
COMMON_SEPARATORS = (",", "\t", ";")

# A first line with more fields is not a real header (e.g. a whole file that lost its line endings).
# It is treated as having no columns, so the file is reported as missing the required ones.
MAX_COLUMNS = 10_000

# A record's source position: its file, its input split, and the position of its first line.
POSITION_COLUMNS = ("_path", "_split", "_place")


class ParsedExports(NamedTuple):
    """The parsed rows, the quarantined records, and a per-file validation report.

    ``headers`` maps each column name to its source CSV header.
    """

    rows: DataFrame
    quarantined: DataFrame
    files: DataFrame
    headers: Mapping[str, str]

    def write_set_aside(self, out_dir: str) -> None:
        """Write rejected input to ``reports/rejected_files`` and ``quarantine/records``."""
        rejected = self.files.filter(~col("accepted")).drop("accepted")
        records = in_few_files(self.quarantined)
        write_tables(
            {"reports/rejected_files": rejected, "quarantine/records": records}, out_dir
        )
        if n_rejected := rejected.count():
            _LOG.warning(
                "Rejected %d file(s) lacking columns; see %s/reports",
                n_rejected,
                out_dir,
            )

    def protect(self, out_dir: str, output_names: Iterable[str]) -> None:
        """Raise if no file was accepted and an existing output would be overwritten as empty."""
        spark = self.files.sparkSession
        existing = [name for name in output_names if exists(spark, f"{out_dir}/{name}")]
        if existing and self.files.filter("accepted").isEmpty():
            raise ValueError(
                f"No file was accepted, so {existing} stay; see {out_dir}/reports"
            )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _export_name_from_path(path: Column) -> Column:
    """Decode the export name from a file URI.

    Folder names need two extra decoding passes, as ``unpack_exports`` and Spark each escape them.
    """
    folder = regexp_extract(path, r"/export=([^/]*)/volume=[^/]*/[^/]*\z", 1)
    return when(
        folder != "", url_decode(_percent_decode(_percent_decode(folder)))
    ).otherwise(_percent_decode(substring_index(path, "/", -1)))


def _strip_carriage_return(record: Column) -> Column:
    """Strip the record's trailing carriage return if its file has ``crlf`` line endings."""
    stripped = left(record, length(record) - 1)
    return when(col("crlf") & record.endswith("\r"), stripped).otherwise(record)


def _split_fields(record: Column, separators: Sequence[str], max_fields: int) -> Column:
    return dispatch_on_separator(
        separators, lambda sep: split_record(record, sep, max_fields)
    )


def _max_field_count(headers: DataFrame, separators: Sequence[str]) -> int:
    """Return an upper bound on the number of fields in any valid header."""
    n_separators = dispatch_on_separator(
        separators, lambda sep: count_occurrences(col("record"), sep)
    )
    return (
        headers.filter(n_separators < MAX_COLUMNS).agg(F.max(n_separators)).first()[0]
        or 0
    ) + 1


def _validate_headers(
    headers: DataFrame,
    required: Collection[str],
    separators: Sequence[str],
    max_fields: int,
) -> DataFrame:
    """Parse each header ``record`` into ``raw_names``, unique ``names`` and ``missing`` names.

    A leading byte-order mark is stripped first, as is the trailing carriage return that indicates
    ``crlf`` line endings.
    """
    header = _strip_carriage_return(regexp_replace("record", r"\A\uFEFF", ""))
    raw_names = coalesce(_split_fields(header, separators, max_fields), array())
    required_names = lit(list(required)).cast("array<string>")
    return (
        with_columns_no_pushdown(
            headers.withColumn("crlf", col("record").endswith("\r")),
            {"raw_names": raw_names},
        )
        .withColumn("names", deduplicate_column_names(col("raw_names")))
        .withColumn("missing", array_except(required_names, "names"))
        .withColumn("accepted", size("missing") == 0)
    )


class ExportFiles:
    """Splits the lines of complete files, as returned by ``read_lines``, into headers and records.

    ``files`` has one row per file: its column ``names``, whether it is ``accepted``, and which
    ``required`` columns are ``missing``. If ``separator`` is None, it is detected per file.
    """

    def __init__(
        self, lines: DataFrame, required: Collection[str], separator: str | None
    ):
        self._separators = COMMON_SEPARATORS if separator is None else (separator,)
        self._records = assemble_records(lines, self._separators)
        self._max_fields = _max_field_count(self._records.headers, self._separators)
        validated = _validate_headers(
            self._records.headers, required, self._separators, self._max_fields
        )
        file_name = _export_name_from_path(col("path")).alias("file_name")
        report_cols = (
            file_name,
            "path",
            "separator",
            "crlf",
            "accepted",
            "missing",
            "names",
        )
        self.files = stage(validated.select(*report_cols), "headers")

    def records(self, *file_cols: Column) -> DataFrame:
        """Return the non-empty records of accepted files, with the per-file ``file_cols`` added.

        ``fields`` is null if the record has more fields than its header.
        """
        accepted = self.files.filter("accepted")
        layouts = accepted.select(
            "file_name",
            "path",
            "separator",
            "crlf",
            *file_cols,
            size("names").alias("width"),
        )
        body = lookup(self._records.body, layouts, ["path"], "inner")
        body = body.withColumn("record", _strip_carriage_return(col("record"))).filter(
            "record <> ''"
        )
        fields = _split_fields(col("record"), self._separators, self._max_fields)
        with_fields = with_columns_no_pushdown(body, {"fields": fields})
        return with_fields.withColumn(
            "fields", when(size("fields") <= col("width"), col("fields"))
        )

    def quarantined(self, records: DataFrame) -> DataFrame:
        """Union ``records`` (``file_name, record, reasons``) with the runaway-quote lines."""
        runaway = self._records.runaway.select(
            _export_name_from_path(col("path")), "record", lit("runaway_quote")
        )
        return records.union(runaway).toDF("file_name", "record", "reasons")


def _name_unknown_columns(accepted_files: DataFrame, spec: LogSpec) -> dict[str, str]:
    """Return a mapping of unique column name to header for the headers not in the spec."""
    unknown = array_except("names", lit(list(spec.headers.values())))
    headers = sorted(
        name for (name,) in accepted_files.select(explode(unknown)).distinct().collect()
    )
    reserved = [
        "row_id",
        "file_name",
        "_record",
        "_reasons",
        *POSITION_COLUMNS,
        *spec.headers,
    ]
    return {
        name: header
        for header, name in resolve_name_collisions(headers, reserved).items()
    }


def _fields_to_columns(
    records: DataFrame,
    columns: Collection[str],
    null_markers: Collection[str],
    types: Mapping[str, str],
) -> DataFrame:
    """Expand ``fields`` into ``columns``. Malformed rows keep their raw text and ``_reasons``."""
    values = transform(
        "field_numbers",
        lambda index: null_if_marker(get("fields", index), null_markers),
    )
    string_cols = {name: col("values")[i] for i, name in enumerate(columns)}
    typed_cols = {
        name: string_cols[name].try_cast(dtype) for name, dtype in types.items()
    }
    errors = {
        "too_many_fields": col("fields").isNull(),
        **{
            f"bad_{name}": string_cols[name].isNotNull() & typed_cols[name].isNull()
            for name in typed_cols
        },
    }
    is_valid = col("reasons") == ""
    return (
        records.withColumn("values", values)
        .withColumn("reasons", join_true_condition_names(errors))
        .withColumn("record", when(~is_valid, col("record")))
        .select(
            "path",
            "split",
            "place",
            "record",
            "reasons",
            "file_name",
            *(string_cols | typed_cols).values(),
        )
        .toDF(*POSITION_COLUMNS, "_record", "_reasons", "file_name", *columns)
    )


def _assign_row_ids(rows: DataFrame, own_id: str | None) -> DataFrame:
    """Derive ``row_id`` from each row's position, unless the ``own_id`` column supplies one.

    To avoid sorting the rows, each 64-line chunk (``_stretch``) is aggregated into a bitmap of the
    lines where a row starts. Only the chunks are sorted in file order, for a running row count.
    """
    existing_id = named(own_id) if own_id else lit(None).cast("bigint")
    bit_index = col("_place").bitwiseAND(63).cast("int")
    rows = rows.withColumn("_stretch", shiftright("_place", 6))
    order_cols = ["file_name", "_path", "_split", "_stretch"]
    bitmaps = rows.groupBy(*order_cols).agg(
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index)).alias(
            "_begun"
        ),
        count("*").alias("count"),
        bool_or(existing_id.isNull()).alias("is_needed"),
    )
    scan = OrderedScan(stage(bitmaps.withColumn("whole_log", lit(True)), "stretches"))
    running_count = scan.over(["whole_log"], order_cols).running_sum("count")
    end_offsets = scan.with_columns({"_end": running_count}).filter("is_needed")
    end_offsets = stage(
        end_offsets.select("_stretch", "_begun", "_end"), "stretch-ends"
    )

    # A chunk spanning several splits has one bitmap per split; keep the one with the row's bit set.
    remaining_bits = call_function("shiftrightunsigned", col("_begun"), bit_index)
    numbered = (
        lookup(rows.filter(existing_id.isNull()), end_offsets, ["_stretch"], "inner")
        .filter(remaining_bits.bitwiseAND(1) == 1)
        .withColumn("row_id", col("_end") - bit_count(remaining_bits))
        .drop("_begun", "_end")
    )
    if own_id:
        with_existing_id = rows.filter(existing_id.isNotNull()).withColumn(
            "row_id", existing_id
        )
        numbered = numbered.union(with_existing_id).drop(own_id)
    return move_first(numbered, "row_id").drop(*POSITION_COLUMNS, "_stretch")


def parse_exports(
    lines: DataFrame,
    spec: LogSpec = TUTOR_LOG,
    separator: str | None = ",",
    null_markers: Collection[str] = NULL_MARKERS,
    types: Mapping[str, str] | None = None,
    keep_unknown: bool = True,
    without: Collection[str] = (),
    added: Mapping[str, Column] | None = None,
    own_id: str | None = None,
) -> ParsedExports:
    """Parse the lines of complete files, numbering the rows from 0 by file name and line.

    Files missing a column that the spec requires are rejected; other missing columns are null.
    Columns are strings unless ``types`` gives a Spark type for them. Short records are padded with
    nulls. Records with more fields than their header, or with a value that fails its cast, are
    quarantined. Columns in ``without`` are excluded, and those in ``added`` are computed in the
    same pass as the parsing. A non-null value in the ``own_id`` column overrides the row number.
    """
    source = ExportFiles(lines, spec.required_headers, separator)
    columns = {
        name: header for name, header in spec.headers.items() if name not in without
    }
    if keep_unknown:
        columns.update(_name_unknown_columns(source.files.filter("accepted"), spec))
    headers = lit(list(columns.values()))
    field_indices = transform(
        headers, lambda name: (array_position("names", name) - 1).cast("int")
    )
    records = source.records(field_indices.alias("field_numbers"))
    projected = _fields_to_columns(records, columns, null_markers, types or {})
    parsed = stage(projected.withColumns(dict(added or {})), "records")
    is_malformed = col("_record").isNotNull()
    return ParsedExports(
        rows=_assign_row_ids(
            parsed.filter(~is_malformed).drop("_record", "_reasons"), own_id
        ),
        quarantined=source.quarantined(
            parsed.filter(is_malformed).select("file_name", "_record", "_reasons")
        ),
        files=source.files.drop("names"),
        headers=columns,
    )


def read_log_csv(
    spark: SparkSession, path: str, spec: LogSpec = TUTOR_LOG, **options
) -> ParsedExports:
    """Read an export file or a folder of exports, passing ``options`` to ``parse_exports``."""
    return parse_exports(read_lines(spark.read, path), spec, **options)


def _extract_archived_headers(archive: DataFrame) -> DataFrame:
    first_line = F.min(struct("line_no", col("line_text").alias("record")))
    return (
        archive.groupBy("file_name")
        .agg(first_line.alias("first"))
        .select("file_name", "first.*")
    )


def describe_header_fields(archive: DataFrame, spec: LogSpec = TUTOR_LOG) -> DataFrame:
    """Describe each header field of exports archived as ``file_name, line_no, line_text``."""
    column_name = get("names", "field_no")
    separators = [","]
    headers = stage(_extract_archived_headers(archive), "headers")
    return (
        _validate_headers(
            headers,
            spec.required_headers,
            separators,
            _max_field_count(headers, separators),
        )
        .select("*", posexplode("raw_names").alias("field_no", "raw_name"))
        .select(
            "file_name",
            "field_no",
            "raw_name",
            column_name.alias("column_name"),
            column_name.isin(*spec.headers.values()).alias("expected"),
            col("accepted").alias("file_ok"),
        )
    )


def unpack_exports(archive: DataFrame, folder: str) -> None:
    """Write exports archived as ``file_name, line_no, line_text`` to a new folder of CSV files.

    Large exports are partitioned into volumes so that no single task writes a whole export.
    """
    lines = archive.select("file_name", "line_no", "line_text")
    (volumes,) = find_blocks(lines, [Grouping(("file_name",), ("line_no",))])
    if volumes:
        headers = volumes.spread(_extract_archived_headers(archive), "volume")
        lines = volumes.assign(lines, "volume").union(headers.filter(col("volume") > 0))
    else:
        lines = lines.withColumn("volume", lit(0))
    partition_cols = {
        "export": url_encode("file_name"),
        "volume": lpad("volume", 6, "0"),
    }
    (
        lines.withColumns(partition_cols)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .text(folder, lineSep="\n")
    )

"""Column expressions for parsing a single CSV record.

A double quote at the start of a field opens a quoted field, which may contain separators and line
feeds. Within it, a doubled quote is an escaped quote. Backslashes and spaces are literal.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_position,
    coalesce,
    concat,
    from_csv,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)

from tutorprep.functions.values import bind

# Field values that spreadsheet and DataFrame tools write for a missing value.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields. An atomic
# group is equivalent, and Java scans a run of characters faster inside one.
_NON_QUOTE_CHARS = r'(?>[^"]+)'
_QUOTED_TEXT = rf'(?:{_NON_QUOTE_CHARS}|"")*+'

# Spark's parser fails beyond maxColumns fields, so longer records get a field count check first.
_SHORT_RECORD_BYTES = 2000

# Random sentinels that will not occur in the data, used to post-process Spark's parser output.
_END, _BORDER, _TAIL, _NONCHARACTER = (f"~{uuid.uuid4().hex[:16]}" for _ in range(4))


def ends_inside_quotes(line: Column, separator: str, starts_inside: bool) -> Column:
    """Return whether a line ends inside a quoted field, given whether it starts inside one."""
    # Scanning quote by quote takes far fewer steps than scanning field by field.
    stray_quote = rf'(?!\A)(?<!{re.escape(separator)})"'
    from_outside = (
        rf'(?:{_NON_QUOTE_CHARS}|{stray_quote}|"{_QUOTED_TEXT}")*+"{_QUOTED_TEXT}'
    )
    pattern = rf'{_QUOTED_TEXT}(?:"{from_outside})?' if starts_inside else from_outside
    return when(line.contains('"'), line.rlike(rf"\A{pattern}\z")).otherwise(
        starts_inside
    )


def count_occurrences(text: Column, character: str) -> Column:
    return length(text) - length(replace(text, lit(character)))


def detect_separator(header: Column, candidates: Sequence[str]) -> Column:
    """Return the most frequent candidate outside quotes in the header; ties go to the first."""
    unquoted = regexp_replace(header, '"[^"]*+"', "")
    ranked = (
        F.struct(count_occurrences(unquoted, c), lit(-i), lit(c))
        for i, c in enumerate(candidates)
    )
    return array_max(array(*ranked))["col3"]


def _take_until_sentinel(fields: Column) -> Column:
    """Return the fields before the end sentinel (nulls become ``""``), or null if it is missing."""
    end_pos = array_position(fields, _END).cast("int")
    data_fields = bind(end_pos, lambda pos: when(pos > 0, F.slice(fields, 1, pos - 1)))
    return transform(data_fields, lambda field: coalesce(field, lit("")))


def _unescape_fields(fields: Column) -> Column:
    """Reattach text that followed a closing quote to its field, and restore U+FFFF."""
    joined = replace(array_join(fields, _BORDER), lit(_BORDER + _TAIL))
    return split(replace(joined, lit(_NONCHARACTER), lit("\uffff")), _BORDER)


def _split_well_formed_record(record: Column, separator: str) -> Column:
    """Split a record whose quotes only enclose whole fields or are escaped within them."""
    sep_regex = re.escape(separator)
    field_regex = rf'"?+((?<="){_QUOTED_TEXT}|(?>[^{sep_regex}]*))"?+{sep_regex}'
    fields = regexp_extract_all(concat(record, lit(separator)), lit(field_regex), 1)
    unescaped = transform(fields, lambda text: replace(text, lit('""'), lit('"')))
    return when(record.contains('""'), unescaped).otherwise(fields)


def split_record(record: Column, separator: str, max_fields: int) -> Column:
    """Split a record into unquoted fields, or return null if it has more than ``max_fields``.

    Every quoted field must be closed. Well-formed records are split with a single regex. Records
    with stray quotes or text after a closing quote fall back to ``from_csv``, which needs three
    workarounds:

    - It returns null for both missing and empty fields, so a sentinel field marks the end.
    - It keeps a field's quotes if text follows the closing quote, so the trailing text is parsed
      as a separate field and reattached afterwards.
    - It treats U+FFFF as end of input, so that character is escaped.
    """
    sep_regex = re.escape(separator)
    valid_fields_regex = rf'(?:(?:"{_QUOTED_TEXT}"|(?!")[^{sep_regex}]*+){sep_regex})*+'
    tail_regex = (
        rf'\G({valid_fields_regex}"{_QUOTED_TEXT}")([^{sep_regex}]++{sep_regex})'
    )
    names = [f"field_{i}" for i in range(2 * max_fields + 1)]
    # The parser throws and catches an exception for each missing field, so pad with empty fields.
    padding = lit(_END + separator * len(names))
    schema = ", ".join(f"{name} string" for name in names)
    options = {"sep": separator, "escape": '"', "charToEscapeQuoteEscaping": '"'}
    options["maxColumns"] = str(_SHORT_RECORD_BYTES + 3 * len(names))

    def parse(text: Column) -> Column:
        row = from_csv(concat(text, padding), schema, options)
        padded = bind(row, lambda struct: array(*(struct[name] for name in names)))
        has_escapes = octet_length(text) > octet_length(record) + len(
            separator.encode()
        )
        return bind(
            bind(padded, _take_until_sentinel),
            lambda arr: when(has_escapes, _unescape_fields(arr)).otherwise(arr),
        )

    text = concat(replace(record, lit("\uffff"), lit(_NONCHARACTER)), lit(separator))
    fallback_fields = bind(
        regexp_replace(text, tail_regex, rf"$1\{separator}{_TAIL}$2"), parse
    )
    overflow_regex = (
        rf'\A(?:(?:"{_QUOTED_TEXT}")?+[^{sep_regex}]*+{sep_regex}){{{max_fields}}}+'
    )
    would_overflow = (octet_length(record) > _SHORT_RECORD_BYTES) & record.rlike(
        overflow_regex
    )
    well_formed_regex = rf'\A(?:{_NON_QUOTE_CHARS}|(?:\A|(?<={sep_regex}))"{_QUOTED_TEXT}"(?={sep_regex}|\z))*+\z'
    fields = (
        when(~record.contains('"'), split(record, sep_regex))
        .when(
            record.rlike(well_formed_regex),
            _split_well_formed_record(record, separator),
        )
        .when(~would_overflow, fallback_fields)
    )
    return bind(fields, lambda arr: when(size(arr) <= max_fields, arr))


def null_if_marker(field: Column, markers: Collection[str] = NULL_MARKERS) -> Column:
    return when(~field.isin(*markers), field)


def deduplicate_column_names(header: Column) -> Column:
    """Make the names in a header unique: ``A,A,,B`` gives ``A``, ``A.1``, ``Unnamed: 2``, ``B``.

    A duplicate name gets the next suffix not already used in the header. Blank fields are named
    last, so explicit names take precedence.
    """

    def make_unique(raw_name: Column, index: Column) -> Column:
        name = when(raw_name == "", concat(lit("Unnamed: "), index)).otherwise(raw_name)
        duplicates = F.filter(
            header, lambda other, i: (other == name) & ((i < index) | (raw_name == ""))
        )
        suffixed = transform(
            sequence(lit(1), size(header)),
            lambda suffix: concat(name, lit("."), suffix),
        )
        renamed = get(array_except(suffixed, header), size(duplicates) - 1)
        return when(size(duplicates) > 0, renamed).otherwise(name)

    return transform(header, make_unique)

"""Parse log text into dates, timestamps and numbers. Malformed input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    instr,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    try_to_date,
    when,
    year,
)

# In these patterns, \d matches ASCII digits only.
UNSIGNED_NUMBER = r"\d{1,9}(?:\.\d+)?"
PADDED_NUMBER = rf" *-?{UNSIGNED_NUMBER} *"
_TIMESTAMP = r"(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?"


def get_timestamp_token(text: Column, index: int) -> Column:
    """Return the space-separated token at ``index``: 0 is the date and 1 the time of day."""
    # split_part would compile a regular expression for every row.
    token = substring_index(text, " ", index + 1)
    if index:
        token = substr(token, length(substring_index(text, " ", index)) + 2)
    return nullif(token, lit(""))


def drop_seconds(time_of_day: Column) -> Column:
    """Return the text before the last colon, e.g. ``10:15`` for ``10:15:42.5``."""
    return regexp_replace(time_of_day, r":[^:]*\z", "")


def parse_date(text: Column, *date_formats: str) -> Column:
    """Parse a date in years 1 to 9999 using the first matching format, or ISO if none is given."""
    candidates = [try_to_date(text, pattern) for pattern in date_formats] or [
        text.try_cast("date")
    ]
    date = coalesce(*candidates)
    return when(year(date).between(1, 9999), date)


def parse_time(date: Column, time_of_day: Column) -> Column:
    """Combine a date and a time such as ``9:15:42`` into a timestamp without a time zone."""
    return concat(date.cast("string"), lit(" "), time_of_day).try_cast("timestamp_ntz")


def parse_minute(date: Column, time_of_day: Column) -> Column:
    """Like ``parse_time``, but parse only the ``H:mm`` before the last colon."""
    minute = regexp_extract(drop_seconds(time_of_day), r"\A\d\d?:\d\d\z", 0)
    return parse_time(date, concat(minute, lit(":00")))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.SSSSSS]``, ignoring a time zone or other text after a space."""
    timestamp = substring_index(text, " ", 2).try_cast("timestamp_ntz")
    return when(text.rlike(rf"\A{_TIMESTAMP}(?: |\z)"), timestamp)


def to_float(text: Column, pattern: str = PADDED_NUMBER) -> Column:
    """Cast text to double if it fully matches ``pattern``.

    A cast alone would also accept ``7d``, ``20f`` and ``NaN``.
    """
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("double"))


def parse_int_suffix(text: Column, marker: str = "Box") -> Column:
    """Parse everything after the first ``marker`` as an integer."""
    suffix = substr(text, instr(text, marker) + len(marker))
    return when(
        text.contains(marker) & suffix.rlike(r"\A\d{1,9}\z"), suffix.try_cast("int")
    )


def starts_with_digit(text: Column) -> Column:
    """Return whether the first character is a Unicode decimal digit."""
    return text.rlike(r"\A\p{Nd}")

"""Validate cleaned attempts and parse their time, duration, box and label into typed columns."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tutorprep.functions.parsing import (
    parse_date,
    parse_minute,
    parse_time,
    parse_timestamp,
    parse_int_suffix,
    get_timestamp_token,
    to_float,
)
from tutorprep.operators.columns import (
    with_columns_no_pushdown,
    encode_label,
    move_last,
)
from tutorprep.operators.joins import exclude_keys
from tutorprep.operators.rows import enforce_rules, quarantine_rows
from tutorprep.plans.cleaning import clean_log
from tutorprep.sources.datasets import in_few_files, write_tables
from tutorprep.spec import TUTOR_LOG, LogSpec
from tutorprep.workspace import stage

_STEP_SECONDS_COLUMN = "_step_seconds"
_TYPED_COLUMNS = ("event_date", "event_minute", "event_ts", "box", "label")


def parse_event_date_and_minute(
    text: Column, spec: LogSpec = TUTOR_LOG
) -> tuple[Column, Column]:
    """Parse an event time's date (first token) and the minute on that date (second token)."""
    date = parse_date(get_timestamp_token(text, 0), *spec.date_formats)
    return date, parse_minute(date, get_timestamp_token(text, 1))


def parse_values(df: DataFrame, spec: LogSpec = TUTOR_LOG) -> DataFrame:
    """Add typed columns alongside the raw strings. Values that fail to parse are null."""
    text = col("event_time")
    date, minute = parse_event_date_and_minute(text, spec)
    time_of_day = get_timestamp_token(text, 1)
    timestamp = (
        parse_time(date, time_of_day) if spec.date_formats else parse_timestamp(text)
    )
    typed_columns = {
        "event_ts": timestamp,
        "event_minute": minute,
        _STEP_SECONDS_COLUMN: to_float(col("step_duration")),
        "box": parse_int_suffix(col("selection"), spec.box_marker),
    }
    has_valid_time = col("event_ts").isNotNull() & col("event_minute").isNotNull()
    time_columns = {
        name: when(has_valid_time, col(name)) for name in ("event_ts", "event_minute")
    }
    parsed = with_columns_no_pushdown(df, typed_columns).withColumns(time_columns)
    parsed = parsed.withColumn("event_date", col("event_minute").cast("date"))
    return encode_label(parsed, "outcome", spec.labels, into="label")


def attempt_rules() -> dict[str, Column]:
    """Return the validation rules for the output of ``parse_values``, keyed by rule name."""
    return {
        "student": col("student_id").isNotNull(),
        "session": col("session_id").isNotNull(),
        "time": col("event_ts").isNotNull(),
        "duration": col("step_duration").isNull()
        | col(_STEP_SECONDS_COLUMN).isNotNull(),
        "outcome": col("label").isNotNull(),
        "selection": col("box").isNotNull(),
    }


def select_typed_columns(parsed: DataFrame) -> DataFrame:
    """Replace the raw time and duration strings with the typed columns from ``parse_values``."""
    typed = parsed.withColumn("step_duration", col(_STEP_SECONDS_COLUMN)).drop(
        _STEP_SECONDS_COLUMN, "event_time"
    )
    return move_last(typed, *_TYPED_COLUMNS, "outcome")


def select_text_columns(parsed: DataFrame) -> DataFrame:
    """Drop the typed columns added by ``parse_values``."""
    return parsed.drop(_STEP_SECONDS_COLUMN, *_TYPED_COLUMNS)


@dataclass(frozen=True)
class ValidationResult:
    """Cleaned attempts after validation. Each is in exactly one of ``valid`` and ``rejected``."""

    parsed: DataFrame
    strict: bool = False

    @property
    def valid(self) -> DataFrame:
        """The attempts that pass every rule, with typed columns."""
        if self.strict:
            # A filter here could be pushed below the strict check and hide rows that should fail it.
            return select_typed_columns(self.parsed)
        return select_typed_columns(quarantine_rows(self.parsed, attempt_rules())[0])

    @property
    def rejected(self) -> DataFrame:
        """The invalid attempts, with their raw strings and the failed rules in ``reasons``."""
        return select_text_columns(quarantine_rows(self.parsed, attempt_rules())[1])

    @property
    def cleaned(self) -> DataFrame:
        """All attempts, as they were before validation."""
        return select_text_columns(self.parsed)

    def staged(self) -> ValidationResult:
        """Materialize the parsed attempts so that multi-pass jobs clean and parse only once."""
        return replace(self, parsed=stage(self.parsed, "attempts"))


def validate_attempts(
    attempts: DataFrame, spec: LogSpec = TUTOR_LOG, strict: bool = False
) -> ValidationResult:
    """Validate the attempts from ``clean_log``. If ``strict``, an invalid attempt fails the job."""
    parsed = parse_values(attempts, spec)
    if strict:
        parsed = enforce_rules(parsed, attempt_rules(), "row_id")
    return ValidationResult(parsed, strict)


def get_valid_attempts(
    raw_log: DataFrame, blocklist: DataFrame | None = None, spec: LogSpec = TUTOR_LOG
) -> DataFrame:
    """Clean a raw log and return its valid attempts."""
    return validate_attempts(clean_log(raw_log, blocklist, spec).attempts, spec).valid


def write_validation_result(
    raw_log: DataFrame, blocklist: DataFrame, out_dir: str, spec: LogSpec = TUTOR_LOG
) -> list[DataFrame]:
    """Write a raw log's ``attempts`` and ``quarantine/attempts`` tables, and return both."""
    # Invalid rows are rare, so filtering before the blocklist join avoids a second full-log join.
    invalid = validate_attempts(clean_log(raw_log, None, spec).attempts, spec).rejected
    outputs = {
        "attempts": get_valid_attempts(raw_log, blocklist, spec),
        "quarantine/attempts": in_few_files(
            exclude_keys(invalid, "transaction_id", blocklist)
        ),
    }
    return write_tables(outputs, out_dir)

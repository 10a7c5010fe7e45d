"""Running aggregates over a raw log stream, independent of arrival order and batch boundaries.

Each micro-batch is cleaned as a static DataFrame, so adaptive query execution can handle skewed
transaction ids in the blocklist join. Its aggregates are then merged into the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, try_divide

from tutorprep.functions.sums import stable_sum
from tutorprep.functions.times import start_of_hour
from tutorprep.operators.rows import passes_all_rules
from tutorprep.plans.cleaning import clean_log
from tutorprep.plans.demographics import (
    extract_demographic_answers,
    latest_answer_aggregates,
)
from tutorprep.plans.validation import attempt_rules, parse_values, get_valid_attempts
from tutorprep.spec import TUTOR_LOG, LogSpec
from tutorprep.streaming.sinks import StreamJob, merge_totals


def _indicator(condition: Column | bool) -> Column:
    return lit(condition).cast("long")


def track_demographics(
    log: DataFrame, blocklist: DataFrame, folder: str, spec: LogSpec = TUTOR_LOG
) -> StreamJob:
    """Track each student's latest sex and age, along with their source rows."""

    def prepare_batch(batch: DataFrame) -> DataFrame:
        return extract_demographic_answers(
            clean_log(batch, blocklist, spec).survey, spec
        )

    return merge_totals(
        log, folder, prepare_batch, ["student_id"], latest_answer_aggregates()
    )


def track_student_progress(
    log: DataFrame, blocklist: DataFrame, folder: str, spec: LogSpec = TUTOR_LOG
) -> StreamJob:
    """Track each student's running totals and the details of their latest attempt."""
    last_attempt_cols = {
        "last_row_id": "row_id",
        "last_minute": "event_minute",
        "last_session_id": "session_id",
        "last_box": "box",
    }

    def prepare_batch(batch: DataFrame) -> DataFrame:
        return get_valid_attempts(batch, blocklist, spec).select(
            "student_id",
            _indicator(True).alias("n_attempts"),
            col("label").alias("_n_correct"),
            col("step_duration").alias("total_duration"),
            *(col(source).alias(name) for name, source in last_attempt_cols.items()),
        )

    aggregates = {
        "n_attempts": F.sum("n_attempts"),
        "_n_correct": F.sum("_n_correct"),
        "total_pc": F.sum("_n_correct") / F.sum("n_attempts"),
        "total_duration": stable_sum("total_duration"),
        **{
            name: max_by(name, struct("last_minute", "last_row_id"))
            for name in last_attempt_cols
        },
    }
    return merge_totals(log, folder, prepare_batch, ["student_id"], aggregates)


def track_quality(
    log: DataFrame, blocklist: DataFrame, folder: str, spec: LogSpec = TUTOR_LOG
) -> StreamJob:
    """Count the cleaned attempts that violate each validation rule, per event day.

    Attempts with an invalid event time are grouped under ``unknown``.
    """
    rules = attempt_rules()
    violations = {f"bad_{name}": ~is_valid for name, is_valid in rules.items()}
    conditions = {"n_rows": True, "n_invalid": ~passes_all_rules(rules), **violations}

    def prepare_batch(batch: DataFrame) -> DataFrame:
        return parse_values(clean_log(batch, blocklist, spec).attempts, spec).select(
            coalesce(col("event_date").cast("string"), lit("unknown")).alias(
                "event_day"
            ),
            *(
                _indicator(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )

    return merge_totals(
        log,
        folder,
        prepare_batch,
        ["event_day"],
        {name: F.sum(name) for name in conditions},
    )


def track_hourly_accuracy(
    log: DataFrame, blocklist: DataFrame, folder: str, spec: LogSpec = TUTOR_LOG
) -> StreamJob:
    """Track attempt count, accuracy and mean duration per problem and event-time hour."""

    def prepare_batch(batch: DataFrame) -> DataFrame:
        return get_valid_attempts(batch, blocklist, spec).select(
            start_of_hour(col("event_ts")).alias("hour_start"),
            "problem_name",
            _indicator(True).alias("n_attempts"),
            col("label").alias("_n_correct"),
            _indicator(col("step_duration").isNotNull()).alias("_n_timed"),
            col("step_duration").alias("_duration"),
        )

    aggregates = {
        **{name: F.sum(name) for name in ("n_attempts", "_n_correct", "_n_timed")},
        "_duration": stable_sum("_duration"),
        "correct_share": F.sum("_n_correct") / F.sum("n_attempts"),
        "mean_duration": try_divide(stable_sum("_duration"), F.sum("_n_timed")),
    }
    return merge_totals(
        log, folder, prepare_batch, ["hour_start", "problem_name"], aggregates
    )

"""Narrow projections of the ordered attempts. Each stages only the columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from tutorprep.functions.times import start_of_minute
from tutorprep.functions.values import null_if_not_finite, is_one_of
from tutorprep.operators.groups import distinct_keys
from tutorprep.operators.ordering import with_row_id
from tutorprep.operators.progress import (
    BY_EXACT_TIME,
    BY_MINUTE,
    OWN_SESSIONS,
    Progress,
    Timeline,
)
from tutorprep.operators.rows import drop_null_rows
from tutorprep.plans.features import RUNNING_FEATURES, prior_features, running_features
from tutorprep.workspace import stage

CHRONOLOGICAL_ORDER = ("student_id", "event_minute", "row_id")
VISIT_KEYS = ("session_id", "problem_name", "problem_view")


def build_progress(
    attempts: DataFrame, *columns: str, timeline: Timeline = BY_MINUTE
) -> Progress:
    """Stage the entity, the ordering columns and ``columns``, and wrap them in a ``Progress``."""
    required_columns = dict.fromkeys([timeline.entity, *timeline.order_by, *columns])
    return Progress(stage(attempts.select(*required_columns), "history"), timeline)


def sort_chronologically(attempts: DataFrame) -> DataFrame:
    """Order attempts by student, minute and log position, adding a zero-based ``sort_no``."""
    return with_row_id(attempts, CHRONOLOGICAL_ORDER, "sort_no")


def list_sessions(attempts: DataFrame) -> DataFrame:
    """Return each session's first attempt, selected and numbered by ``CHRONOLOGICAL_ORDER``."""
    first_attempts = distinct_keys(attempts, "session_id", CHRONOLOGICAL_ORDER)
    numbered = with_row_id(first_attempts, CHRONOLOGICAL_ORDER, "session_no")
    sessions = numbered.select("session_id", "session_no", *CHRONOLOGICAL_ORDER)
    return sessions.withColumnRenamed("row_id", "first_row_id")


def compute_running_progress(attempts: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute each student's running counts, accuracy and duration, including the current row."""
    progress = build_progress(attempts, "step_duration", "label", *extra_columns)
    totals = {
        "n_so_far": progress.n_events(progress.lifetime),
        "correct_so_far": progress.n_successes(progress.lifetime),
        "total_pc": progress.total_accuracy(),
        "total_duration": progress.total_duration(),
    }
    df = progress.with_columns(totals)
    return df.select("row_id", "student_id", "event_minute", *extra_columns, *totals)


def compute_prior_accuracy(attempts: DataFrame) -> DataFrame:
    """Return each attempt's label with the running accuracy excluding that attempt."""
    progress = build_progress(attempts, "session_id", "label", timeline=OWN_SESSIONS)
    features = prior_features(progress)
    df = progress.with_columns(features)
    return df.select("row_id", "student_id", "session_id", *features, "label")


def compute_exact_time_features(attempts: DataFrame) -> DataFrame:
    """Compute the running features with attempts ordered by full timestamp, including seconds."""
    input_columns = ("session_id", "step_duration", "label", "box")
    progress = build_progress(attempts, *input_columns, timeline=BY_EXACT_TIME)
    df = progress.with_columns(running_features(progress))
    return df.select(
        "row_id", "student_id", "session_id", "event_ts", *RUNNING_FEATURES
    )


def classify_box_moves(attempts: DataFrame, *extra_columns: str) -> DataFrame:
    """Classify each attempt's transition from the previous box and problem.

    Transitions are computed within each student and session.
    """
    input_columns = ("session_id", "problem_name", "box", "label", *extra_columns)
    progress = build_progress(attempts, *input_columns, timeline=OWN_SESSIONS)
    transitions = {
        "prev_problem": progress.path.previous_value("problem_name"),
        "prev_box": progress.path.previous_value("box"),
        "box_delta": progress.step_delta(),
        "step_order": progress.step_order(),
    }
    return progress.with_columns(transitions).select(
        "row_id",
        "student_id",
        "session_id",
        "problem_name",
        "box",
        *transitions,
        *extra_columns,
        "label",
    )


def compute_visit_progress(attempts: DataFrame) -> DataFrame:
    """Compute the running duration and accuracy within each problem visit."""
    timeline = Timeline(session=VISIT_KEYS, sessions_nested=True)
    progress = build_progress(
        attempts, *VISIT_KEYS, "step_duration", "label", timeline=timeline
    )
    totals = {
        "n_so_far": progress.n_events(progress.sitting),
        "correct_so_far": progress.n_successes(progress.sitting),
        "visit_pc": progress.session_accuracy(),
        "visit_duration": progress.session_duration(),
    }
    return progress.with_columns(totals).select(
        "row_id", "student_id", *VISIT_KEYS, *totals
    )


def compute_user_event_progress(
    events: DataFrame, failure_type: str = "error"
) -> DataFrame:
    """Compute the running features for a log of ``event_id, ts, user_id, event_type, value``.

    Each user's events are ordered by minute, ID, type and value, with nulls last. Rows that still
    tie are interchangeable; a unique tiebreaker lets even a very large group of duplicates be split
    into blocks.
    """
    event_type = col("event_type")
    value = null_if_not_finite(col("value"))
    df = drop_null_rows(events, ["user_id", "ts"]).withColumns(
        {
            "minute": start_of_minute(col("ts").cast("timestamp_ntz")),
            "lacks_type": event_type.isNull(),
            "lacks_value": value.isNull(),
            "value": value,
            "copy": monotonically_increasing_id(),
            "success": (~is_one_of(event_type, [failure_type])).cast("int"),
        }
    )
    timeline = Timeline(
        entity="user_id",
        order_by=(
            "minute",
            "event_id",
            "lacks_type",
            "event_type",
            "lacks_value",
            "value",
            "copy",
        ),
        duration="value",
        label="success",
    )
    progress = build_progress(df, "success", timeline=timeline)
    features = {
        "event_no": progress.n_events(progress.lifetime),
        "event_id": col("event_id"),
        "total_value": progress.total_duration(),
        "success_pc": progress.total_accuracy(),
        "prev_event_type": progress.lifetime.previous_value("event_type"),
    }
    return progress.with_columns(features).select("user_id", *features)

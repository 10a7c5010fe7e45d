"""Summaries of the valid attempts by session, student, split, problem and skill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
)

from tutorprep.functions.sums import stable_mean, stable_sum
from tutorprep.operators.joins import lookup
from tutorprep.operators.rows import drop_null_rows
from tutorprep.operators.scan import OrderedScan
from tutorprep.operators.splitting import settled_splits
from tutorprep.plans.histories import classify_box_moves, build_progress
from tutorprep.workspace import stage

_MOVE_COUNT_COLUMNS = {
    "n_same": "Same",
    "n_next": "Next",
    "n_skip_ahead": "Skip Ahead",
    "n_skip_back": "Skip Back",
}


def _additive_aggregates() -> list[Column]:
    """Return additive attempt aggregates that can be rolled up to a coarser grain."""
    return [
        count("*").alias("n_attempts"),
        F.sum("label").alias("n_correct"),
        count("step_duration").alias("n_timed"),
        stable_sum("step_duration").alias("duration"),
    ]


def _accuracy() -> Column:
    return (F.sum("n_correct") / F.sum("n_attempts")).alias("correct_share")


def _mean_duration() -> Column:
    return try_divide(stable_sum("duration"), F.sum("n_timed")).alias("mean_duration")


def summarize_sessions(attempts: DataFrame) -> DataFrame:
    """Summarize duration, accuracy and moves between boxes per student and session."""
    step_order = col("step_order")
    return (
        classify_box_moves(attempts, "event_minute", "step_duration")
        .groupBy("student_id", "session_id")
        .agg(
            F.min("event_minute").alias("first_minute"),
            F.max("event_minute").alias("last_minute"),
            count("*").alias("n_attempts"),
            count_distinct("problem_name").alias("n_problems"),
            stable_sum("step_duration").alias("session_duration"),
            avg("label").alias("correct_share"),
            *(
                count_if(step_order == move).alias(name)
                for name, move in _MOVE_COUNT_COLUMNS.items()
            ),
        )
    )


def summarize_students(attempts: DataFrame, demographics: DataFrame) -> DataFrame:
    """Summarize each student's demographics, activity, and first and last session accuracy."""
    sort_key = struct("event_minute", "row_id")
    session_stats = attempts.groupBy("student_id", "session_id").agg(
        *_additive_aggregates(),
        F.min(sort_key).alias("start"),
        F.max(sort_key).alias("end"),
    )
    accuracy = col("n_correct") / col("n_attempts")
    student_stats = session_stats.groupBy("student_id").agg(
        count("*").alias("n_sessions"),
        F.sum("n_attempts").alias("n_attempts"),
        stable_sum("duration").alias("total_duration"),
        _accuracy(),
        min_by(accuracy, "start").alias("first_session_pc"),
        max_by(accuracy, "end").alias("last_session_pc"),
    )
    enriched = student_stats.join(demographics, "student_id", "left")
    return enriched.select(*demographics.columns, *student_stats.columns[1:])


def summarize_split_balance(
    attempts: DataFrame, demographics: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Summarize size, label balance, duration and demographics per split (``none`` if unassigned)."""
    student_stats = (
        attempts.groupBy("student_id")
        .agg(*_additive_aggregates())
        .join(demographics, "student_id", "left")
        .join(settled_splits(assignments, "student_id"), "student_id", "left")
    )
    split_stats = student_stats.groupBy(
        coalesce("split_name", lit("none")).alias("split_name")
    ).agg(
        count("*").alias("n_students"),
        F.sum("n_attempts").alias("n_rows"),
        _accuracy(),
        _mean_duration(),
        count("sex").alias("n_with_sex"),
        count("age").alias("n_with_age"),
        stable_mean("age").alias("mean_age"),
    )
    # There are at most four splits, so it is safe to collect them into one row with the total.
    splits_with_total = split_stats.agg(
        F.sum("n_rows"), collect_list(struct("*"))
    ).toDF("total", "all")
    row_share = (col("n_rows") / col("total")).alias("row_share")
    return splits_with_total.select("total", inline("all")).select(
        *split_stats.columns[:3], row_share, *split_stats.columns[3:]
    )


def summarize_navigation_outcomes(attempts: DataFrame) -> DataFrame:
    """Summarize accuracy and duration by problem and move type, to relate box skipping to errors."""
    progress = build_progress(
        attempts, "session_id", "box", "problem_name", "label", "step_duration"
    )
    student_stats = (
        progress.with_columns({"step_order": progress.step_order()})
        .groupBy("problem_name", "step_order", "student_id")
        .agg(*_additive_aggregates())
    )
    n_attempts = F.sum("n_attempts")
    # After aggregation, each problem's window partition has at most five rows.
    problem_total = F.sum(n_attempts).over(Window.partitionBy("problem_name"))
    return student_stats.groupBy("problem_name", "step_order").agg(
        n_attempts.alias("n_attempts"),
        count("*").alias("n_students"),
        (n_attempts / problem_total).alias("problem_share"),
        _accuracy(),
        _mean_duration(),
    )


def summarize_box_transitions(attempts: DataFrame) -> DataFrame:
    """Compute the frequency and accuracy of each box-to-box transition within a problem."""
    origin_keys = ["problem_name", "prev_box"]
    transitions = (
        classify_box_moves(attempts)
        .filter(col("prev_problem") == col("problem_name"))
        .groupBy(*origin_keys, "box")
        .agg(count("*").alias("n_moves"), avg("label").alias("correct_share"))
    )
    transitions = stage(transitions, "moves")
    origin_totals = transitions.groupBy(*origin_keys).agg(
        F.sum("n_moves").alias("n_departures")
    )
    move_share = (col("n_moves") / col("n_departures")).alias("move_share")
    return lookup(transitions, origin_totals, origin_keys).select(
        *origin_keys, "box", "n_moves", move_share, "correct_share"
    )


def compute_learning_curves(attempts: DataFrame) -> DataFrame:
    """Compute error rate and mean step duration per skill and practice opportunity."""
    partition_by = ["student_id", "kc_default"]
    order_by = ["event_minute", "row_id"]
    skill_attempts = drop_null_rows(attempts, partition_by).select(
        *partition_by, *order_by, "label", "step_duration"
    )
    scan = OrderedScan(stage(skill_attempts, "practice"))
    return (
        scan.with_columns(
            {"opportunity": scan.over(partition_by, order_by).running_count()}
        )
        .groupBy("kc_default", "opportunity")
        .agg(
            count("*").alias("n_students"),
            avg(1 - col("label")).alias("error_rate"),
            stable_mean("step_duration").alias("mean_duration"),
        )
    )

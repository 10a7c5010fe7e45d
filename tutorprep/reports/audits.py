"""Data quality audits of the log and the manually maintained lists. Review before using an export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tutorprep.functions.names import named
from tutorprep.functions.sums import stable_sum
from tutorprep.operators.joins import attach_attribute, keep_keys, lookup
from tutorprep.operators.profiling import rate_columns, screen_label_leakage
from tutorprep.operators.rows import drop_null_rows, union_all
from tutorprep.operators.scan import History, OrderedScan
from tutorprep.operators.splitting import SPLIT_NAMES, split_by_group
from tutorprep.plans.demographics import (
    extract_demographic_answers,
    get_latest_demographics,
)
from tutorprep.plans.discovery import exported_columns
from tutorprep.plans.histories import build_progress
from tutorprep.plans.routing import ROUTES, route_log
from tutorprep.spec import TUTOR_LOG, LogSpec
from tutorprep.workspace import stage

# Each stage filters the previous one, dropping the rows assigned to the next entry in ROUTES.
FUNNEL_STAGES = (
    "raw",
    "unblocked",
    "graded",
    "not_survey",
    "not_hint",
    "not_button",
    "valid",
)


def compute_cleaning_funnel(
    log: DataFrame, blocklist: DataFrame, spec: LogSpec = TUTOR_LOG
) -> DataFrame:
    """Count the rows and students remaining after each cleaning rule, in one pass over the log."""
    stage_filters = {
        name: col("route").isin(*ROUTES[index:])
        for index, name in enumerate(FUNNEL_STAGES)
    }
    student_counts = (
        route_log(log, blocklist, spec)
        .groupBy("student_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in stage_filters.items()
            )
        )
    )

    def build_stage_metrics(index: int, name: str) -> Column:
        return struct(
            lit(index + 1).alias("stage_no"),
            lit(name).alias("stage_name"),
            zeroifnull(F.sum(name)).alias("n_rows"),
            zeroifnull(F.sum(FUNNEL_STAGES[max(index - 1, 0)]) - F.sum(name)).alias(
                "n_removed"
            ),
            count(when(col(name) > 0, col("student_id"))).alias("n_students"),
        )

    stages = array(
        *(build_stage_metrics(index, name) for index, name in enumerate(FUNNEL_STAGES))
    )
    return student_counts.agg(stages.alias("stages")).select(inline("stages"))


def _count_log_and_list_rows(
    log_rows: DataFrame, list_entries: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Count list entries and log rows per key, using a union to avoid a full outer join."""
    tagged_dfs = [
        log_rows.withColumn("listed", lit(False)),
        list_entries.withColumn("listed", lit(True)),
    ]
    return (
        drop_null_rows(union_all(tagged_dfs), [key])
        .groupBy(key)
        .agg(
            *extra_aggs,
            count_if("listed").alias("n_entries"),
            count_if(~col("listed")).alias("n_log_rows"),
        )
    )


def audit_blocklist(
    log: DataFrame, blocklist: DataFrame, spec: LogSpec = TUTOR_LOG
) -> DataFrame:
    """Compare the blocklist with the transactions that the validation rules would reject."""
    routed = route_log(log, None, spec).select("transaction_id", "route")
    has_invalid_rows = (count_if(col("route") == "invalid") > 0).alias("faulty")
    counts = _count_log_and_list_rows(
        routed, blocklist.select("transaction_id"), "transaction_id", has_invalid_rows
    )
    is_invalid = col("faulty")
    is_blocklisted = col("n_entries") > 0
    finding = (
        when(is_invalid & is_blocklisted, "confirmed")
        .when(is_invalid, "missed")
        .when(col("n_log_rows") > 0, "unexplained")
        .otherwise("absent")
    )
    return counts.filter(is_invalid | is_blocklisted).select(
        "transaction_id", finding.alias("finding"), "n_entries", "n_log_rows"
    )


def audit_splits(log: DataFrame, assignments: DataFrame) -> DataFrame:
    """Check whether each student in the log or the assignments has exactly one valid split."""
    valid_name = when(col("split_name").isin(*SPLIT_NAMES), col("split_name"))
    split_names = sort_array(collect_set(valid_name)).alias("names")
    counts = _count_log_and_list_rows(
        log.select("student_id"), assignments, "student_id", split_names
    )
    finding = (
        when(size("names") == 1, "assigned")
        .when(size("names") > 1, "conflict")
        .when(col("n_entries") > 0, "bad_name")
        .otherwise("unlisted")
    )
    return counts.select(
        "student_id",
        finding.alias("finding"),
        when(size("names") > 0, array_join("names", ",")).alias("split_names"),
        "n_entries",
        "n_log_rows",
    )


def find_shared_sessions(attempts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Find sessions with multiple students, where navigation spans students and possibly splits."""
    student_sessions = attempts.groupBy("session_id", "student_id").agg(
        count("*").alias("n_attempts"),
        F.min("event_minute").alias("first_minute"),
        F.max("event_minute").alias("last_minute"),
    )
    split_conditions = (col("split_name").eqNullSafe(name) for name in SPLIT_NAMES)
    n_splits = sum(bool_or(condition).cast("bigint") for condition in split_conditions)
    return (
        split_by_group(
            student_sessions, "student_id", assignments, keep_unassigned=True
        )
        .groupBy("session_id")
        .agg(
            count("*").alias("n_students"),
            F.sum("n_attempts").alias("n_attempts"),
            F.min("first_minute").alias("first_minute"),
            F.max("last_minute").alias("last_minute"),
            n_splits.alias("n_splits"),
        )
        .filter(col("n_students") > 1)
        .withColumn("crosses_splits", col("n_splits") > 1)
    )


def find_shared_accounts(attempts: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Find students with concurrent sessions in at least ``min_minutes`` distinct minutes.

    A single overlapping minute may just be a session change; many indicate multiple users. The
    account's cumulative features then mix those users, and all of its rows go to a single split.
    """
    minute_counts = attempts.groupBy("student_id", "event_minute").agg(
        count("*").alias("n_attempts"), count_distinct("session_id").alias("n_sessions")
    )
    return (
        minute_counts.groupBy("student_id")
        .agg(
            F.sum("n_attempts").alias("n_attempts"),
            count("*").alias("n_active_minutes"),
            count_if(col("n_sessions") > 1).alias("n_parallel_minutes"),
            F.max("n_sessions").alias("max_parallel_sessions"),
        )
        .filter(col("n_parallel_minutes") >= min_minutes)
    )


def find_misdated_attempts(attempts: DataFrame, max_days: int = 180) -> DataFrame:
    """Find attempts dated more than ``max_days`` from their inferred session date.

    Their timestamps are well formed and pass validation, but they sort to one end of the student's
    history and distort its cumulative features. The session date is the modal date of the student's
    session, ignoring dates with only one attempt. It falls back to the student's modal date, then
    to the log's median date. Ties are broken by distance from the median.
    """
    session_keys = ["student_id", "session_id"]
    attempt_dates = stage(
        attempts.select("row_id", "transaction_id", *session_keys, "event_date"),
        "dates",
    )
    median_sql = (
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_date(event_date) DESC)"
    )
    (median_date,) = attempt_dates.agg(expr(median_sql).cast("int")).first()
    median_date = date_from_unix_date(lit(median_date))
    sort_key = struct(
        -col("count"), F.abs(datediff("event_date", median_date)), "event_date"
    )

    def add_modal_date(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
        daily_counts = (
            attempt_dates.groupBy(*keys, "event_date").count().filter(col("count") > 1)
        )
        return lookup(
            df,
            daily_counts.groupBy(*keys).agg(
                min_by("event_date", sort_key).alias(output_col)
            ),
            keys,
        )

    session_dates = attempt_dates.select(*session_keys, "event_date").distinct()
    session_dates = add_modal_date(
        add_modal_date(session_dates, session_keys, "own"), ["student_id"], "usual"
    )
    outlier_dates = (
        session_dates.select(
            *session_keys,
            "event_date",
            coalesce("own", "usual", median_date).alias("session_date"),
        )
        .withColumn("days_off", datediff("event_date", "session_date"))
        .filter(F.abs("days_off") > max_days)
    )
    return lookup(
        attempt_dates,
        stage(outlier_dates, "dates"),
        [*session_keys, "event_date"],
        "inner",
    )


def find_duplicate_transactions(log: DataFrame) -> DataFrame:
    """Find transactions logged more than once and report whether the duplicates conflict.

    IDs are counted first so that only rows with a duplicate ID are compared on all exported columns.
    """
    duplicate_ids = log.groupBy("transaction_id").count().filter(col("count") > 1)
    versions = (
        keep_keys(log, "transaction_id", stage(duplicate_ids, "repeated"))
        .groupBy(*map(named, exported_columns(log)))
        .agg(
            count("*").alias("_n"),
            F.min("row_id").alias("_min"),
            F.max("row_id").alias("_max"),
        )
    )
    outcome = struct("outcome")
    return versions.groupBy("transaction_id").agg(
        F.sum("_n").alias("n_rows"),
        F.min("_min").alias("first_row_id"),
        F.max("_max").alias("last_row_id"),
        count("*").alias("n_versions"),
        (F.min(outcome) != F.max(outcome)).alias("outcome_differs"),
    )


def audit_ordering(attempts: DataFrame) -> DataFrame:
    """Count each student's attempts that tie on the minute, reorder by seconds, or arrive late."""
    timestamps = attempts.select("student_id", "event_minute", "event_ts", "row_id")
    scan = OrderedScan(stage(timestamps, "times"))
    running_max_minute = scan.over(["student_id"], ["row_id"]).running_max(
        "event_minute"
    )
    log_rank = scan.over(["student_id", "event_minute"], ["row_id"]).running_count()
    timestamp_rank = scan.over(
        ["student_id", "event_minute"], ["event_ts", "row_id"]
    ).running_count()
    flagged = scan.with_columns(
        {
            # The second attempt in a minute counts twice, to include the first in the tie count.
            "ties": when(log_rank == 1, 0).when(log_rank == 2, 2).otherwise(1),
            "moved": log_rank != timestamp_rank,
            "late": running_max_minute > col("event_minute"),
        }
    )
    return flagged.groupBy("student_id").agg(
        count("*").alias("n_attempts"),
        F.sum("ties").alias("n_tied"),
        count_if("moved").alias("n_moved"),
        count_if("late").alias("n_late"),
    )


def audit_age_fanout(
    attempts: DataFrame, survey: DataFrame, spec: LogSpec = TUTOR_LOG
) -> DataFrame:
    """Measure how join fan-out distorts the features of students with multiple age answers.

    Each duplicate of an attempt adds its duration again, plus a spurious ``Same`` move, so the
    effect can be computed without materializing the duplicates.
    """
    age_stats = (
        extract_demographic_answers(survey, spec)
        .groupBy("student_id")
        .agg(count("age"), F.min("age"), F.max("age"))
        .toDF("student_id", "n_ages", "min_age", "max_age")
        .filter(col("n_ages") > 1)
    )
    progress = build_progress(attempts, "session_id", "box", "step_duration")
    student_stats = (
        progress.with_columns({"step_order": progress.step_order()})
        .groupBy("student_id")
        .agg(
            count("*").alias("n_attempts"),
            count_if(col("step_order") == "Same").alias("n_same_last"),
            zeroifnull(stable_sum("step_duration")).alias("duration"),
        )
    )
    n_attempts = col("n_attempts")
    extra_copies = col("n_ages") - 1
    return age_stats.join(student_stats, "student_id").select(
        *age_stats.columns,
        "n_attempts",
        (n_attempts * col("n_ages")).alias("n_engineered"),
        (col("n_same_last") + n_attempts * extra_copies).alias("n_same_all"),
        "n_same_last",
        (col("duration") * extra_copies).alias("extra_duration"),
    )


def measure_feature_leakage(
    attempts: DataFrame, survey: DataFrame, spec: LogSpec = TUTOR_LOG
) -> DataFrame:
    """Measure label leakage for each engineered feature. Ratios are binned in steps of 0.1."""
    progress = build_progress(attempts, "session_id", "box", "label")
    progress.attach_attribute(get_latest_demographics(survey, spec))

    def bin_accuracy(history: History, include_current: bool) -> Column:
        n_correct = progress.n_successes(history, include_current)
        return floor(
            try_divide(n_correct * 10, progress.n_events(history, include_current))
        )

    features = {
        "problem_pc": bin_accuracy(progress.sitting, True),
        "total_pc": bin_accuracy(progress.lifetime, True),
        "prior_problem_pc": bin_accuracy(progress.sitting, False),
        "prior_total_pc": bin_accuracy(progress.lifetime, False),
        "step_order": progress.step_order(),
    }
    features_df = progress.with_columns(features)
    leakage_df = screen_label_leakage(features_df, "label", [*features, "sex", "age"])
    return leakage_df.withColumnRenamed("column_name", "feature_name").drop(
        "distinct_ratio"
    )


def detect_profile_drift(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare each column's profiling verdict in every update batch against the base log."""
    columns = exported_columns(log)
    base_profile = rate_columns(log, columns).select(
        "column_name", col("verdict").alias("base_verdict")
    )
    batch_profiles = rate_columns(
        stage(updates.distinct(), "updates"), columns, by=["batch_no"]
    ).toDF("batch_no", "column_name", "batch_rows", "batch_nulls", "batch_verdict")
    has_drifted = col("batch_verdict") != col("base_verdict")
    return attach_attribute(batch_profiles, base_profile, "column_name").withColumn(
        "drifted", has_drifted
    )

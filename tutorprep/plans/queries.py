"""Query entry points that run the batch jobs on a directory of tables.

Queries that write datasets use a new subdirectory of the session's shared directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tutorprep.operators.columns import move_last
from tutorprep.operators.components import group_linked_members
from tutorprep.operators.rows import drop_null_rows
from tutorprep.plans import demographics, export, histories, steps, validation
from tutorprep.plans.export import (
    CLEANED_SPLITS,
    ENGINEERED_SPLITS,
    DatasetExport,
    ExportOptions,
)
from tutorprep.sources import exports
from tutorprep.spec import LogSpec
from tutorprep.study import Study

OTHER_STUDY_PATH = resources.files("tutorprep") / "studies/language_background.json"


def prepare_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven datasets from raw CSV exports and return their manifest."""
    study = Study(spark, data_dir)
    exports_dir = study.unpacked_exports()
    out_dir = study.new_folder("datasets")
    manifest = export.prepare_from_csv(
        spark, exports_dir, study.blocklist, study.assignments, out_dir
    )
    return manifest.drop("reused")


def export_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven datasets from the log table as gzipped CSV and return their manifest."""
    study = Study(spark, data_dir)
    out_dir = study.new_folder("datasets")
    options = ExportOptions(compressed=True)
    lookup_tables = study.blocklist, study.assignments
    return export.export_datasets(study.log, *lookup_tables, out_dir, options).drop(
        "reused"
    )


def csv_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unique names to each export's header fields and check for missing fields."""
    return exports.describe_header_fields(Study(spark, data_dir).export_lines)


def read_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into the log schema, with rows numbered in file order."""
    study = Study(spark, data_dir)
    parsed = exports.read_log_csv(spark, study.unpacked_exports(), keep_unknown=False)
    parsed.write_set_aside(study.new_folder("log"))
    return parsed.rows


def survey_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graded survey answers that cleaning removes from the log."""
    return Study(spark, data_dir).survey


def validate_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned attempts that pass all validation rules, with typed columns."""
    study = Study(spark, data_dir)
    valid, _ = validation.write_validation_result(
        study.log, study.blocklist, study.new_folder("checked")
    )
    return valid


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned attempts that fail validation, each with all of its failed rules."""
    study = Study(spark, data_dir)
    _, rejected = validation.write_validation_result(
        study.log, study.blocklist, study.new_folder("checked")
    )
    validated_columns = (
        "student_id",
        "session_id",
        "event_time",
        "step_duration",
        "outcome",
        "selection",
    )
    return rejected.select("row_id", "transaction_id", *validated_columns, "reasons")


def latest_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's latest sex and age, with answer counts."""
    answers = demographics.extract_demographic_answers(Study(spark, data_dir).survey)
    return demographics.aggregate_latest_answers(answers).drop(
        "sex_row_id", "age_row_id"
    )


def session_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sessions in order of first appearance in the sorted log."""
    return histories.list_sessions(Study(spark, data_dir).attempts)


def running_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the student's cumulative duration and accuracy at each attempt."""
    return histories.compute_running_progress(Study(spark, data_dir).attempts)


def prior_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the student's accuracy before each attempt, which avoids label leakage."""
    return histories.compute_prior_accuracy(Study(spark, data_dir).attempts)


def features_exact_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running features with attempts ordered by full event timestamp."""
    return histories.compute_exact_time_features(Study(spark, data_dir).attempts)


def step_order_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each attempt's transition from the previous box, per student and session."""
    return histories.classify_box_moves(Study(spark, data_dir).attempts).drop(
        "prev_problem"
    )


def problem_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running duration and accuracy at each attempt within its problem visit."""
    return histories.compute_visit_progress(Study(spark, data_dir).attempts)


def student_step_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts and hint requests to one row per student and step."""
    study = Study(spark, data_dir)
    return steps.build_student_steps(study.log, study.blocklist)


def event_log_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running features for the ``events`` table, a log with a different schema."""
    return histories.compute_user_event_progress(Study(spark, data_dir).read("events"))

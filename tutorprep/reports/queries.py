"""Query entry points that run each report against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tutorprep.reports import audits, estimates, summaries
from tutorprep.study import Study


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows and students each cleaning rule removes."""
    study = Study(spark, data_dir)
    return audits.compute_cleaning_funnel(study.log, study.blocklist)


def blocklist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid transactions missing from the blocklist, and entries that match no invalid one."""
    study = Study(spark, data_dir)
    return audits.audit_blocklist(study.log, study.blocklist)


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who are in multiple splits, unassigned, or assigned but absent from the log."""
    study = Study(spark, data_dir)
    return audits.audit_splits(study.log, study.assignments)


def shared_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions shared by multiple students and flag those that span splits."""
    study = Study(spark, data_dir)
    return audits.find_shared_sessions(study.attempts, study.assignments)


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts used by multiple people concurrently."""
    return audits.find_shared_accounts(Study(spark, data_dir).attempts)


def misdated_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid attempts with outlier timestamps, as candidates for the blocklist."""
    return audits.find_misdated_attempts(Study(spark, data_dir).attempts)


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions and report whether the duplicates conflict."""
    return audits.find_duplicate_transactions(Study(spark, data_dir).log)


def ordering_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how timestamp ties and late-arriving rows affect each student's attempt order."""
    return audits.audit_ordering(Study(spark, data_dir).attempts)


def age_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how repeated age answers duplicate attempts and distort their features."""
    study = Study(spark, data_dir)
    return audits.audit_age_fanout(study.attempts, study.survey)


def feature_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the engineered features for label leakage."""
    study = Study(spark, data_dir)
    return audits.measure_feature_leakage(study.attempts, study.survey)


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns whose profiling verdict differs between an update batch and the base log."""
    study = Study(spark, data_dir)
    return audits.detect_profile_drift(study.log, study.updates)


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the splits by size, label balance, mean step duration and demographics."""
    study = Study(spark, data_dir)
    return summaries.summarize_split_balance(
        study.attempts, study.demographics, study.assignments
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duration, accuracy and moves between boxes per student and session."""
    return summaries.summarize_sessions(Study(spark, data_dir).attempts)


def student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each student's demographics, activity, and first and last session accuracy."""
    study = Study(spark, data_dir)
    return summaries.summarize_students(study.attempts, study.demographics)


def navigation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy and mean step duration by problem and move type."""
    return summaries.summarize_navigation_outcomes(Study(spark, data_dir).attempts)


def box_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the box-to-box transitions within each problem."""
    return summaries.summarize_box_transitions(Study(spark, data_dir).attempts)


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each skill's error rate and mean step duration by practice opportunity."""
    return summaries.compute_learning_curves(Study(spark, data_dir).attempts)


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles per problem and outcome, to detect idle time."""
    return estimates.estimate_duration_quantiles(Study(spark, data_dir).attempts)


def active_students_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct student and session counts per day, week and month."""
    return estimates.estimate_active_students(Study(spark, data_dir).attempts)


def frequent_errors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most common wrong answers."""
    return estimates.find_frequent_errors(Study(spark, data_dir).attempts)

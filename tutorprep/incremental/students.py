"""Incrementally maintained tables with one row per student: demographics and split assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from tutorprep.incremental.features import in_delivery_order
from tutorprep.incremental.versions import (
    BASE_LABEL,
    DELIVERY_COLUMNS,
    base_deliveries,
    newest_versions,
    update_deliveries,
)
from tutorprep.operators.columns import select_as
from tutorprep.operators.joins import exclude_keys, screen_rows
from tutorprep.operators.rows import filter_equal, drop_null_rows, union_all
from tutorprep.operators.splitting import conflicting_splits, hash_split, settled_splits
from tutorprep.plans.cleaning import clean_log
from tutorprep.plans.demographics import get_latest_demographics
from tutorprep.plans.routing import route_log
from tutorprep.sources.datasets import write_table
from tutorprep.sources.keyed_table import KeyedTable
from tutorprep.spec import TUTOR_LOG, LogSpec
from tutorprep.workspace import stage


def _get_survey_versions(
    deliveries: DataFrame, blocklist: DataFrame, spec: LogSpec
) -> DataFrame:
    """Return all versions of the transactions that were a survey answer in any version.

    Only these need to be merged. The prefilter's few false positives are harmless: they keep all
    their versions and yield no answer.
    """
    key = "transaction_id"
    key_hash = xxhash64("transaction_id")
    survey_hashes = clean_log(deliveries, None, spec).survey.select(key_hash)
    candidates, _ = screen_rows(
        drop_null_rows(deliveries, [key]), key_hash, survey_hashes
    )
    versions = route_log(candidates, blocklist, spec).select(
        key,
        *DELIVERY_COLUMNS,
        "_is_base",
        "route",
        "student_id",
        "selection",
        "input_text",
    )
    return stage(versions, "versions")


def _get_current_demographics(versions: DataFrame, spec: LogSpec) -> DataFrame:
    survey = filter_equal(
        in_delivery_order(newest_versions(versions)), "route", "survey"
    )
    return get_latest_demographics(survey, spec)


def _diff_students(stored: DataFrame, current: DataFrame) -> DataFrame:
    old = select_as(
        stored, {"student_id": "old_id", "sex": "old_sex", "age": "old_age"}
    )
    is_unchanged = col("sex").eqNullSafe(col("old_sex")) & col("age").eqNullSafe(
        col("old_age")
    )
    change_kind = (
        when(col("old_id").isNull(), "inserted")
        .when(col("student_id").isNull(), "deleted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return old.join(current, col("old_id") == col("student_id"), "full").select(
        coalesce("student_id", "old_id").alias("student_id"),
        change_kind.alias("change_kind"),
        *("old_sex", "old_age", "sex", "age"),
    )


def refresh_demographics(
    log: DataFrame,
    updates: DataFrame,
    blocklist: DataFrame,
    output_dir: str,
    spec: LogSpec = TUTOR_LOG,
) -> DataFrame:
    """Merge updates into the ``<output_dir>/students`` table and return a per-student change report.

    The table is initialized from the base log. A corrected answer keeps its position among the
    student's answers, and retracting the latest answer restores the previous one.
    """
    table = KeyedTable(log.sparkSession, f"{output_dir}/students", ["student_id"])
    base_rows = base_deliveries(log).withColumn("_is_base", lit(True))
    update_rows = update_deliveries(updates).withColumn("_is_base", lit(False))
    versions = _get_survey_versions(base_rows.unionByName(update_rows), blocklist, spec)
    table.upsert(
        BASE_LABEL, _get_current_demographics(versions.filter("_is_base"), spec)
    )

    current = _get_current_demographics(versions, spec)
    report = write_table(
        _diff_students(table.read(), current), f"{output_dir}/reports/changes"
    )
    upserts = report.filter(col("change_kind").isin("inserted", "updated"))
    table.upsert(
        table.next_label("refresh"),
        upserts.select(*current.columns),
        remove=filter_equal(report, "change_kind", "deleted"),
    )
    return report


def extend_splits(
    logs: list[DataFrame], assignments: DataFrame, output_dir: str
) -> DataFrame:
    """Assign every student a split in ``<output_dir>/assignments``, and return that table.

    The split comes from ``assignments``, falling back to a hash of the student ID. Students
    already in the table are never reassigned.
    """
    table = KeyedTable(
        assignments.sparkSession, f"{output_dir}/assignments", ["student_id"]
    )
    write_table(
        conflicting_splits(assignments, "student_id"),
        f"{output_dir}/reports/split_conflicts",
    )

    listed = settled_splits(assignments, "student_id").withColumnRenamed(
        "split_name", "listed"
    )
    student_ids = union_all(
        drop_null_rows(log, ["student_id"]).select("student_id") for log in logs
    )
    students = hash_split(
        student_ids.distinct().join(listed, "student_id", "full"), "student_id"
    ).select(
        "student_id",
        coalesce("listed", "split_name").alias("split_name"),
        when(col("listed").isNull(), "hashed").otherwise("listed").alias("origin"),
    )
    if table.labels():
        students = exclude_keys(students, "student_id", table.read())
    table.upsert(table.next_label("extension"), students)
    return table.read()

"""Derive each student's sex and age from the survey answers in the log.

Answers are always ordered by log position (``row_id``), never by event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when

from tutorprep.functions.parsing import UNSIGNED_NUMBER, to_float
from tutorprep.operators.rows import (
    filter_equal,
    filter_numeric_answers,
    quarantine_rows,
    drop_null_rows,
    union_all,
)
from tutorprep.operators.scan import OrderedScan
from tutorprep.spec import TUTOR_LOG, LogSpec
from tutorprep.workspace import stage


def _parse_age() -> Column:
    return to_float(col("input_text"), rf"{UNSIGNED_NUMBER} *")


def extract_demographic_answers(
    survey: DataFrame, spec: LogSpec = TUTOR_LOG
) -> DataFrame:
    """Return all answers to the sex question, including nulls, and all numeric age answers.

    Each row populates either ``sex_row_id`` and ``sex``, or ``age_row_id`` and ``age``.
    """
    selection = col("selection")
    row_id = col("row_id")
    is_sex_question = selection == spec.sex_question
    has_age = col("age").isNotNull()
    return (
        drop_null_rows(survey, ["student_id"])
        .filter(selection.isin(spec.sex_question, spec.age_question))
        .withColumn("age", when(~is_sex_question, _parse_age()))
        .filter(is_sex_question | has_age)
        .select(
            "student_id",
            when(is_sex_question, col("input_text")).alias("sex"),
            when(is_sex_question, row_id).alias("sex_row_id"),
            "age",
            when(has_age, row_id).alias("age_row_id"),
        )
    )


def find_invalid_ages(survey: DataFrame, spec: LogSpec = TUTOR_LOG) -> DataFrame:
    """Return the age answers that start with a digit but fail to parse, such as ``20 years``."""
    answers = filter_equal(
        drop_null_rows(survey, ["student_id"]), "selection", spec.age_question
    )
    numeric_answers = filter_numeric_answers(answers, "input_text")
    return quarantine_rows(numeric_answers, {"age": _parse_age().isNotNull()})[1]


def latest_answer_aggregates() -> dict[str, Column]:
    """Return aggregates that pick the latest sex and age from ``extract_demographic_answers``."""
    return {
        "sex": max_by("sex", "sex_row_id"),
        "sex_row_id": F.max("sex_row_id"),
        "age": max_by("age", "age_row_id"),
        "age_row_id": F.max("age_row_id"),
    }


def aggregate_latest_answers(answers: DataFrame) -> DataFrame:
    """Aggregate demographic answers to each student's latest sex, latest age and answer counts."""
    return answers.groupBy("student_id").agg(
        *(expr.alias(name) for name, expr in latest_answer_aggregates().items()),
        count("sex_row_id").alias("n_sex_answers"),
        count("age_row_id").alias("n_ages"),
    )


def get_latest_demographics(survey: DataFrame, spec: LogSpec = TUTOR_LOG) -> DataFrame:
    """Return one ``sex`` and ``age`` per student, so a join to the attempts does not fan out."""
    return aggregate_latest_answers(extract_demographic_answers(survey, spec)).select(
        "student_id", "sex", "age"
    )


def get_demographics_per_age(survey: DataFrame, spec: LogSpec = TUTOR_LOG) -> DataFrame:
    """Return one row per valid age answer, with the student's latest sex.

    ``copy_no`` numbers each student's rows from 1 to ``n_copies``. A student who answered only the
    sex question gets one row with a null age.
    """
    answers = stage(extract_demographic_answers(survey, spec), "answers")
    students = aggregate_latest_answers(answers)
    scan = OrderedScan(
        drop_null_rows(answers, ["age"]).select("student_id", "age", "age_row_id")
    )
    age_window = scan.over(["student_id"], ["age_row_id"])
    age_window.attach(
        students.select("student_id", "sex", col("n_ages").alias("n_copies"))
    )
    with_age = scan.with_columns({"copy_no": age_window.running_count().cast("int")})
    without_age = students.filter(col("n_ages") == 0).select(
        "student_id", "sex", lit(1).alias("copy_no"), lit(1).alias("n_copies")
    )
    all_students = union_all([with_age, without_age])
    return all_students.select("student_id", "copy_no", "n_copies", "sex", "age")

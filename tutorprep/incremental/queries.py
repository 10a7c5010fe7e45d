"""Query entry points for the incremental jobs. Each writes its table to a new directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorprep.incremental import blocking, students
from tutorprep.plans.validation import get_valid_attempts
from tutorprep.study import Study


def refresh_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply survey updates to the stored student table, and report the changes."""
    study = Study(spark, data_dir)
    output_dir = study.new_folder("students")
    return students.refresh_demographics(
        study.log, study.updates, study.blocklist, output_dir
    )


def apply_blocklist_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the blocklist retroactively to stored running totals."""
    study = Study(spark, data_dir)
    progress = blocking.ProgressTable(spark, study.new_folder("progress"))
    progress.create(get_valid_attempts(study.log))
    return progress.apply_blocklist(study.blocklist)


def extend_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign splits to new and unlisted students, preserving existing assignments."""
    study = Study(spark, data_dir)
    output_dir = study.new_folder("splits")
    return students.extend_splits(
        [study.log, study.updates], study.assignments, output_dir
    )

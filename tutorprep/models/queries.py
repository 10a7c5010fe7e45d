"""Model queries over a directory of tables. Models and reports are saved to new directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tutorprep.models import ability, scoring, skills, tracing
from tutorprep.operators.rows import split_by_value, filter_equal
from tutorprep.plans.steps import build_student_steps
from tutorprep.spec import SKILL_MODELS
from tutorprep.study import Study


def ability_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate each student's ability and each step's difficulty."""
    return ability.fit_ability_difficulty(Study(spark, data_dir).attempts)


def knowledge_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's prior knowledge, learn, guess and slip probabilities."""
    return tracing.fit_knowledge_tracing(Study(spark, data_dir).attempts)


def compare_skill_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each of the log's skill models on first attempts and evaluate it on held-out students."""
    study = Study(spark, data_dir)
    steps = build_student_steps(study.log, study.blocklist, skill_models=SKILL_MODELS)
    return skills.compare_skill_models(steps, study.assignments, SKILL_MODELS)

"""Build the student-step table, the unit of analysis for models that use only first attempts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from tutorprep.functions.sums import stable_sum
from tutorprep.operators.rows import passes_all_rules
from tutorprep.plans.histories import VISIT_KEYS
from tutorprep.plans.routing import route_log
from tutorprep.plans.validation import attempt_rules, select_typed_columns
from tutorprep.spec import TUTOR_LOG, LogSpec


def build_student_steps(
    log: DataFrame,
    blocklist: DataFrame,
    spec: LogSpec = TUTOR_LOG,
    skill_models: Sequence[str] = ("kc_default",),
) -> DataFrame:
    """Return one row per student, problem visit and box, with the skills of its first action.

    Hint requests, which cleaning drops, are included if they pass every validation rule except
    ``outcome``. ``first_action`` is ``CORRECT``, ``INCORRECT`` or ``HINT``, which distinguishes a
    correct answer given after a hint from an unassisted one.
    """
    spec = replace(
        spec, dropped=tuple(name for name in spec.dropped if name not in skill_models)
    )
    is_hint = col("route") == "hint"
    hint_rules = {
        name: rule for name, rule in attempt_rules().items() if name != "outcome"
    }
    is_valid_action = (col("route") == "attempt") | (
        is_hint & passes_all_rules(hint_rules)
    )
    action = (
        when(is_hint, "HINT").when(col("label") == 1, "CORRECT").otherwise("INCORRECT")
    )
    first_event = F.min(struct("event_minute", "row_id", "action", *skill_models))
    return (
        select_typed_columns(route_log(log, blocklist, spec).filter(is_valid_action))
        .withColumn("action", action)
        .groupBy("student_id", *VISIT_KEYS, "box")
        .agg(
            *(first_event[name].alias(name) for name in skill_models),
            first_event["row_id"].alias("first_row_id"),
            first_event["event_minute"].alias("first_minute"),
            first_event["action"].alias("first_action"),
            count_if(col("action") == "CORRECT").alias("n_correct"),
            count_if(col("action") == "INCORRECT").alias("n_incorrect"),
            count_if(col("action") == "HINT").alias("n_hints"),
            stable_sum("step_duration").alias("step_duration"),
        )
    )

"""The schema of a tutoring log and the study-specific values that the jobs depend on."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace

# Maps each raw column to its deduplicated CSV header, in the default export order.
EXPORT_HEADERS = {
    "export_row": "Row",
    "sample_name": "Sample Name",
    "transaction_id": "Transaction Id",
    "student_id": "Anon Student Id",
    "session_id": "Session Id",
    "logged_time": "Time",
    "time_zone": "Time Zone",
    "duration_sec": "Duration (sec)",
    "response_type": "Student Response Type",
    "response_subtype": "Student Response Subtype",
    "tutor_response_type": "Tutor Response Type",
    "tutor_response_subtype": "Tutor Response Subtype",
    "level_section": "Level (Section)",
    "problem_name": "Problem Name",
    "problem_view": "Problem View",
    "problem_start_time": "Problem Start Time",
    "step_name": "Step Name",
    "attempt_at_step": "Attempt At Step",
    "is_last_attempt": "Is Last Attempt",
    "outcome": "Outcome",
    "selection": "Selection",
    "selection_1": "Selection.1",
    "action_name": "Action",
    "action_1": "Action.1",
    "input_text": "Input",
    "input_1": "Input.1",
    "feedback_text": "Feedback Text",
    "feedback_classification": "Feedback Classification",
    "help_level": "Help Level",
    "total_num_hints": "Total Num Hints",
    "condition_name": "Condition Name",
    "kc_default": "KC (Default)",
    "kc_category_default": "KC Category (Default)",
    "kc_tutored": "KC (tutored-only)",
    "kc_category_tutored": "KC Category (tutored-only)",
    "kc_description": "KC (tutored-only-description)",
    "kc_category_description": "KC Category (tutored-only-description)",
    "kc_skill": "KC (skill-tutorONLY)",
    "kc_category_skill": "KC Category (skill-tutorONLY)",
    "kc_produce_explain": "KC (produce_explain-tutorONLY)",
    "kc_category_produce_explain": "KC Category (produce_explain-tutorONLY)",
    "kc_answer": "KC (answer-tutorONLY)",
    "kc_category_answer": "KC Category (answer-tutorONLY)",
    "kc_single": "KC (Single-KC)",
    "kc_category_single": "KC Category (Single-KC)",
    "kc_unique_step": "KC (Unique-step)",
    "kc_category_unique_step": "KC Category (Unique-step)",
    "school": "School",
    "class_name": "Class",
    "tool_event_time": "CF (tool_event_time)",
    "tutor_event_time": "CF (tutor_event_time)",
    "unnamed_51": "Unnamed: 51",
    "unnamed_52": "Unnamed: 52",
}

# Alternative knowledge component (KC) models; each column assigns a skill to every step.
SKILL_MODELS = tuple(
    name
    for name in EXPORT_HEADERS
    if name.startswith("kc_") and not name.startswith("kc_category")
)

# Export-style headers for the columns that the jobs rename or add.
DERIVED_TITLES = {
    "step_duration": "Step Duration",
    "event_time": "Time",
    "event_date": "New Date",
    "event_minute": "New Time",
    "sex": "Sex",
    "age": "Age",
    "problem_duration": "Problem Duration",
    "total_duration": "Total Duration",
    "problem_pc": "Problem PC",
    "total_pc": "Total PC",
    "step_order": "Step Order",
}

# Raw columns excluded from training, grouped by reason.
UNUSABLE_COLUMNS = {
    "empty": (
        "response_subtype",
        "tutor_response_subtype",
        "feedback_classification",
        "kc_category_default",
        "kc_category_tutored",
        "kc_category_description",
        "kc_category_skill",
        "kc_category_produce_explain",
        "kc_category_answer",
        "kc_category_single",
        "kc_category_unique_step",
        "class_name",
        "unnamed_51",
        "unnamed_52",
    ),
    "single-valued": (
        "sample_name",
        "time_zone",
        "level_section",
        "kc_single",
        "school",
    ),
    "uninformative": (
        "export_row",
        "logged_time",
        "problem_start_time",
        "step_name",
        "action_1",
        "input_1",
        "total_num_hints",
        "kc_tutored",
        "kc_produce_explain",
        "kc_unique_step",
        "tool_event_time",
    ),
    "mostly missing": ("kc_description", "kc_skill", "kc_answer"),
    "gives the outcome away": (
        "tutor_response_type",
        "is_last_attempt",
        "selection_1",
        "action_name",
        "feedback_text",
    ),
    "describes hints only": ("response_type", "help_level"),
}

# Columns that the jobs read in addition to ``row_id``, listed by their names after renaming.
REQUIRED_COLUMNS = (
    "transaction_id",
    "student_id",
    "session_id",
    "event_time",
    "step_duration",
    "problem_name",
    "response_type",
    "selection",
    "input_text",
    "outcome",
)

# Columns that the jobs add. A raw column that collides with one of these is renamed.
DERIVED_COLUMNS = (
    "blocked",
    "route",
    "reasons",
    "event_date",
    "event_minute",
    "event_ts",
    "box",
    "label",
    "copy_no",
    "n_copies",
    "sex",
    "age",
    "problem_duration",
    "total_duration",
    "problem_pc",
    "total_pc",
    "step_order",
    "bucket_no",
    "split_name",
    "dataset",
)


@dataclass(frozen=True)
class LogSpec:
    """Schema and job configuration for one log format.

    After ``renamed`` is applied, a log must have ``row_id`` and the ``REQUIRED_COLUMNS``. Every
    other column that is not in ``dropped`` is passed through to the outputs.

    A file must have the ``required`` columns, or all of ``headers`` if that is None. Event times
    must match ``yyyy-MM-dd HH:mm:ss``, unless ``date_formats`` gives Spark datetime patterns, such
    as ``M/d/yyyy``, for the part before the space. The survey has one categorical question (e.g.
    sex) and one numeric question (e.g. age); ``answer_names`` renames the resulting features.

    Configure another study with ``LogSpec.from_json``, or ``dataclasses.replace`` on ``TUTOR_LOG``.
    """

    headers: Mapping[str, str]
    dropped: tuple[str, ...]
    renamed: Mapping[str, str]
    survey_problem: str
    sex_question: str
    age_question: str
    hint_responses: tuple[str, ...]
    buttons: tuple[str, ...]
    problem_spellings: Mapping[str, str]
    labels: Mapping[str, int]
    box_marker: str
    date_formats: tuple[str, ...] = ()
    required: tuple[str, ...] | None = None
    answer_names: Mapping[str, str] = field(default_factory=dict)

    @staticmethod
    def from_json(text: str) -> LogSpec:
        """Build a spec from a JSON object of overrides to ``TUTOR_LOG``.

        Each field replaces its default, except ``headers``, which is merged with the default.
        """
        overrides = json.loads(text)
        if unknown := set(overrides) - {f.name for f in fields(LogSpec)}:
            raise ValueError(f"A study description has no fields {sorted(unknown)}")
        values = {
            key: tuple(v) if isinstance(v, list) else v for key, v in overrides.items()
        }
        values["headers"] = {**TUTOR_LOG.headers, **overrides.get("headers", {})}
        spec = replace(TUTOR_LOG, **values)
        if unknown := {*spec.dropped, *spec.renamed, *(spec.required or ())} - set(
            spec.headers
        ):
            raise ValueError(
                f"The study description gives no headers for {sorted(unknown)}"
            )
        return spec

    @property
    def required_headers(self) -> list[str]:
        names = self.headers if self.required is None else self.required
        return [self.headers[name] for name in names]

    @property
    def titles(self) -> dict[str, str]:
        """Export-style headers by column name, for users and tools that expect them."""
        derived_titles = set(DERIVED_TITLES.values())
        raw_titles = {
            name: title
            for name, title in self.headers.items()
            if title not in derived_titles
        }
        return raw_titles | DERIVED_TITLES

    @property
    def unread(self) -> tuple[str, ...]:
        """The dropped columns that no job reads, which can be pruned up front."""
        return tuple(name for name in self.dropped if name not in REQUIRED_COLUMNS)

    def without_unread(self) -> LogSpec:
        """Return the spec for this log after its ``unread`` columns have been pruned."""
        remaining = tuple(name for name in self.dropped if name in REQUIRED_COLUMNS)
        return replace(self, dropped=remaining)


# Default spec, matching the logs of the tutor for English articles.
TUTOR_LOG = LogSpec(
    headers=EXPORT_HEADERS,
    dropped=tuple(name for names in UNUSABLE_COLUMNS.values() for name in names),
    renamed={"duration_sec": "step_duration", "tutor_event_time": "event_time"},
    survey_problem="survey",
    sex_question="dorminComboBox1",
    age_question="dorminTextField1",
    hint_responses=("HINT_REQUEST",),
    buttons=("dorminButton1", "done"),
    problem_spellings={"articleTutorA": "articleTutor-A"},
    labels={"CORRECT": 1, "INCORRECT": 0},
    box_marker="Box",
)

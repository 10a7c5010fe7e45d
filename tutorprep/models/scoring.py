"""Apply a saved outcome model to the raw exports of other classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tutorprep.models.outcome import OutcomeModel, with_model_features
from tutorprep.operators.columns import decode_label, move_last
from tutorprep.operators.ordering import sort_rows
from tutorprep.operators.progress import Progress
from tutorprep.plans.cleaning import clean_log
from tutorprep.plans.demographics import get_latest_demographics
from tutorprep.plans.validation import validate_attempts
from tutorprep.sources.datasets import in_few_files, write_csv, write_table
from tutorprep.sources.exports import read_log_csv
from tutorprep.spec import TUTOR_LOG, LogSpec
from tutorprep.workspace import stage

PREDICTIONS_DATASET = "predictions"
_OUTPUT_HEADERS = {"p_correct": "P(Correct)", "predicted_outcome": "Predicted Outcome"}


def score_exports(
    spark: SparkSession,
    model_dir: str,
    exports_dir: str,
    blocklist: DataFrame | None,
    out_dir: str,
    spec: LogSpec = TUTOR_LOG,
    separator: str | None = ",",
) -> DataFrame:
    """Write the ``predictions`` CSV dataset with the exports' original headers and return its rows.

    The output contains every valid attempt in file order, with its features, ``p_correct``, and
    the predicted and actual outcomes as text. Histories and survey answers are derived only from
    these exports.
    """
    model = OutcomeModel.load(model_dir)
    exports = read_log_csv(
        spark, exports_dir, spec, separator=separator, without=spec.unread
    )
    exports.write_set_aside(out_dir)
    exports.protect(out_dir, [PREDICTIONS_DATASET])
    spec = spec.without_unread()
    cleaned = clean_log(exports.rows, blocklist, spec)
    validated = validate_attempts(cleaned.attempts, spec).staged()
    write_table(in_few_files(validated.rejected), f"{out_dir}/quarantine/attempts")

    features = with_model_features(
        Progress(validated.valid), get_latest_demographics(cleaned.survey, spec)
    )
    scored = decode_label(
        model.predict(features), "predicted", spec.labels, "predicted_outcome"
    )
    scored = move_last(scored.drop("predicted", "label", "box", "event_ts"), "outcome")
    predictions = sort_rows(stage(scored, "scores"), ["row_id"])
    write_csv(
        predictions, f"{out_dir}/{PREDICTIONS_DATASET}", spec.titles | _OUTPUT_HEADERS
    )
    return predictions

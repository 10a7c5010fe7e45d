"""Streaming preparation stages: ingest, clean, merge updates, build features, split and score.

The blocklist and the split assignments are static tables that do not change while a job runs.
"""

from __future__ import annotations

import json
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit

from tutorprep import files
from tutorprep.incremental.features import FeatureTable, feature_inputs
from tutorprep.incremental.versions import merge_versions, store_base, update_deliveries
from tutorprep.models.outcome import OutcomeModel
from tutorprep.operators.rows import filter_equal, union_all
from tutorprep.operators.splitting import (
    SPLIT_NAMES,
    conflicting_splits,
    split_by_group,
)
from tutorprep.plans.cleaning import SURVEY_COLUMNS, attempt_columns
from tutorprep.plans.routing import CLEANED_ROUTES, route_log
from tutorprep.plans.validation import (
    select_text_columns,
    select_typed_columns,
    get_valid_attempts,
)
from tutorprep.sources.datasets import write_table
from tutorprep.sources.exports import parse_exports
from tutorprep.sources.keyed_table import KeyedTable
from tutorprep.spec import TUTOR_LOG, LogSpec
from tutorprep.streaming.sinks import (
    StreamJob,
    append_batch,
    batch_label,
    read_appended,
)
from tutorprep.workspace import cached, stage


def ingest_exports(
    lines: DataFrame,
    folder: str,
    spec: LogSpec = TUTOR_LOG,
    separator: str | None = ",",
) -> StreamJob:
    """Parse files from ``read_exports_stream`` into ``raw_log``, a table any job can consume.

    Rows are numbered in arrival order, and columns that are not in the spec are preserved. The
    job's result is a per-export ingestion summary computed from the stored tables.
    """
    spark = lines.sparkSession
    read_stored = partial(read_appended, spark, folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        """Append the batch, then save the running row count and column names for the next one."""
        progress = files.read_marker(spark, f"{folder}/_progress/{batch_id - 1}")
        n_rows, headers = json.loads(progress) if progress else (0, spec.headers)
        required = tuple(spec.headers) if spec.required is None else spec.required
        exports = parse_exports(
            batch, replace(spec, headers=headers, required=required), separator
        )
        tables = {
            "raw_log": exports.rows.withColumn("row_id", col("row_id") + n_rows),
            "quarantine/records": exports.quarantined,
            "reports/files": exports.files,
        }
        append_batch(tables, folder, batch_id)
        progress = json.dumps([n_rows + exports.rows.count(), exports.headers])
        files.write_marker(spark, f"{folder}/_progress/{batch_id}", progress)

    def read() -> DataFrame:
        summary_inputs = [
            read_stored("reports/files").select("file_name", "accepted"),
            read_stored("quarantine/records").select("file_name", "reasons"),
            read_stored("raw_log").select(
                "file_name", "student_id", "outcome", lit(1).alias("row")
            ),
        ]
        return (
            union_all(summary_inputs)
            .groupBy("file_name")
            .agg(
                bool_or("accepted").alias("accepted"),
                count("row").alias("n_loaded"),
                count("reasons").alias("n_quarantined"),
                count_distinct("student_id").alias("n_students"),
                count("outcome").alias("n_graded"),
            )
        )

    return StreamJob(lines, folder, write_batch, read)


def _get_quarantined_rows(routed: DataFrame, spec: LogSpec) -> DataFrame:
    return select_text_columns(
        attempt_columns(filter_equal(routed, "route", "invalid"), spec)
    )


def clean_stream(
    log: DataFrame, blocklist: DataFrame, folder: str, spec: LogSpec = TUTOR_LOG
) -> StreamJob:
    """Route each row to the attempts, survey answers, quarantine or discarded table.

    The job's result is the union of those four tables, listing every row with its ``route``.
    """
    audit_cols = (
        "row_id",
        "transaction_id",
        "student_id",
        "problem_name",
        "outcome",
        "route",
    )

    def split_by_route(routed: DataFrame) -> dict[str, DataFrame]:
        attempts = attempt_columns(filter_equal(routed, "route", "attempt"), spec).drop(
            "reasons"
        )
        survey = filter_equal(routed, "route", "survey")
        discarded = routed.filter(~col("route").isin("survey", *CLEANED_ROUTES))
        return {
            "attempts": select_typed_columns(attempts),
            "survey_answers": survey.select(*SURVEY_COLUMNS, "problem_name", "route"),
            "quarantine/attempts": _get_quarantined_rows(routed, spec),
            "discarded": discarded.select(*audit_cols),
        }

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            append_batch(split_by_route(batch), folder, batch_id)

    def read() -> DataFrame:
        tables = (
            read_appended(log.sparkSession, folder, name)
            for name in split_by_route(stream)
        )
        return union_all(tables).select(*audit_cols, "reasons")

    stream = route_log(log, blocklist, spec)
    return StreamJob(stream, folder, write_batch, read)


def route_to_splits(
    log: DataFrame,
    blocklist: DataFrame,
    assignments: DataFrame,
    folder: str,
    spec: LogSpec = TUTOR_LOG,
) -> StreamJob:
    """Append each valid attempt to the table for its student's split: dev, cv or test."""
    write_table(
        conflicting_splits(assignments, "student_id"),
        f"{folder}/reports/split_conflicts",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            splits = {
                name: filter_equal(batch, "split_name", name) for name in SPLIT_NAMES
            }
            append_batch(splits, folder, batch_id)

    def read() -> DataFrame:
        return union_all(
            read_appended(log.sparkSession, folder, name) for name in SPLIT_NAMES
        )

    assigned = split_by_group(
        get_valid_attempts(log, blocklist, spec), "student_id", assignments
    )
    return StreamJob(assigned, folder, write_batch, read)


def merge_cleaned(
    log: DataFrame,
    updates: DataFrame,
    blocklist: DataFrame,
    folder: str,
    spec: LogSpec = TUTOR_LOG,
) -> StreamJob:
    """Store the cleaned ``log``, and merge the stream of ``updates`` into it.

    If cleaning removes a transaction's latest version, it is kept as a tombstone so that a
    late-arriving older version cannot restore the transaction.
    """
    table = KeyedTable(log.sparkSession, f"{folder}/cleaned", ["transaction_id"])

    def clean_versions(versions: DataFrame) -> DataFrame:
        routed = route_log(versions, blocklist, spec)
        flagged = routed.withColumn("_kept", col("route").isin(*CLEANED_ROUTES))
        return select_text_columns(attempt_columns(flagged, spec)).drop(
            "route", "reasons"
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_versions(table, batch_label(batch_id), stage(batch, "updates"))

    def read() -> DataFrame:
        return table.read().filter("_kept").drop("_kept")

    store_base(table, log, clean_versions)
    return StreamJob(
        clean_versions(update_deliveries(updates)), folder, write_batch, read
    )


def engineer_stream(
    log: DataFrame, blocklist: DataFrame, folder: str, spec: LogSpec = TUTOR_LOG
) -> StreamJob:
    """Incrementally update ``features`` as attempts and survey answers arrive in any order.

    A late row can change features written long before, so full histories are needed. They are
    stored in tables because a shared account's history would not fit in streaming state.
    """
    features = FeatureTable(log.sparkSession, f"{folder}/features", "row_id", spec)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = stage(
            batch.filter(col("route").isin("survey", *CLEANED_ROUTES)), "batch"
        )
        append_batch(
            {"quarantine/attempts": _get_quarantined_rows(batch, spec)},
            folder,
            batch_id,
        )
        features.refresh(batch_label(batch_id), feature_inputs(batch, spec))

    return StreamJob(
        route_log(log, blocklist, spec), folder, write_batch, features.table.read
    )


def score_updates(
    updates: DataFrame,
    blocklist: DataFrame,
    model_dir: str,
    folder: str,
    spec: LogSpec = TUTOR_LOG,
) -> StreamJob:
    """Score each valid attempt in ``updates`` with a saved baseline model.

    Scores are upserted by ``update_id``, which deduplicates redelivered rows without keeping every
    id in streaming state.
    """
    model = OutcomeModel.load(model_dir)
    scores = KeyedTable(updates.sparkSession, f"{folder}/scores", ["update_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scores.upsert(batch_label(batch_id), batch.distinct())

    scored = model.score(get_valid_attempts(updates, blocklist, spec))
    columns = ("update_id", "transaction_id", "student_id", "label", "p_correct")
    return StreamJob(scored.select(*columns), folder, write_batch, scores.read)

"""Query entry points that run the streaming jobs on a folder of tables.

Each query replays a stored table as a stream of several micro-batches, and returns the job's stored
output once all input has been processed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tutorprep.operators.rows import filter_equal
from tutorprep.spec import TUTOR_LOG
from tutorprep.streaming import monitors, preparation
from tutorprep.streaming.sinks import StreamJob
from tutorprep.streaming.sources import replay_exports, replay_table
from tutorprep.study import Study


def _run_on_replayed_log(
    study: Study, build_job: Callable[..., StreamJob], *lookup_tables: DataFrame
) -> DataFrame:
    """Run a job over the full log, pruning the unused columns from the replay."""
    log = replay_table(study.spark, study.path("tutor_log"), without=TUTOR_LOG.unread)
    folder = study.new_folder("stream")
    spec = TUTOR_LOG.without_unread()
    return build_job(log, study.blocklist, *lookup_tables, folder, spec).catch_up()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each arriving CSV export into the raw log exactly once, and return load counts."""
    study = Study(spark, data_dir)
    lines = replay_exports(spark, study.unpacked_exports())
    return preparation.ingest_exports(lines, study.new_folder("stream")).catch_up()


def stream_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each arriving row to the attempts, survey answers, quarantine or discarded table."""
    study = Study(spark, data_dir)
    log = replay_table(spark, study.path("tutor_log"))
    return preparation.clean_stream(
        log, study.blocklist, study.new_folder("stream")
    ).catch_up()


def stream_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each student's latest sex and age as survey answers arrive."""
    return _run_on_replayed_log(Study(spark, data_dir), monitors.track_demographics)


def stream_student_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each student's total duration, accuracy and current box."""
    return _run_on_replayed_log(Study(spark, data_dir), monitors.track_student_progress)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the arriving attempts that violate each validation rule, per event day."""
    return _run_on_replayed_log(Study(spark, data_dir), monitors.track_quality)


def stream_hourly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track attempt count, accuracy and mean duration per problem and hour."""
    return _run_on_replayed_log(Study(spark, data_dir), monitors.track_hourly_accuracy)


def stream_split_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each arriving attempt to its student's split: dev, cv or test."""
    study = Study(spark, data_dir)
    result = _run_on_replayed_log(study, preparation.route_to_splits, study.assignments)
    attempt_cols = (
        "transaction_id",
        "student_id",
        "session_id",
        "event_minute",
        "label",
    )
    return result.select("row_id", "split_name", *attempt_cols)


def stream_merge_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and delete rows in the stored cleaned table as updates arrive."""
    study = Study(spark, data_dir)
    updates = replay_table(spark, study.path("log_updates"))
    folder = study.new_folder("stream")
    result = preparation.merge_cleaned(
        study.log, updates, study.blocklist, folder
    ).catch_up()
    return result.select(
        "transaction_id",
        col("last_delivery.batch_no").alias("last_batch"),
        *("student_id", "session_id", "step_duration", "problem_name"),
        *("selection", "input_text", "event_time", "outcome"),
    )

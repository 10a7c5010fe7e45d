"""Remove newly blocklisted transactions from stored running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tutorprep.operators.joins import attach_attribute, exclude_keys, lookup
from tutorprep.operators.rows import union_all
from tutorprep.plans.histories import compute_running_progress
from tutorprep.sources.keyed_table import KeyedTable
from tutorprep.workspace import scratch_space, stage

# Stored with the running totals so that they can be recomputed without rereading the log.
_INPUT_COLUMNS = ("transaction_id", "step_duration", "label")
_CUMULATIVE_COLUMNS = ("n_so_far", "total_pc", "total_duration")


class ProgressTable:
    """The output of ``compute_running_progress``, persisted as a keyed table."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["row_id"])
        self._spark = spark

    def create(self, attempts: DataFrame) -> None:
        """Write the running totals of valid attempts, unless the table already exists."""
        if not self.table.labels():
            with scratch_space(self._spark):
                self.table.upsert(
                    "start", compute_running_progress(attempts, *_INPUT_COLUMNS)
                )

    def apply_blocklist(self, blocklist: DataFrame) -> DataFrame:
        """Delete blocklisted rows and recompute the subsequent rows of the affected students.

        Returns every row from before the update, with its ``change_kind`` and current values.
        """
        label = self.table.next_label("blocklist")
        sort_key = struct("event_minute", "row_id")
        with scratch_space(self._spark):
            blocked = self.table.matching("transaction_id", blocklist)
            blocked = stage(
                blocked.select("student_id", "event_minute", "row_id"), "blocked"
            )
            first_blocked = blocked.groupBy("student_id").agg(
                F.min(sort_key).alias("first_gap")
            )
            affected = lookup(self.table.read(), first_blocked, ["student_id"], "inner")
            remaining = exclude_keys(affected, "row_id", blocked)
            recomputed = compute_running_progress(
                remaining, *_INPUT_COLUMNS, "first_gap"
            )
            repaired = recomputed.filter(sort_key > col("first_gap")).drop("first_gap")
            self.table.upsert(label, repaired, remove=blocked)
        return self._report(label)

    def _report(self, label: str) -> DataFrame:
        upserted, removed = self.table.change(label)
        repaired = upserted.select("row_id", lit("repaired").alias("change_kind"))
        remaining = attach_attribute(self.table.read(), repaired, "row_id")
        deleted = self.table.matching("row_id", removed, before=label).select(
            "row_id", "student_id", lit("deleted").alias("change_kind")
        )
        report = union_all([remaining.fillna({"change_kind": "unchanged"}), deleted])
        return report.select(
            "row_id", "student_id", "change_kind", *_CUMULATIVE_COLUMNS
        )

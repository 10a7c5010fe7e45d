"""Load exports in mixed CSV dialects into one log table, numbering student actions by time."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tutorprep.functions.names import named
from tutorprep.operators.scan import OrderedScan
from tutorprep.plans.validation import parse_event_date_and_minute
from tutorprep.sources.datasets import in_few_files, write_tables
from tutorprep.sources.exports import read_log_csv
from tutorprep.spec import TUTOR_LOG, LogSpec
from tutorprep.workspace import scratch_space

_SOURCE_ROW_ID = "_own_row_id"


def _with_leading_id(spec: LogSpec, id_header: str) -> LogSpec:
    """Prepend an ID column to the spec, shifting positional ``Unnamed: N`` headers by one."""
    headers = {
        name: re.sub(
            r"(?<=^Unnamed: )\d+$", lambda match: str(int(match[0]) + 1), header
        )
        for name, header in spec.headers.items()
    }
    return replace(spec, headers={_SOURCE_ROW_ID: id_header, **headers})


def import_exports(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str,
    spec: LogSpec = TUTOR_LOG,
    id_header: str | None = None,
) -> DataFrame:
    """Write the raw ``log`` table and ``reports/unreadable_times``, and return the log.

    Each file's separator and line endings are detected from its header, and dates may use any of
    the spec's ``date_formats``. ``row_id`` is assigned in file order, unless a leading column named
    by ``id_header`` supplies it. Adds ``event_date`` and ``event_minute``, both null if either fails
    to parse, and ``action_no``, which numbers each student's timestamped rows from 1.
    """
    types = {_SOURCE_ROW_ID: "bigint"} if id_header else {}
    spec = _with_leading_id(spec, id_header) if id_header else spec
    time_column = {new: old for old, new in spec.renamed.items()}.get(
        "event_time", "event_time"
    )
    _, minute = parse_event_date_and_minute(named(time_column), spec)
    read_options = {
        "types": types,
        "own_id": _SOURCE_ROW_ID if id_header else None,
        "added": {"event_minute": minute},
    }
    with scratch_space(spark):
        exports = read_log_csv(spark, exports_dir, spec, separator=None, **read_options)
        exports.write_set_aside(out_dir)
        exports.protect(out_dir, ["log"])
        df = exports.rows.withColumn("event_date", col("event_minute").cast("date"))

        has_valid_time = col("event_minute").isNotNull()
        is_action = has_valid_time & col("student_id").isNotNull()
        scan = OrderedScan(df.filter(is_action))
        action_no = scan.over(
            ["student_id"], ["event_minute", "row_id"]
        ).running_count()
        actions = scan.with_columns({"action_no": action_no})
        invalid_times = df.filter(~has_valid_time).select(
            "row_id", "file_name", named(time_column)
        )
        tables = {
            "log": actions.unionByName(df.filter(~is_action), allowMissingColumns=True),
            "reports/unreadable_times": in_few_files(invalid_times),
        }
        return write_tables(tables, out_dir)[0]

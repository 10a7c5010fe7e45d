"""Stage three: write the cleaned and engineered datasets, both in full and split by student.

The output directory contains one CSV dataset for each entry in ``DATASETS``, plus the Parquet
tables ``survey_answers``, ``quarantine/*`` and ``reports/*``.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from tutorprep import files
from tutorprep.functions.csv_text import NULL_MARKERS
from tutorprep.functions.values import translate
from tutorprep.operators.columns import encode_label, move_first, rename_columns
from tutorprep.operators.ordering import sort_rows
from tutorprep.operators.progress import BY_MINUTE, Timeline
from tutorprep.operators.rows import filter_equal, union_all
from tutorprep.operators.splitting import (
    can_broadcast,
    conflicting_splits,
    hash_split,
    split_by_group,
)
from tutorprep.plans.cleaning import clean_log
from tutorprep.plans.demographics import find_invalid_ages
from tutorprep.plans.features import (
    AgePolicy,
    add_features,
    feature_keys,
    student_attributes,
)
from tutorprep.plans.validation import ValidationResult, validate_attempts
from tutorprep.sources.datasets import (
    GZIP,
    PART,
    RUN_MARKER,
    in_few_files,
    read_csv,
    with_places,
    write_csv,
    write_divided_csv,
    write_indexed_csv,
    write_table,
)
from tutorprep.sources.exports import read_log_csv
from tutorprep.spec import TUTOR_LOG, LogSpec
from tutorprep.workspace import run_together, scratch_space


class Dataset(NamedTuple):
    engineered: bool
    split_name: str | None = None

    @property
    def whole(self) -> str:
        """The name of the corresponding full (unsplit) dataset."""
        return "data_engineered" if self.engineered else "data_cleaned"


# The seven output datasets, keyed by name. There is no cleaned test set.
DATASETS = {
    "data_cleaned": Dataset(engineered=False),
    "data_engineered": Dataset(engineered=True),
    "dev_data": Dataset(engineered=False, split_name="dev"),
    "cv_data": Dataset(engineered=False, split_name="cv"),
    "dev_data_engineered": Dataset(engineered=True, split_name="dev"),
    "cv_data_engineered": Dataset(engineered=True, split_name="cv"),
    "test_data_engineered": Dataset(engineered=True, split_name="test"),
}
CLEANED_SPLITS = ("dev_data", "cv_data")
ENGINEERED_SPLITS = (
    "dev_data_engineered",
    "cv_data_engineered",
    "test_data_engineered",
)


@dataclass(frozen=True)
class ExportOptions:
    """Export settings. See ``engineer_features`` for ``ages``, ``validate_attempts`` for ``strict``.

    ``headers`` maps column names to CSV headers, like ``LogSpec.titles``. Columns in ``unwritten``
    are omitted from the CSV files. If ``compressed``, part files are written as ``.csv.gz``.
    """

    spec: LogSpec = TUTOR_LOG
    ages: AgePolicy = "all"
    timeline: Timeline = BY_MINUTE
    strict: bool = False
    headers: Mapping[str, str] = field(default_factory=dict)
    unwritten: tuple[str, ...] = ()
    # The run ID hashes the options' repr. Compression affects no rows, so it may change on resume.
    compressed: bool = field(default=False, repr=False)


class DatasetExport:
    """A job that exports the requested datasets from a log to an output directory.

    The log is cleaned once, and the cleaned and engineered rows are each sorted once; the splits
    are filtered from those results. If only splits are requested, rows outside them are dropped
    before the sort. Without ``assignments``, students are split by hash.
    """

    def __init__(
        self,
        log: DataFrame,
        blocklist: DataFrame | None,
        assignments: DataFrame | None,
        out_dir: str,
        options: ExportOptions = ExportOptions(),
        names: Iterable[str] = DATASETS,
    ):
        self.out_dir = out_dir
        self.spark = log.sparkSession
        self._log = clean_log(log, blocklist, options.spec, screened=True)
        self._assignments = assignments
        self.options = options
        self._codec = GZIP if options.compressed else {}
        self._datasets = {name: DATASETS[name] for name in names}
        self._needs_features = any(
            dataset.engineered for dataset in self._datasets.values()
        )
        self._needs_splits = any(
            dataset.split_name for dataset in self._datasets.values()
        )

    @cached_property
    def cleaned(self) -> DataFrame:
        """Cleaned attempts in file order, with ``split_name`` first if splits are requested."""
        df = self._checked.cleaned if self._needs_features else self._attempts
        return sort_rows(self._wanted(df, engineered=False), ["row_id"])

    @cached_property
    def engineered(self) -> DataFrame:
        """Features sorted by student and time, with ``split_name`` first if splits are requested."""
        timeline = self.options.timeline
        features = add_features(self._checked.valid, self._students, timeline)
        features = rename_columns(features, self.options.spec.answer_names)
        if self._needs_splits:
            features = move_first(features, "split_name")
        sort_keys = dict.fromkeys(
            [timeline.entity, *timeline.order_by, *feature_keys(features)]
        )
        return sort_rows(self._wanted(features, engineered=True), list(sort_keys))

    def write(self, resume: bool = False) -> list[str]:
        """Write the datasets, overwriting existing ones, and return the names of those reused.

        With ``resume``, continue the latest run in the output directory and skip the datasets it
        completed. Partial datasets and those from older runs are rewritten. The inputs and options
        must match the resumed run, but only the options can be verified. If a full dataset is
        complete, its splits are derived from its files rather than recomputed from the log.
        """
        run_id = self._begin_run(resume)
        reused = [
            name
            for name in self._datasets
            if self._run_of(f"{self.out_dir}/{name}") == run_id
        ]
        pending = [name for name in self._datasets if name not in reused]
        pending_by_parent: dict[str, list[str]] = {}
        for name in pending:
            pending_by_parent.setdefault(DATASETS[name].whole, []).append(name)
        splittable = [] if "student_id" in self.options.unwritten else reused
        if any(parent not in splittable for parent in pending_by_parent):
            self._write_side_tables()
        elif pending:
            self._write_conflicts()
        self._together(
            partial(
                self._divide_whole if parent in splittable else self._write_kind,
                names,
                run_id,
            )
            for parent, names in pending_by_parent.items()
        )
        return reused

    def describe(self) -> DataFrame:
        """Compute the same manifest as ``describe_datasets`` in one pass over the sorted rows."""

        def aggregate_totals(df: DataFrame, engineered: bool) -> DataFrame:
            dataset_names = (
                when(lit(split_name is None) | (col("split_name") == split_name), name)
                for name, (is_engineered, split_name) in DATASETS.items()
                if is_engineered == engineered
            )
            per_student = _aggregate_per_student(df, "split_name", self.options.spec)
            return per_student.withColumn(
                "dataset", explode(array_compact(array(*dataset_names)))
            )

        return _build_manifest(
            union_all(
                [
                    aggregate_totals(self.cleaned, False),
                    aggregate_totals(self.engineered, True),
                ]
            )
        )

    def _wanted(self, df: DataFrame, engineered: bool) -> DataFrame:
        splits = [
            name
            for is_engineered, name in self._datasets.values()
            if is_engineered == engineered
        ]
        return (
            df.filter(col("split_name").isin(splits)) if splits and all(splits) else df
        )

    def _begin_run(self, resume: bool) -> str:
        """Start or resume a run and return its ID.

        The ID is written to a marker file in the output directory at the start of the run, and in
        each dataset's directory once that dataset is complete.
        """
        options_hash = hashlib.sha256(repr(self.options).encode()).hexdigest()
        run_id = self._run_of(self.out_dir) if resume else None
        if not run_id:
            run_id = f"{uuid.uuid4().hex} {options_hash}"
            files.write_marker(self.spark, f"{self.out_dir}/{RUN_MARKER}", run_id)
        elif not run_id.endswith(options_hash):
            raise ValueError(
                f"The run in {self.out_dir} had other options, and cannot be resumed"
            )
        return run_id

    @cached_property
    def _attempts(self) -> DataFrame:
        attempts = self._log.attempts
        if not self._needs_splits:
            return attempts
        if self._assignments is None:
            return move_first(
                hash_split(attempts, "student_id").drop("bucket_no"), "split_name"
            )
        assigned = split_by_group(
            attempts, "student_id", self._assignments, keep_unassigned=True
        )
        return move_first(assigned, "split_name")

    @cached_property
    def _checked(self) -> ValidationResult:
        """The staged validation result. First access writes invalid attempts to quarantine."""
        spec = self.options.spec
        strict = self.options.strict
        result = validate_attempts(self._attempts, spec, strict).staged()
        rejected = in_few_files(result.rejected.drop("split_name"))
        write_table(rejected, f"{self.out_dir}/quarantine/attempts")
        return result

    @cached_property
    def _survey(self) -> DataFrame:
        """The survey answers. First access writes them to ``survey_answers``."""
        return write_table(
            in_few_files(self._log.survey), f"{self.out_dir}/survey_answers"
        )

    @cached_property
    def _students(self) -> DataFrame:
        """Each student's sex and ages. First access writes invalid ages to quarantine."""
        spec = self.options.spec
        write_table(
            find_invalid_ages(self._survey, spec), f"{self.out_dir}/quarantine/ages"
        )
        return student_attributes(self._survey, spec, self.options.ages)

    def _write_side_tables(self) -> None:
        """Write the survey, quarantine and report tables.

        This runs before the datasets are written, so a complete dataset always has its side tables.
        """
        if self._needs_features:
            self._together(
                [lambda: self._checked, lambda: self._students, self._write_conflicts]
            )
        else:
            self._together([lambda: self._survey, self._write_conflicts])

    def _write_conflicts(self) -> None:
        if self._needs_splits and self._assignments is not None:
            conflicts = conflicting_splits(self._assignments, "student_id")
            write_table(conflicts, f"{self.out_dir}/reports/split_conflicts")

    def _write_kind(self, names: Sequence[str], run_id: str) -> None:
        """Write the named datasets, which must be all cleaned or all engineered."""
        df = self.engineered if DATASETS[names[0]].engineered else self.cleaned
        self._together(partial(self._write_dataset, name, df, run_id) for name in names)

    def _divide_whole(self, names: Sequence[str], run_id: str) -> None:
        """Write splits from the full dataset's files. They must be all cleaned or all engineered."""
        dataset = DATASETS[names[0]]
        headers = self.options.headers
        df = read_csv(
            self.spark, f"{self.out_dir}/{dataset.whole}", headers, null_markers=()
        )
        df = with_places(df if dataset.engineered else df.drop(df.columns[0]))
        if self._assignments is None:
            df = hash_split(df, "student_id").drop("bucket_no")
        elif can_broadcast(self._assignments, "student_id"):
            df = split_by_group(df, "student_id", self._assignments, broadcast=True)
        else:
            df = split_by_group(df, "student_id", self._assignments).repartition(PART)
        dataset_name = translate(
            col("split_name"), {DATASETS[name].split_name: name for name in names}
        )
        df = (
            df.withColumn("dataset", dataset_name)
            .drop("split_name")
            .filter("dataset IS NOT NULL")
        )
        write_divided_csv(df, "dataset", self.out_dir, names, headers, **self._codec)
        for name in names:
            files.write_marker(
                self.spark, f"{self.out_dir}/{name}/{RUN_MARKER}", run_id
            )

    def _write_dataset(self, name: str, df: DataFrame, run_id: str) -> None:
        (engineered, split_name), path = DATASETS[name], f"{self.out_dir}/{name}"
        df = df.drop(*self.options.unwritten)
        headers = self.options.headers
        if split_name:
            df = filter_equal(df, "split_name", split_name)
        if engineered or split_name:
            write_csv(
                df.drop("split_name", "row_id", "copy_no"), path, headers, **self._codec
            )
        else:
            write_indexed_csv(
                df.drop("split_name"), path, "row_id", headers, **self._codec
            )
        files.write_marker(self.spark, f"{path}/{RUN_MARKER}", run_id)

    def _run_of(self, path: str) -> str | None:
        return files.read_marker(self.spark, f"{path}/{RUN_MARKER}")

    def _together(self, actions: Iterable[Callable[[], object]]) -> None:
        run_together(self.spark, actions)


def read_datasets(
    spark: SparkSession,
    out_dir: str,
    names: Iterable[str],
    headers: Mapping[str, str] | None = None,
    null_markers: Collection[str] = NULL_MARKERS,
) -> DataFrame:
    """Read exported datasets and union them by column name, with the source in ``dataset``."""

    def read_dataset(name: str) -> DataFrame:
        df = read_csv(spark, f"{out_dir}/{name}", headers, null_markers)
        return df.select(lit(name).alias("dataset"), "*")

    return union_all(
        run_together(spark, (partial(read_dataset, name) for name in names))
    )


def _aggregate_per_student(
    df: DataFrame, group_column: str, spec: LogSpec
) -> DataFrame:
    aggregates = [count("*").alias("n_rows"), F.sum("outcome").alias("n_correct")]
    if "step_order" in df.columns:
        aggregates.append(count_if(col("step_order") == "Next").alias("n_next"))
        aggregates.append(F.sum(col("total_pc").cast("double")).alias("total_pc"))
    return (
        encode_label(df, "outcome", spec.labels)
        .groupBy(group_column, "student_id")
        .agg(*aggregates)
    )


def _build_manifest(per_student: DataFrame) -> DataFrame:
    names = explode(lit(list(DATASETS))).alias("dataset")
    placeholder_rows = per_student.sparkSession.range(1).select(names)
    is_engineered = col("dataset").isin("data_engineered", *ENGINEERED_SPLITS)
    return (
        union_all([per_student, placeholder_rows])
        .groupBy("dataset")
        .agg(
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            count("student_id").alias("n_students"),
            zeroifnull(F.sum("n_correct")).alias("n_correct"),
            when(is_engineered, zeroifnull(F.sum("n_next"))).alias("n_next"),
            (F.sum("total_pc") / F.sum("n_rows")).alias("mean_total_pc"),
        )
    )


def describe_datasets(
    spark: SparkSession, out_dir: str, options: ExportOptions = ExportOptions()
) -> DataFrame:
    """Return each dataset's row, student and correct-answer counts, computed from its files.

    Engineered datasets also report their count of ``Next`` transitions and mean ``total_pc``.
    """
    exported = read_datasets(spark, out_dir, DATASETS, options.headers, null_markers=())
    return _build_manifest(_aggregate_per_student(exported, "dataset", options.spec))


def _write_and_describe(job: DatasetExport, resume: bool) -> DataFrame:
    """Write the datasets and return their manifest.

    Its seven rows are collected to the driver because they must outlive the job's staged tables.
    """
    reused = job.write(resume)
    manifest = (
        describe_datasets(job.spark, job.out_dir, job.options)
        if reused
        else job.describe()
    )
    flagged = manifest.withColumn("reused", col("dataset").isin(reused))
    return job.spark.createDataFrame(move_first(flagged, "dataset", "reused").toArrow())


def export_datasets(
    log: DataFrame,
    blocklist: DataFrame | None,
    assignments: DataFrame | None,
    out_dir: str,
    options: ExportOptions = ExportOptions(),
    resume: bool = False,
) -> DataFrame:
    """Clean a log, engineer features, split and write all datasets, and return their manifest.

    The ``reused`` column flags datasets that ``resume`` skipped because they were already complete.
    """
    with scratch_space(log.sparkSession):
        job = DatasetExport(log, blocklist, assignments, out_dir, options)
        return _write_and_describe(job, resume)


def build_csv_export(
    spark: SparkSession,
    exports_dir: str,
    blocklist: DataFrame | None,
    assignments: DataFrame | None,
    out_dir: str,
    options: ExportOptions = ExportOptions(),
    separator: str | None = ",",
) -> DatasetExport:
    """Read a directory of raw exports, report unreadable input, and build a job for the rest.

    Fails after writing the report if no file is accepted and ``out_dir`` already contains datasets.
    """
    spec = options.spec
    exports = read_log_csv(
        spark, exports_dir, spec, separator=separator, without=spec.unread
    )
    exports.write_set_aside(out_dir)
    exports.protect(out_dir, DATASETS)
    excluded_columns = (*options.unwritten, "file_name")
    options = replace(options, spec=spec.without_unread(), unwritten=excluded_columns)
    return DatasetExport(exports.rows, blocklist, assignments, out_dir, options)


def prepare_from_csv(
    spark: SparkSession,
    exports_dir: str,
    blocklist: DataFrame | None,
    assignments: DataFrame | None,
    out_dir: str,
    options: ExportOptions = ExportOptions(),
    resume: bool = False,
    separator: str | None = ",",
) -> DataFrame:
    """Like ``export_datasets``, but from raw CSV exports. A student's history may span files."""
    with scratch_space(spark):
        job = build_csv_export(
            spark, exports_dir, blocklist, assignments, out_dir, options, separator
        )
        return _write_and_describe(job, resume)

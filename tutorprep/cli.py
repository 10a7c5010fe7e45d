"""CLI entry point. Run ``python -m tutorprep --help``, or submit ``__main__.py`` to a cluster."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tutorprep.catalog import all_queries
from tutorprep.models.outcome import (
    ENGINEERED_FEATURES,
    OutcomeModel,
    engineered_examples,
)
from tutorprep.models.quality import measure_quality
from tutorprep.models.scoring import score_exports
from tutorprep.operators.progress import BY_EXACT_TIME, BY_MINUTE
from tutorprep.operators.rows import filter_equal
from tutorprep.plans.cleaning import clean_log
from tutorprep.plans.demographics import get_latest_demographics
from tutorprep.plans.discovery import discover_exports, prepare_without_lists
from tutorprep.plans.export import ExportOptions, export_datasets, prepare_from_csv
from tutorprep.plans.importing import import_exports
from tutorprep.plans.validation import validate_attempts
from tutorprep.session import build_session
from tutorprep.spec import LogSpec
from tutorprep.workspace import scratch_space

_PATH_OPTIONS = {
    "--csv": "a raw CSV export, or a folder of them",
    "--log": "a log that is a Parquet table already",
    "--out": "the folder for the outputs",
    "--blocklist": "Parquet or .csv with transaction_id",
    "--assignments": "Parquet or .csv with student_id and split_name",
    "--model": "the folder of the saved model",
}


def _build_log_spec(args: argparse.Namespace) -> LogSpec:
    spec = LogSpec.from_json(
        Path(args.spec).read_text(encoding="utf-8") if args.spec else "{}"
    )
    return replace(spec, date_formats=tuple(args.date_format or spec.date_formats))


def _parse_separator(text: str) -> str | None:
    return None if text == "auto" else text.replace(r"\t", "\t")


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet log. Streamed logs are partitioned by micro-batch and may gain columns."""
    return spark.read.parquet(path, mergeSchema=True).drop("micro_batch")


def _read_optional_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    if path is None:
        return None
    if path.endswith(".csv"):
        return spark.read.csv(path, header=True, escape='"')
    return spark.read.parquet(path)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    ordering = BY_EXACT_TIME if args.exact_time else BY_MINUTE
    spec = _build_log_spec(args)
    options = ExportOptions(
        spec,
        ages=args.ages,
        timeline=replace(ordering, sessions_nested=args.own_sessions),
        strict=args.strict,
        headers=spec.titles if args.display_headers else {},
        compressed=args.gzip,
    )
    lookup_dfs = _read_optional_table(spark, args.blocklist), _read_optional_table(
        spark, args.assignments
    )
    export_args = *lookup_dfs, args.out, options, args.resume
    if args.log:
        manifest_df = export_datasets(_read_log(spark, args.log), *export_args)
    else:
        manifest_df = prepare_from_csv(spark, args.csv, *export_args, args.separator)
    return manifest_df.orderBy("dataset")


def _run_discover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.csv:
        return discover_exports(spark, args.csv, args.out, args.separator).orderBy(
            "column_name"
        )
    features_df = prepare_without_lists(
        _read_log(spark, args.log), args.out, _build_log_spec(args)
    )
    return features_df.groupBy("split_name").count()


def _run_import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    log_df = import_exports(
        spark, args.csv, args.out, _build_log_spec(args), args.id_header
    )
    counts_df = log_df.groupBy("file_name").agg({"*": "count", "event_minute": "count"})
    return counts_df.orderBy("file_name")


def _run_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    spec = _build_log_spec(args)
    attempts_df, survey_df = clean_log(
        _read_log(spark, args.log), _read_optional_table(spark, args.blocklist), spec
    )
    valid_df = validate_attempts(attempts_df, spec).valid
    demographics_df = get_latest_demographics(survey_df, spec)
    examples_df = engineered_examples(
        valid_df, demographics_df, _read_optional_table(spark, args.assignments)
    )
    model = OutcomeModel.fit(
        filter_equal(examples_df, "split_name", "cv"), ENGINEERED_FEATURES
    )
    model.save(args.model)
    return measure_quality(
        model.score(filter_equal(examples_df, "split_name", "dev")), ["split_name"]
    )


def _run_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    score_args = (
        _read_optional_table(spark, args.blocklist),
        args.out,
        _build_log_spec(args),
        args.separator,
    )
    scored_df = score_exports(spark, args.model, args.csv, *score_args)
    return scored_df.groupBy("outcome", "predicted_outcome").count()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result_df = all_queries()[args.name](spark, args.tables)
    if not args.out:
        return result_df
    result_df.write.parquet(args.out)
    return spark.read.parquet(args.out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tutorprep", description="Prepare tutoring logs for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        help_text: str,
        sources: str,
        required: str,
        optional: str = "",
    ):
        """Add a subcommand with exclusive ``sources`` and ``required``/``optional`` path flags."""
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(run=handler)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        for flag in sources.split():
            source_group.add_argument(flag, help=_PATH_OPTIONS[flag])
        for flag in [*required.split(), *optional.split()]:
            subparser.add_argument(
                flag, required=flag in required.split(), help=_PATH_OPTIONS[flag]
            )
        subparser.add_argument(
            "--spec", help="a JSON file that describes another study"
        )
        subparser.add_argument(
            "--date-format", action="append", help="such as M/d/yyyy; repeatable"
        )
        return subparser

    help_text = "write the cleaned, engineered and split datasets"
    export_parser = add_command(
        "export",
        _run_export,
        help_text,
        "--csv --log",
        "--out",
        "--blocklist --assignments",
    )
    help_text = "draft a study description from exports, or prepare a log without hand-kept lists"
    discover_parser = add_command(
        "discover", _run_discover, help_text, "--csv --log", "--out"
    )
    import_parser = add_command(
        "import",
        _run_import,
        "load exports of mixed dialects into one log",
        "--csv",
        "--out",
    )
    help_text = "fit an outcome model on the cv set and save it"
    add_command(
        "train", _run_train, help_text, "--log", "--assignments --model", "--blocklist"
    )
    help_text = "write a saved model's predictions for exports"
    score_parser = add_command(
        "score", _run_score, help_text, "--csv", "--model --out", "--blocklist"
    )

    for subparser in (export_parser, discover_parser, score_parser):
        flag_help = (
            r"the character between fields, \t, or auto to find it for each file"
        )
        subparser.add_argument(
            "--separator", type=_parse_separator, default=",", help=flag_help
        )
    import_parser.add_argument(
        "--id-header", help="a column of the exports that holds the row numbers"
    )
    export_parser.add_argument(
        "--ages", choices=["all", "last"], default="all", help="the ages to keep"
    )
    flags = {
        "--exact-time": "order attempts by their full time, not their minute",
        "--own-sessions": "keep navigation within each student's part of a session",
        "--display-headers": "write headers such as 'Anon Student Id' and 'Total PC'",
        "--gzip": "write the datasets as .csv.gz files",
        "--strict": "fail on an invalid attempt instead of quarantining it",
        "--resume": "continue a stopped run, keeping the datasets that it completed",
    }
    for flag, flag_help in flags.items():
        export_parser.add_argument(flag, action="store_true", help=flag_help)

    query_parser = subparsers.add_parser(
        "query", help="run a query and show the start of its result"
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the command list"
    )
    query_parser.add_argument(
        "--tables", required=True, help="the folder of input tables"
    )
    query_parser.add_argument(
        "--out", help="a new folder for the whole result, as Parquet"
    )

    subparsers.add_parser("list", help="list the queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return
    spark = build_session()
    with scratch_space(spark):
        args.run(spark, args).show(truncate=40)

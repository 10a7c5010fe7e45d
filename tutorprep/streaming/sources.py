"""Streaming file sources for Parquet tables and CSV exports."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tutorprep.operators.columns import drop_columns
from tutorprep.sources.csv_records import read_lines
from tutorprep.workspace import new_folder

# Target number of micro-batches per replay. More are used if the size limits below require it.
REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 1000
MAX_ROWS_PER_COPIED_FILE = 25_000


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # Raise maxFileAge: by default, Spark skips files over a week older than the newest one seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _compute_files_per_batch(source_df: DataFrame, num_batches: int) -> int:
    return min(
        max(math.ceil(len(source_df.inputFiles()) / num_batches), 1),
        MAX_FILES_PER_BATCH,
    )


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_exports_stream(
    spark: SparkSession, path: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from CSV files in a directory. A file is never split across micro-batches."""
    return read_lines(_create_stream_reader(spark, files_per_batch), path)


def replay_table(
    spark: SparkSession,
    path: str,
    without: Collection[str] = (),
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a Parquet table as a stream for backfills, dropping the columns in ``without``.

    If the table has fewer files than ``num_batches``, it is first copied into smaller files.
    """
    df = drop_columns(spark.read.parquet(path), without)
    if len(df.inputFiles()) < num_batches:
        path = new_folder(spark, "replay")
        rows_per_file = min(
            math.ceil(df.count() / num_batches), MAX_ROWS_PER_COPIED_FILE
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_table_stream(
        spark, path, df.schema, _compute_files_per_batch(df, num_batches)
    )


def replay_exports(
    spark: SparkSession, path: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay existing CSV exports as a stream using ``read_exports_stream``."""
    return read_exports_stream(
        spark, path, _compute_files_per_batch(read_lines(spark.read, path), num_batches)
    )

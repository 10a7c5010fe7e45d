"""Read a study's input tables, stored as Parquet in one folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


class TableReader:
    """Reads ``<folder>/<name>.parquet``, which may be one file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def log(self) -> DataFrame:
        """The raw log: ``row_id`` in arrival order, then the exported columns as strings."""
        return self.read("tutor_log")

    @cached_property
    def updates(self) -> DataFrame:
        """Incremental updates: ``update_id`` and ``batch_no``, then the exported columns."""
        return self.read("log_updates")

    @cached_property
    def export_lines(self) -> DataFrame:
        """Unparsed CSV exports, as ``file_name``, ``line_no`` and ``line_text``."""
        return self.read("export_lines")

    @cached_property
    def blocklist(self) -> DataFrame:
        """The manually maintained list of ``transaction_id`` values to exclude."""
        return self.read("blocked_transactions")

    @cached_property
    def assignments(self) -> DataFrame:
        """The manually maintained mapping of ``student_id`` to ``split_name``."""
        return self.read("split_assignments")

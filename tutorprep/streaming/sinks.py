"""Write streams to tables with exactly-once semantics.

After a restart, Spark replays the unfinished batch with the same batch id. Every write here is
keyed by that id and is idempotent: a retry either overwrites the earlier attempt or is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tutorprep import files
from tutorprep.operators.rows import union_all
from tutorprep.sources.datasets import write_tables
from tutorprep.sources.keyed_table import KeyedTable
from tutorprep.sources.tables import create_small_df
from tutorprep.workspace import scratch_space, stage


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its ``foreachBatch`` writer and a reader for the stored output.

    ``folder`` holds both the outputs and the checkpoint, which must stay in sync.
    """

    stream: DataFrame
    folder: str
    write_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the job; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.stream.writeStream.option("checkpointLocation", self._checkpoint)
        writer = writer.foreachBatch(self._write_and_tidy)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored output."""
        self.start(availableNow=True).awaitTermination()
        spark = self.stream.sparkSession
        if not files.list_names(spark, f"{self._checkpoint}/commits"):
            # No data has arrived yet. Create the tables with an empty batch that precedes batch 0.
            self._write_and_tidy(
                create_small_df(spark, [], self.stream.schema.toDDL()), -1
            )
        return self.read()

    @property
    def _checkpoint(self) -> str:
        return f"{self.folder}/_checkpoint"

    def _write_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_space(batch.sparkSession):
            self.write_batch(batch, batch_id)


def batch_label(batch_id: int) -> str:
    return f"micro-batch-{batch_id}"


def append_batch(tables: Mapping[str, DataFrame], folder: str, batch_id: int) -> None:
    """Write one batch as a ``micro_batch`` partition of each named table in ``folder``."""
    write_tables(
        {f"{name}/micro_batch={batch_id}": df for name, df in tables.items()}, folder
    )


def read_appended(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by ``append_batch``, merging the schemas of all batches."""
    return spark.read.parquet(f"{folder}/{name}", mergeSchema=True).drop("micro_batch")


def merge_totals(
    stream: DataFrame,
    folder: str,
    prepare_batch: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
) -> StreamJob:
    """Maintain ``aggregates`` per key in ``<folder>/table``, upserting only the affected groups.

    The aggregates must be mergeable: they are applied to the output of ``prepare_batch``, and again
    to their own results. Those whose names start with an underscore are stored but dropped on read.
    The first key must not be null.
    """
    table = KeyedTable(stream.sparkSession, f"{folder}/table", keys)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_label(batch_id)):
            return
        groups = prepare_batch(batch).groupBy(*keys).agg(*agg_exprs)
        if table.labels():
            groups = stage(groups.withColumn("_is_new", lit(True)), "totals")
            combined = union_all([groups, table.matching(keys[0], groups)]).groupBy(
                *keys
            )
            groups = combined.agg(*agg_exprs, F.max("_is_new").alias("_is_new")).filter(
                "_is_new"
            )
        table.upsert(batch_label(batch_id), groups.drop("_is_new"))

    def read() -> DataFrame:
        return table.read().drop(*(name for name in aggregates if name.startswith("_")))

    return StreamJob(stream, folder, write_batch, read)

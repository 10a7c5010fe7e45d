"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. For the handling of null, empty and
duplicate rows, see the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tutorprep.llm.decontamination import drop_contaminated
from tutorprep.llm.language import filter_by_language_score, train_language_model
from tutorprep.llm.near_duplicates import drop_near_duplicates
from tutorprep.llm.packing import pack_pieces
from tutorprep.llm.pii import mask_pii, train_span_classifiers
from tutorprep.llm.queries import SEQUENCE_LENGTH, build_training_chunks
from tutorprep.llm.staging import materialize_with_cleanup, materialize
from tutorprep.sources.tables import TableReader


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose top language score is below 0.5."""
    return filter_by_language_score(docs, train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, TableReader(spark, sf_dir).read("benchmark"))


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column is present."""
    masked_df = mask_pii(docs, train_span_classifiers(docs))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs of each document chunk and its position in a packed sequence."""
    return pack_pieces(build_training_chunks(docs), SEQUENCE_LENGTH)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_copies),
    ("decontamination", decontaminate),
    ("personal_data", mask_private_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing the output of each stage."""

    def run_stages() -> DataFrame:
        docs = TableReader(spark, sf_dir).read("documents")
        for stage_name, stage_fn in STAGES:
            docs = materialize(stage_fn(spark, docs, sf_dir), stage_name)
        return docs

    return materialize_with_cleanup(spark, "corpus", run_stages)

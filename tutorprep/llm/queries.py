"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tutorprep.llm import extraction, language, pii
from tutorprep.llm.decontamination import find_contamination
from tutorprep.llm.near_duplicates import find_near_duplicate_groups
from tutorprep.llm.packing import pack_pieces
from tutorprep.llm.quality import evaluate_quality
from tutorprep.llm.repeats import remove_repeated_passages
from tutorprep.llm.sharding import assign_shards
from tutorprep.llm.tokens import tokenize_and_chunk, get_tokenizer_path
from tutorprep.sources.tables import TableReader

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableReader(spark, data_dir).read("documents")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged ``certain``."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return pii.find_pii(docs, pii.train_span_classifiers(docs)).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in an earlier document; return word counts and a digest of the remaining text."""
    collapsed_text = regexp_replace("text", r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " ")
    normalized_text = coalesce(trim(collapsed_text), lit(""))
    return remove_repeated_passages(
        _read_documents(spark, data_dir), min_words=13
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and edit distance."""
    tables = TableReader(spark, data_dir)
    return find_contamination(tables.read("documents"), tables.read("benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is too short or repetitive, and whether it is kept."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = evaluate_quality(
        _read_documents(spark, data_dir).select("doc_id", "text"), report=metric_names
    )
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size."""
    return assign_shards(_read_documents(spark, data_dir), n_shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    tree = extraction.train_tree(extraction.build_default_training_blocks(spark))
    pages = extraction.extract_main_text(
        TableReader(spark, data_dir).read("pages"), tree
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.train_language_model(docs.filter(~col("held_out")))
    return language.identify_language(docs, model).drop("text", "lang")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate groups, linking documents that share 90% of their 3-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), width=3, threshold=0.9
    ).drop("digest")


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a sequence, each with its ``ids`` and their checksum."""
    chunks_df = tokenize_and_chunk(
        docs, get_tokenizer_path(TOKENIZER_FILE), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token training sequences and return each chunk's position."""
    return pack_pieces(
        build_training_chunks(_read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_LENGTH,
    )

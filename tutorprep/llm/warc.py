"""Read and write web archives in the WARC format (ISO 28500).

All I/O goes through Spark's built-in file sources, so any file system Spark supports will work, and
failed or retried tasks leave no partially written archives.
"""

from __future__ import annotations

import hashlib
import io
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tutorprep.llm.gzip_members import (
    GZIP_MAGIC,
    VERIFIED_BYTES,
    GzipMemberReader,
    write_gzip_members,
)
from tutorprep.operators.joins import lookup
from tutorprep.workspace import stage

DAMAGED = "damaged"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Standard WARC profile for a revisit record whose payload is identical to an earlier one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNEXPECTED_TEXT_RECORD = {
    "record_type": DAMAGED,
    "head": "There is text between the records",
}
_CORRUPT_MEMBER_RECORD = {
    "record_type": DAMAGED,
    "head": "A gzip member is spoiled or cut short",
}
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("concurrent_to", pa.list_(pa.string())),
        ("refers_to", pa.string()),
        ("target_uri", pa.string()),
        ("date", pa.string()),
        ("head", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)


def make_record_id(*parts: Column) -> Column:
    """Build a record id from a name-based UUID, so that task retries produce the same id."""
    hex_digest = md5(concat_ws(" ", *parts))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def format_warc_record(
    record_type: Column, headers: Mapping[str, Column], block: Column
) -> Column:
    """Serialize one WARC record, omitting null headers and escaping line breaks in header values."""

    def format_header(name: str, value: Column) -> Column:
        value = replace(value.cast("string"), lit("\r"), lit("%0D"))
        value = replace(value, lit("\n"), lit("%0A"))
        return concat(lit(f"{name}: "), value)

    all_headers = {
        "WARC-Type": record_type,
        **headers,
        "Content-Length": octet_length(block),
    }
    header_lines = [format_header(name, value) for name, value in all_headers.items()]
    return concat_ws(
        "\r\n", lit("WARC/1.1"), *header_lines, lit(""), block.cast("string")
    )


def build_page_records(
    pages: DataFrame, date: str = UNKNOWN_DATE, min_revisit_bytes: int = 100
) -> DataFrame:
    """Return each page's ``url``, the ``record_id`` of its capture, and its two WARC ``records``.

    The first record holds the ``html`` as UTF-8 (null is treated as empty), and the second is a
    metadata record with the ``page_id``. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest ``page_id`` is stored as a response and the rest as revisits of it.
    A page with a null ``page_id`` is always stored as a response. Duplicate rows produce duplicate
    records, and other columns are ignored.
    """
    html = coalesce("html", lit(""))
    df = pages.select(
        "page_id", "url", html.alias("html"), sha2(html, 256).alias("digest")
    )
    payload_groups = df.where(octet_length("html") >= min_revisit_bytes).groupBy(
        "digest"
    )
    payload_groups = payload_groups.agg(
        F.min("page_id").alias("first_id"), count("*").alias("n_pages")
    )
    df = lookup(
        df, stage(payload_groups.where(col("n_pages") > 1), "payloads"), ["digest"]
    )
    df = df.withColumn("record_id", make_record_id(col("page_id"), col("digest")))

    is_revisit = coalesce(col("first_id") < col("page_id"), lit(False))
    common_headers = {"WARC-Date": lit(date), "WARC-Target-URI": col("url")}
    http_response = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        octet_length("html").cast("string"),
        lit("\r\n\r\n"),
        when(is_revisit, "").otherwise(col("html")),
    )
    capture_headers = {
        "WARC-Record-ID": col("record_id"),
        **common_headers,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Refers-To": when(
            is_revisit, make_record_id(col("first_id"), col("digest"))
        ),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    metadata_headers = {
        "WARC-Record-ID": make_record_id(col("record_id"), lit("metadata")),
        **common_headers,
        "WARC-Concurrent-To": col("record_id"),
        "Content-Type": lit("application/warc-fields"),
    }
    metadata_fields = concat_ws("", lit("page-id: "), "page_id", lit("\r\n"))
    records = array(
        format_warc_record(
            when(is_revisit, "revisit").otherwise("response"),
            capture_headers,
            http_response,
        ),
        format_warc_record(lit("metadata"), metadata_headers, metadata_fields),
    )
    return df.select("url", "record_id", records.alias("records"))


def write_warc(
    records_df: DataFrame, output_dir: str, records_per_file: int = 20_000
) -> None:
    """Write the ``records`` array column as ``.warc.gz`` archives in a new directory.

    Each record is a separate gzip member, as the standard recommends, so it can be indexed and
    corruption in one record does not affect the others. Null arrays and null records are skipped.
    """
    exploded_df = records_df.select(explode("records").alias("record")).dropna()
    terminated_record = concat("record", lit("\r\n\r\n"))
    write_gzip_members(
        exploded_df, terminated_record, output_dir, ".warc.gz", records_per_file
    )


def _read_record(stream: BinaryIO) -> dict:
    """Parse one record from a stream positioned just after its version line."""
    headers, name = defaultdict(list), ""
    while (line := stream.readline().decode(errors="replace")).strip("\r\n"):
        if line[0] in " \t" and headers[name]:
            headers[name][-1] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name].append(value.strip())
    first_values = {
        name: values[0].strip() for name, values in headers.items() if values
    }
    length = int(first_values.get("content-length", ""))
    payload = stream.read(max(length, 0))
    if len(payload) != length:
        raise ValueError("The record is cut short")

    head = None
    content_type = first_values.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
    elif content_type.startswith("application/warc-fields"):
        head, payload = payload, b""
    return {
        "record_type": first_values.get("warc-type", "").lower(),
        "record_id": first_values.get("warc-record-id"),
        "concurrent_to": headers["warc-concurrent-to"],
        "refers_to": first_values.get("warc-refers-to"),
        "target_uri": first_values.get("warc-target-uri"),
        "date": first_values.get("warc-date"),
        "head": head and head.decode(errors="replace"),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }


def _read_stream(stream: BinaryIO) -> Iterator[dict]:
    """Yield parsed records, plus an error row for each malformed record or unexpected line."""
    for line in stream:
        try:
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                yield _UNEXPECTED_TEXT_RECORD
        except ValueError as error:
            yield {"record_type": DAMAGED, "head": str(error)}


def _read_members(reader: GzipMemberReader) -> Iterator[dict]:
    while True:
        try:
            yield from _read_stream(io.BufferedReader(reader, VERIFIED_BYTES))
            return
        except (EOFError, zlib.error):
            yield _CORRUPT_MEMBER_RECORD
            reader = reader.after_damage()


def _read_archive(content: bytes) -> Iterator[dict]:
    """Yield an archive's rows, suppressing follow-on errors between corrupt data and the next record."""
    is_gzipped = content.startswith(GZIP_MAGIC)
    is_recovering = False
    for row in (
        _read_members(GzipMemberReader(content))
        if is_gzipped
        else _read_stream(io.BytesIO(content))
    ):
        if not (
            is_recovering and row in (_UNEXPECTED_TEXT_RECORD, _CORRUPT_MEMBER_RECORD)
        ):
            yield row
        is_recovering = row["record_type"] == DAMAGED


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for row in _read_archive(content.as_py()):
                rows.append({**row, "archive": path})
                buffered_bytes += row.get("payload_bytes", 0) + 1000
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC archives under ``path``, returning one row per record.

    ``head`` contains the HTTP headers, or the fields of a metadata record. ``payload`` is the
    remaining content as stored; its size and SHA-256 are computed from the bytes read. Unreadable
    data produces a ``damaged`` row with the reason in ``head``, and parsing resumes at the next
    record or gzip member. Each task holds one compressed file in memory at a time, up to 2 GB.
    """
    archives_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives_df.mapInArrow(_read_partition, from_arrow_schema(_RECORD_SCHEMA))

"""Read and write multi-member gzip files (RFC 1952), whose members decompress independently."""

from __future__ import annotations

import io
import zlib
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tutorprep import files
from tutorprep.llm.words import make_text_udf
from tutorprep.workspace import run_together

# The magic bytes that start a member, and the zlib wbits value that selects the gzip format.
GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31

# Members up to this size are checksum-verified before any of their data is returned.
VERIFIED_BYTES = 1 << 20

_CHUNK_BYTES = 1 << 13


def _compress_without_last_byte(texts: pa.Array) -> pa.Array:
    """Compress each text as a gzip member and strip the trailing zero byte.

    A member ends with the most significant byte of its uncompressed size. If that byte is nonzero,
    an empty member is appended first so that the stripped byte is always zero.
    """

    def compress_member(text: bytes) -> bytes:
        compressed = zlib.compress(text, zlib.Z_BEST_SPEED, _GZIP_WBITS)
        return compressed + compress_member(b"") if compressed[-1] else compressed

    return pa.array(
        [compress_member(text)[:-1] for text in texts.to_pylist()], pa.binary()
    )


def write_gzip_members(
    df: DataFrame, text: Column, output_dir: str, suffix: str, rows_per_file: int
) -> None:
    """Write each row's ``text`` as a gzip member to files ending in ``suffix`` in a new directory.

    Spark's text writer commits the files. Its NUL line separator supplies each member's last byte.
    """
    spark = df.sparkSession
    lines = make_text_udf(_compress_without_last_byte, "binary")(
        text.cast("binary")
    ).cast("string")
    writer = df.select(lines).write.option("maxRecordsPerFile", rows_per_file)
    writer.text(output_dir, compression="none", lineSep="\0")

    def rename_part_file(name: str) -> None:
        fs, source_path = files.resolve_hadoop_path(spark, f"{output_dir}/{name}")
        _, target_path = files.resolve_hadoop_path(
            spark, f"{output_dir}/{name.removesuffix('.txt')}{suffix}"
        )
        if not fs.rename(source_path, target_path):
            raise OSError(
                f"{name} in {output_dir} could not be given the suffix {suffix}"
            )

    part_files = [
        name for name in files.list_names(spark, output_dir) if name.endswith(".txt")
    ]
    run_together(spark, (partial(rename_part_file, name) for name in part_files))


class GzipMemberReader(io.RawIOBase):
    """Stream decompressed gzip members from offset ``start``, skipping zero padding between them.

    Reading raises ``zlib.error`` for a corrupt member and ``EOFError`` for a truncated one.
    """

    def __init__(self, content: bytes, start: int = 0):
        self._content = content
        self._begin(start)

    def _begin(self, start: int) -> None:
        while start < len(self._content) and not self._content[start]:
            start += 1
        self._start = self._at = start
        self._member = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        bytes_read = 0
        while bytes_read < len(buffer) and self._start < len(self._content):
            chunk = self._content[self._at : self._at + _CHUNK_BYTES]
            decompressed = self._member.decompress(chunk, len(buffer) - bytes_read)
            buffer[bytes_read : bytes_read + len(decompressed)] = decompressed
            bytes_read += len(decompressed)
            if self._member.eof:
                self._begin(self._at + len(chunk) - len(self._member.unused_data))
                if bytes_read:
                    break
            elif chunk or decompressed:
                self._at += len(chunk) - len(self._member.unconsumed_tail)
            elif bytes_read:
                break
            else:
                raise EOFError("The gzip member is cut short")
        return bytes_read

    def after_damage(self) -> GzipMemberReader:
        """Return a reader that resumes at the next gzip header after the unreadable member."""
        next_start = self._content.find(GZIP_MAGIC, self._start + 1)
        return GzipMemberReader(
            self._content, next_start if next_start >= 0 else len(self._content)
        )

"""Read and write plain or gzipped WARC files."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.support.workers import CHUNK_BYTES, distribute_library

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory, one WARC file per task."""
    records.select(F.col("record").cast("string")).write.text(
        path, compression=compression, lineSep="\r\n\r\n"
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under ``path`` into a ``record`` column, dropping the blank lines between records.

    A task loads each file into memory as stored (2 GB at most) and decompresses it incrementally. A corrupt file
    fails the read.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (
            value.as_py() for batch in batches for value in batch["content"]
        ):
            stream = io.BytesIO(content)
            records, buffered_bytes = [], 0
            for record in _records(
                gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
            ):
                records.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})
                    records, buffered_bytes = [], 0
            yield pa.record_batch({"record": pa.array(records, pa.binary())})

    distribute_library(spark)
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(parse_batches, "record binary")
    )


def _records(stream: BinaryIO) -> Iterator[bytes]:
    for first_line in stream:
        if not first_line.strip():
            continue
        header_lines = [first_line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
        header = b"".join(header_lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not header.startswith(b"WARC/") or length_match is None:
            raise ValueError(f"Not the head of a WARC record: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError(f"A WARC record is cut off: {header[:200]!r}")
        yield header + block

"""Directories of UTF-8 text files with one JSON envelope per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import build_file_stream_reader
from runlens.sources.table import Table


def read_envelope_files(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Recursively read the files under ``path`` as one message per line, with ``file_path`` and ``body`` columns.

    Lines are read as text, and the ingest transform applies the declared schema. Spark's JSON
    reader would partially parse lines that aren't exactly one valid envelope.
    """
    reader = (
        build_file_stream_reader(spark, "body string")
        if streaming
        else spark.read.schema("body string")
    )
    lines = reader.option("recursiveFileLookup", "true").text(path)
    return lines.select(F.col("_metadata.file_path"), "body")


def create_envelope_table(spark: SparkSession, path: str) -> Table:
    """Return a text table that writes ``body`` lines in the format ``read_envelope_files`` expects."""
    return Table(spark, path, {"body": "string"}, file_format="text")

"""Intermediate tables on shared storage, which survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from runlens.sources.folders import Folder


class Scratch:
    """Truncates lineage by writing Parquet, which unlike a checkpoint is compact and has accurate size statistics."""

    def __init__(self, path: str):
        self._path = path
        self._tables = 0

    @classmethod
    @contextmanager
    def open(cls, spark: SparkSession, purpose: str) -> Iterator["Scratch"]:
        """Create a scratch directory that is deleted on exit. Pin any DataFrame that will be read afterwards."""
        with Folder.temporary(spark, purpose) as folder:
            yield cls(folder.path)

    def store(self, df: DataFrame) -> DataFrame:
        self._tables += 1
        path = f"{self._path}/{self._tables}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

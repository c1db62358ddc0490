"""File-based tables with atomic, idempotent writes.

A table is a directory with one subdirectory per commit, ``commit=<number>-<kind>-<label>``. Each write
is staged in a hidden directory and renamed on completion, which makes it atomic for readers. The label
is an idempotency key: a write with an existing label is skipped, so a retried job or micro-batch is a no-op.
Writes never overwrite or delete files. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.schemas import Schema, to_ddl
from runlens.sources.folders import Folder

_ADDS = "adds"
_MERGES = "merges"
_REPLACES = "replaces"


def new_write_label() -> str:
    """Generate a unique label for a write that will never be retried."""
    return uuid.uuid4().hex


def label_of(commit: str) -> str:
    return commit.split("-", 2)[2]


def number_of(commit: str) -> int:
    return int(commit.removeprefix("commit=").split("-")[0])


def _parse_commit_kind(commit: str) -> str:
    return commit.split("-")[1]


class Table:
    """A table that supports appends and full replacement."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self._partition_by = partition_by
        self._file_format = file_format
        self._options = options or {}

    def commits(self, label: str = "*") -> Iterator[str]:
        """Return the directory names of the commits whose label matches a glob pattern, newest first."""
        return self.folder.names_descending(
            f"commit={'?' * 10}-{{{_ADDS},{_MERGES},{_REPLACES}}}-{label}"
        )

    def has(self, label: str) -> bool:
        return any(self.commits(label))

    @property
    def appends_pattern(self) -> str:
        """Glob pattern matching all append commits, for use as a streaming source path."""
        return f"{self.folder.path}/commit={'?' * 10}-{_ADDS}-*"

    def current_commits(self) -> list[str]:
        """Return the commits in the current snapshot. Superseded commit directories can be cleaned up."""
        active_commits, seen_merge = [], False
        for commit in self.commits():
            kind = _parse_commit_kind(commit)
            if not (seen_merge and kind == _ADDS):
                active_commits.append(commit)
            if kind == _REPLACES:
                break
            seen_merge |= kind == _MERGES
        return active_commits

    def unmerged_commits(self) -> list[str]:
        """Return the append commits since the last ``merge`` or ``replace``."""
        return list(
            takewhile(
                lambda commit: _parse_commit_kind(commit) == _ADDS, self.commits()
            )
        )

    def read(self, label: str | None = None) -> DataFrame:
        """Read the current snapshot, or only the rows written under ``label``."""
        commits = self.current_commits() if label is None else list(self.commits(label))
        # If no commit has been superseded, pass Spark the table root instead of one path per commit.
        reads_all_commits = (
            label is None and len(commits) > 1 and number_of(commits[0]) == len(commits)
        )
        return self.read_folders([""] if reads_all_commits else commits).drop("commit")

    def read_folders(self, subdirs: Sequence[str]) -> DataFrame:
        """Read the given subdirectories, including a ``commit`` column that sorts in write order."""
        schema = {**self.schema, "commit": "string"}
        if not subdirs:
            return self.spark.range(0).selectExpr(
                *(
                    f"CAST(NULL AS {data_type}) AS {name}"
                    for name, data_type in schema.items()
                )
            )
        reader = (
            self.spark.read.format(self._file_format)
            .schema(to_ddl(schema))
            .option("basePath", self.folder.path)
        )
        return reader.load(
            [f"{self.folder.path}/{subdir}" for subdir in subdirs]
        ).select(*schema)

    def greatest_rising(self, column: str) -> int | None:
        """Return the max of a column that increases across commits, reading back only to the latest one with a value."""
        max_values = (
            self.read_folders([commit]).agg(F.max(column)).first()[0]
            for commit in self.commits()
        )
        return next((value for value in max_values if value is not None), None)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self._commit(df, _ADDS, label or new_write_label())

    def merge(self, df: DataFrame) -> None:
        """Replace the contents of the ``unmerged_commits`` with ``df``."""
        self._commit(df, _MERGES, new_write_label())

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        self._commit(df, _REPLACES, label or new_write_label())

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"A label may only hold letters, digits, '_', '.' and '-': {label!r}"
            )
        commits = list(self.commits())
        if label in map(label_of, commits):
            return
        typed_df = df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.schema.items()
            )
        )
        writer = (
            typed_df.write.format(self._file_format)
            .options(**self._options)
            .partitionBy(*self._partition_by)
        )
        with self.folder.staging() as staging_dir:
            writer.save(staging_dir.path)
            staging_dir.name = f"commit={number_of(commits[0]) + 1 if commits else 1:010d}-{kind}-{label}"


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes only the changed rows, and a read returns the latest version of each key. Rows are hashed on the
    first key column into ``num_buckets`` partitions, so a lookup scans only the buckets of its keys. The bucket count
    must never change for a table. Every ``compact_every`` upserts, the table is compacted into a full snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        compact_every: int = 32,
        num_buckets: int = 16,
    ):
        self.schema = schema
        self.key = key
        self._versions = Table(
            spark,
            path,
            {**schema, "removed": "boolean", "bucket": "int"},
            partition_by=["bucket"],
        )
        self._bucket = F.pmod(
            F.xxhash64(F.col(key[0]).cast(schema[key[0]])), F.lit(num_buckets)
        ).cast("int")
        self._compact_every = compact_every

    def has(self, label: str) -> bool:
        return self._versions.has(label)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``among``, whose columns must be a prefix of the key."""
        commits = self._versions.current_commits()
        versions = self._versions.read_folders(commits)
        if among is not None:
            bucket_ids = among.agg(F.collect_set(self._bucket)).first()[0]
            versions = versions.where(F.col("bucket").isin(bucket_ids))
            lookup_keys = among.select(F.struct(*among.columns).alias("_wanted"))
            versions = versions.join(
                lookup_keys, F.struct(*among.columns) == F.col("_wanted"), "left_semi"
            )
        if len(commits) > 1:
            versions = self._newest(versions)
        return versions.where(~F.col("removed")).select(*self.schema)

    def upsert(
        self, df: DataFrame, label: str | None = None, remove: DataFrame | None = None
    ) -> None:
        """Atomically upsert ``df`` and delete the keys in ``remove``. Keys must be unique across both inputs."""
        changes = df.select(*self.schema, F.lit(False).alias("removed"))
        if remove is not None:
            tombstones = remove.select(*self.key, F.lit(True).alias("removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        commits = self._versions.current_commits()
        if len(commits) < self._compact_every:
            self._versions.append(self._in_buckets(changes), label)
        else:
            versions = self._versions.read_folders(commits).unionByName(
                changes, allowMissingColumns=True
            )
            self._versions.replace(
                self._in_buckets(self._newest(versions).where(~F.col("removed"))), label
            )

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", self._bucket).hint("rebalance", "bucket")

    def _newest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version of each key. A null ``commit`` marks a pending write, which takes precedence."""
        latest_first = Window.partitionBy(*self.key).orderBy(
            F.desc_nulls_first("commit")
        )
        return versions.withColumn("_rank", F.row_number().over(latest_first)).where(
            F.col("_rank") == 1
        )

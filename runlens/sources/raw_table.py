"""Append-only table of ingested raw records."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.text import fold, folded, is_one_of
from runlens.functions.times import timestamp_literal
from runlens.operators.events import EVENT_CATEGORIES, TRIGGER_CATEGORY
from runlens.operators.file_layout import repartition_for_write
from runlens.schemas import RAW_SCHEMA, RECORD_POSITION_SCHEMA, Schema, to_ddl
from runlens.session import build_file_stream_reader
from runlens.sources.table import Table, number_of

# Producers can send arbitrary categories, so only these get their own partitions.
_PARTITIONED_CATEGORIES = (*EVENT_CATEGORIES, TRIGGER_CATEGORY)
_PARTITION_SCHEMA: Schema = {"category_group": "string", "event_date": "date"}

_ORIGIN_SCHEMA: Schema = {
    "feed": "string",
    "file_path": "string",
    "enqueued_utc": "timestamp_ntz",
    **RECORD_POSITION_SCHEMA,
}
REJECTS_SCHEMA: Schema = {**_ORIGIN_SCHEMA, "rejection": "string", "content": "string"}
UNREPLAYABLE_SCHEMA: Schema = {
    "time_generated": "timestamp_ntz",
    "rejection": "string",
    "payload_json": "string",
}

MAX_ROWS_PER_FILE = 500_000


def _category_group(category: Column) -> Column:
    return F.when(
        is_one_of(category, _PARTITIONED_CATEGORIES), fold(category)
    ).otherwise("other")


def _add_missing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns(
        {name: F.lit(None) for name in columns if name not in df.columns}
    )


class RawTable:
    """Raw rows partitioned by category and event date, with a dead-letter table for rejected records.

    ``halts`` logs the records that stopped strict ingestion, and ``unreplayable`` logs those that exceeded the width
    limits during a replay. Neither count as rejects, since they remain at the broker and in the archive, respectively.

    A table with a ``base`` acts as a shallow clone: the base rows are read in place rather than
    copied, and only appended rows are stored. ``extra`` columns, such as a record's broker
    position, are stored with the appended rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: DataFrame | None = None,
        extra: Schema | None = None,
    ):
        self._base, self._extra = base, extra or {}
        self._rows = Table(
            spark,
            f"{path}/rows",
            {**RAW_SCHEMA, **self._extra, **_PARTITION_SCHEMA},
            partition_by=list(_PARTITION_SCHEMA),
        )
        self.rejects = Table(spark, f"{path}/rejected", REJECTS_SCHEMA)
        self.halts = Table(spark, f"{path}/halts", REJECTS_SCHEMA)
        self.unreplayable = Table(spark, f"{path}/unreplayable", UNREPLAYABLE_SCHEMA)

    def has(self, label: str) -> bool:
        return self._rows.has(label)

    def append(
        self, df: DataFrame, label: str | None = None, rebalance: bool = True
    ) -> None:
        """Append rows, filling missing extra columns with null. Without ``rebalance``, each task writes its own files."""
        partition_columns = {
            "category_group": _category_group(F.col("category")),
            "event_date": F.col("event_time_utc").cast("date"),
        }
        df = _add_missing_columns(df, self._extra).withColumns(partition_columns)
        # Late events would create many small files. Rebalancing coalesces them and splits skewed dates across tasks.
        self._rows.append(
            df.hint("rebalance", *partition_columns) if rebalance else df, label
        )

    def reject(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows to the rejects table, filling missing origin columns with null."""
        self.rejects.append(_add_missing_columns(df, _ORIGIN_SCHEMA), label)

    def note_halt(self, df: DataFrame, label: str) -> None:
        self.halts.append(_add_missing_columns(df, _ORIGIN_SCHEMA), label)

    def compact(
        self, max_rows_per_file: int = MAX_ROWS_PER_FILE, whole: bool = True
    ) -> None:
        """Rewrite the appended rows, unchanged, into full-size files sorted by category and id.

        Readers switch to the new files atomically, and earlier write labels are retained. If ``whole`` is false, only
        the appends since the last compaction are rewritten, so the cost doesn't grow with the table. Rerunning without
        new appends is a no-op.
        """
        unmerged_commits = self._rows.unmerged_commits()
        commits = self._rows.current_commits() if whole else unmerged_commits
        df = self._rows.read_folders(commits).drop("commit")
        if (not unmerged_commits and len(commits) < 2) or df.isEmpty():
            return
        table_path = self._rows.folder.path
        reader = self._rows.spark.read.options(mergeSchema=True, basePath=table_path)
        if (
            undeclared_columns := reader.parquet(
                *(f"{table_path}/{name}" for name in commits)
            )
            .drop("commit", *df.columns)
            .columns
        ):
            raise ValueError(
                f"Compacting would lose {', '.join(undeclared_columns)}; open the table with them as extra."
            )
        write = self._rows.replace if whole else self._rows.merge
        write(
            repartition_for_write(
                df,
                list(_PARTITION_SCHEMA),
                F.struct(folded("category"), "id"),
                max_rows_per_file,
            )
        )

    def discard_own_replaced(self) -> None:
        """Delete data files written by this instance and superseded by compaction. Their write labels are retained."""
        folder = self._rows.folder
        for commit in folder.own_names() - set(self._rows.current_commits()):
            for partition_dir in folder.names_descending(f"{commit}/category_group=*"):
                folder.remove_if_own(f"{commit}/{partition_dir}")

    def written_after(self, commit_number: int | None) -> tuple[DataFrame, int]:
        """Return the rows committed after ``commit_number`` and the latest commit number. None also includes the base.

        Earlier files are not scanned. After ``compact`` the result includes older rows, which can be identified by id.
        """
        commits = [
            commit
            for commit in self._rows.current_commits()
            if number_of(commit) > (commit_number or 0)
        ]
        df = self._rows.read_folders(commits).select(*RAW_SCHEMA)
        if commit_number is None and self._base is not None:
            df = self._base.select(*RAW_SCHEMA).union(df)
        return df, number_of(commits[0]) if commits else commit_number or 0

    def appended(self, label: str | None = None) -> DataFrame:
        """Return the appended rows with their extra columns, excluding the base. Optionally filter by label pattern."""
        return self._rows.read(label).drop(*_PARTITION_SCHEMA)

    def stream(self) -> DataFrame:
        """Return a stream of the appended rows. Each write becomes visible as soon as it is committed."""
        return build_file_stream_reader(self._rows.spark, to_ddl(RAW_SCHEMA)).parquet(
            self._rows.appends_pattern
        )

    def last_id(self) -> int:
        """Return the maximum id, or 0 if the table is empty."""
        max_id = self._rows.greatest_rising("id")
        if max_id is None and self._base is not None:
            max_id = self._base.agg(F.max("id")).first()[0]
        return max_id or 0

    def read(
        self,
        categories: Iterable[str] | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Return the rows in the given categories whose stored event time is in ``[start, end)``.

        Each filter is optional. Partitions that can't contain a match are pruned.
        """
        row_filter = partition_filter = F.lit(True)
        if categories is not None:
            categories = list(categories)
            row_filter &= is_one_of("category", categories)
            partition_filter &= F.col("category_group").isin(
                [_category_group(F.lit(name)) for name in categories]
            )
        if start is not None:
            row_filter &= F.col("event_time_utc") >= timestamp_literal(start)
            partition_filter &= F.col("event_date") >= timestamp_literal(start).cast(
                "date"
            )
        if end is not None:
            row_filter &= F.col("event_time_utc") < timestamp_literal(end)
            partition_filter &= F.col("event_date").cast(
                "timestamp_ntz"
            ) < timestamp_literal(end)
        df = self._rows.read().where(partition_filter).select(*RAW_SCHEMA)
        if self._base is not None:
            df = self._base.select(*RAW_SCHEMA).union(df)
        return df.where(row_filter)

"""A directory of input tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.dimensions import Dimensions
from runlens.operators.events import (
    parse_activity_events,
    normalize_events,
    parse_run_events,
)
from runlens.operators.latest import RECENCY_ORDER, get_latest_per_id, get_latest_states
from runlens.schemas import (
    DIMENSIONS,
    EVENT_COLUMNS,
    MESSAGES_SCHEMA,
    RAW_SCHEMA,
    WORKSPACE_LOGS_SCHEMA,
    Dimension,
    Schema,
    to_ddl,
)
from runlens.session import (
    INPUT_TASKS_CONF,
    build_file_stream_reader,
    new_workspace_path,
)
from runlens.sources.table import Table

MESSAGES_TABLE = "hub_messages"
RAW_TABLE = "raw_diagnostics"
LOGS_TABLE = "workspace_logs"
_SCHEMAS = {
    MESSAGES_TABLE: MESSAGES_SCHEMA,
    RAW_TABLE: RAW_SCHEMA,
    LOGS_TABLE: WORKSPACE_LOGS_SCHEMA,
}
_REPARTITION_COLUMNS = {
    MESSAGES_TABLE: "sequence_no",
    RAW_TABLE: "id",
    LOGS_TABLE: "time_generated",
}
_INPUT_FILE_SCHEMA: Schema = {
    "path": "string",
    "version": "string",
    "is_fixed": "boolean",
}


class ChangedInputError(Exception):
    """Raised when a job's input has changed incompatibly since its work directory was last used."""


@dataclass(frozen=True)
class Dataset:
    """Readers for the input tables and for common derived layers, pruned to the requested columns."""

    spark: SparkSession
    path: str

    def messages(self) -> DataFrame:
        return self._spread(self._read(MESSAGES_TABLE, MESSAGES_SCHEMA), MESSAGES_TABLE)

    def raw(self) -> DataFrame:
        return self._spread(self._read(RAW_TABLE, RAW_SCHEMA), RAW_TABLE)

    def workspace_logs(self) -> DataFrame:
        return self._spread(self._read(LOGS_TABLE, WORKSPACE_LOGS_SCHEMA), LOGS_TABLE)

    def dimensions(self, *dimensions: Dimension) -> Dimensions:
        """Read the given dimension tables, or all seven by default."""
        return {
            dim: self._read(dim.table_name, dim.schema)
            for dim in dimensions or DIMENSIONS
        }

    def events(self, *columns: str) -> DataFrame:
        """Return the normalized events with the given columns, or all columns by default."""
        return normalize_events(self.raw(), columns or EVENT_COLUMNS)

    def runs(self, *columns: str) -> DataFrame:
        """Return the latest event for each run."""
        return get_latest_per_id(
            parse_run_events(
                self.raw(),
                _deduplicate_columns("pipeline_run_id", *RECENCY_ORDER, *columns),
            ),
            "pipeline_run_id",
        )

    def attempts(self, *columns: str) -> DataFrame:
        """Return the latest event for each activity attempt."""
        events = parse_activity_events(
            self.raw(),
            _deduplicate_columns("activity_run_id", *RECENCY_ORDER, *columns),
        )
        return get_latest_per_id(events, "activity_run_id")

    def states(self, *columns: str) -> DataFrame:
        """Return the latest event for each run and each activity attempt."""
        return get_latest_states(
            self.events("entity_type", "run_id", *RECENCY_ORDER, *columns)
        )

    def stream(self, table: str) -> DataFrame:
        """Stream the messages, raw or logs table, reading its files in place."""
        # A glob pattern lets Spark stream from a single file as well as from a directory.
        df = build_file_stream_reader(self.spark, to_ddl(_SCHEMAS[table])).parquet(
            f"{self.path}/{{{table}.parquet}}"
        )
        return self._spread(df, table)

    def work_folder(
        self,
        work_dir: str | None,
        purpose: str,
        fixed: Sequence[str] = (),
        followed: Sequence[str] = (),
        settings: object = None,
    ) -> str:
        """Return the directory for a job's tables: ``work_dir`` if provided, otherwise a new path.

        A job loads its ``fixed`` tables once and reads its ``followed`` tables incrementally, each file once.
        Reusing ``work_dir`` therefore raises ``ChangedInputError`` if, since its last use, a fixed table or the
        ``settings`` have changed, or a file of a followed table has been rewritten.
        """
        if work_dir is None:
            return new_workspace_path(self.spark, purpose)
        manifest = Table(self.spark, f"{work_dir}/inputs", _INPUT_FILE_SCHEMA)
        listings = (self._files(table, table in fixed) for table in (*fixed, *followed))
        settings_df = (
            self.spark.range(1)
            .select(F.lit("settings"), F.lit(repr(settings)), F.lit(True))
            .toDF(*_INPUT_FILE_SCHEMA)
        )
        files = reduce(lambda left, right: left.union(right), listings, settings_df)
        diff_df = (
            files.union(manifest.read())
            .groupBy(*_INPUT_FILE_SCHEMA)
            .count()
            .where(F.col("count") == 1)
        )
        changes = diff_df.groupBy("path").agg(
            (F.max("is_fixed") | (F.count("*") > 1)).alias("breaks")
        )
        change_count, incompatible_path = changes.agg(
            F.count("*"), F.min(F.when(F.col("breaks"), F.col("path")))
        ).first()
        if incompatible_path and any(manifest.commits()):
            raise ChangedInputError(
                f"Changed since {work_dir} was last used: {incompatible_path}. Use a new work folder."
            )
        if change_count:
            manifest.replace(files)
        return work_dir

    def _files(self, table: str, is_fixed: bool) -> DataFrame:
        files = self.spark.read.load(
            f"{self.path}/{table}.parquet", "binaryFile", recursiveFileLookup=True
        )
        return files.select(
            "path",
            F.concat_ws(" ", "length", F.unix_millis("modificationTime")),
            F.lit(is_fixed),
        )

    def _read(self, table: str, schema: Schema) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(
            f"{self.path}/{table}.parquet"
        )

    def _spread(self, df: DataFrame, table: str) -> DataFrame:
        num_partitions = int(self.spark.conf.get(INPUT_TASKS_CONF, "0"))
        return (
            df.repartition(num_partitions, _REPARTITION_COLUMNS[table])
            if num_partitions
            else df
        )


def _deduplicate_columns(*columns: str) -> list[str]:
    return list(dict.fromkeys(columns))

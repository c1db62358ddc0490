"""Scheduled incremental ingestion from a directory of message files, with per-run audit statistics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from runlens.functions.measures import sum_or_zero
from runlens.loads.raw import InvalidRecordError, append_records, append_until_invalid
from runlens.operators.ingest import select_rejected, validate_messages
from runlens.reports import ingestion
from runlens.schemas import RAW_WIDTHS, RECORD_POSITION_SCHEMA, Schema
from runlens.sources.broker import read_message_stream
from runlens.sources.raw_table import RawTable
from runlens.sources.table import Table, number_of
from runlens.streaming.batches import for_each_batch, run_until_caught_up

PROVENANCE_SCHEMA: Schema = {**RECORD_POSITION_SCHEMA, "run_no": "int"}
"""Extra raw table columns: a record's broker position and the run that ingested it."""

_COUNT_COLUMNS = ("messages_read", "rows_appended", "rows_rejected")
_BATCH_STATS_SCHEMA: Schema = {
    "run_no": "int",
    **dict.fromkeys(["partition_id", *_COUNT_COLUMNS, "last_sequence_no"], "bigint"),
}
_RESUME_POINT_SCHEMA: Schema = {
    "partition_id": "bigint",
    "resume_sequence_no": "bigint",
    "messages_waiting": "bigint",
    "caused_stop": "boolean",
}


class MessageFolderIngest:
    """Load a raw table from Parquet files of broker messages, read in place.

    Progress is tracked per file, so a new file is read in full even if its sequence numbers are old.
    Runs are numbered from 1. A failed or halted run resumes under the same number, without data loss or duplicates.
    ``resume_points`` holds the message at which each partition resumes, for the most recently halted batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.raw = RawTable(spark, path, extra=PROVENANCE_SCHEMA)
        self.resume_points = Table(spark, f"{path}/resume_points", _RESUME_POINT_SCHEMA)
        self._batches = Table(spark, f"{path}/batches", _BATCH_STATS_SCHEMA)
        self._runs = Table(spark, f"{path}/runs", {"run_no": "int"})

    def run(
        self,
        source_dir: str,
        checkpoint: str,
        widths: Mapping[str, int] = RAW_WIDTHS,
        stop_on_invalid: bool = False,
    ) -> None:
        """Ingest the files that have arrived since the last run, then stop."""
        run_until_caught_up(
            self.follow(source_dir, checkpoint, widths, stop_on_invalid)
        )
        self._runs.append(
            self._spark.range(1).select(
                F.lit(self._finished_runs() + 1).alias("run_no")
            )
        )

    def follow(
        self,
        source_dir: str,
        checkpoint: str,
        widths: Mapping[str, int] = RAW_WIDTHS,
        stop_on_invalid: bool = False,
    ) -> DataStreamWriter:
        """Build the next run as a stream of bounded batches. Invalid records and malformed messages are rejected.

        With ``stop_on_invalid``, the job fails at a batch's first message with an invalid record, after writing the
        messages that arrived before it. It can be resumed with larger ``widths`` or with that option disabled.
        """
        run_no = F.lit(self._finished_runs() + 1)

        def ingest_batch(messages: DataFrame, label: str) -> None:
            validated_df = validate_messages(
                messages.withColumn("run_no", run_no), widths
            )
            if stop_on_invalid:
                self._append_or_halt(messages, validated_df, label)
            else:
                append_records(validated_df, self.raw, label)
            self._batches.append(
                self._count(messages, label).withColumn("run_no", run_no), label
            )

        return for_each_batch(
            read_message_stream(self._spark, source_dir), ingest_batch, checkpoint
        )

    def account(self) -> DataFrame:
        """Return ingestion counts per run and broker partition, with cumulative rows stored and max sequence number.

        ``rows_stored`` is counted from the raw table. A run that read nothing from a partition has counts of 0.
        """
        group_keys = ["run_no", "partition_id"]
        raw_df = (
            self.raw.appended().dropna(subset=["partition_id"]).fillna({"run_no": 1})
        )
        stored_counts = raw_df.groupBy(*group_keys).agg(
            F.count("*").alias("rows_stored")
        )
        batch_stats = self._batches.read()
        last_run_no = max(
            self._finished_runs(), self._batches.greatest_rising("run_no") or 1
        )
        run_numbers = F.explode(F.sequence(F.lit(1), F.lit(last_run_no))).alias(
            "run_no"
        )
        run_partition_grid = (
            batch_stats.select("partition_id")
            .distinct()
            .select(run_numbers, "partition_id")
        )

        combined_df = run_partition_grid.unionByName(
            batch_stats, allowMissingColumns=True
        ).unionByName(stored_counts, allowMissingColumns=True)
        sum_exprs = (
            sum_or_zero(F.col(name)).alias(name)
            for name in (*_COUNT_COLUMNS, "rows_stored")
        )
        run_stats = combined_df.groupBy(*group_keys).agg(
            *sum_exprs, F.max("last_sequence_no").alias("last_sequence_no")
        )
        cumulative_window = Window.partitionBy("partition_id").orderBy("run_no")
        cumulative_aggs = {"rows_stored": F.sum, "last_sequence_no": F.max}
        return run_stats.withColumns(
            {
                name: agg_func(name).over(cumulative_window)
                for name, agg_func in cumulative_aggs.items()
            }
        )

    def _finished_runs(self) -> int:
        return next(map(number_of, self._runs.commits()), 0)

    def _append_or_halt(
        self, messages: DataFrame, validated_df: DataFrame, label: str
    ) -> None:
        try:
            append_until_invalid(validated_df, self.raw, label)
        except InvalidRecordError as error:
            self.resume_points.replace(
                ingestion.resume_points(messages, self._written(label), error.place)
            )
            raise
        self.raw.reject(
            select_rejected(validated_df).where(F.isnull("record_index")), label
        )

    def _written(self, label: str) -> DataFrame:
        """Return the rows written for a batch, which can span multiple commits if it halted."""
        return self.raw.appended(f"{{{label},{label}.*}}")

    def _count(self, messages: DataFrame, label: str) -> DataFrame:
        invalid_records = self.raw.rejects.read(label).dropna(subset=["record_index"])
        read_df, appended_df, rejected_df = (
            df.select("partition_id", "sequence_no", F.lit(name).alias("counts_as"))
            for name, df in zip(
                _COUNT_COLUMNS, (messages, self._written(label), invalid_records)
            )
        )
        count_exprs = (
            F.count_if(F.col("counts_as") == name).alias(name)
            for name in _COUNT_COLUMNS
        )
        by_partition = (
            read_df.union(appended_df).union(rejected_df).groupBy("partition_id")
        )
        return by_partition.agg(
            *count_exprs, F.max("sequence_no").alias("last_sequence_no")
        )

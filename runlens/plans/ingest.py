"""Jobs that ingest records from the broker, files and the archive, and maintain the stored tables."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.loads.inbox import OffsetTracker
from runlens.loads.raw import (
    append_records,
    append_deterministically,
    reprocess_rejects,
)
from runlens.loads.routing import export_tables
from runlens.loads.upkeep import replay_missing
from runlens.operators import ingest, out_of_order
from runlens.operators.constraints import find_constraint_violations
from runlens.operators.events import normalize_events
from runlens.operators.identity import IDENTITY_SCHEMA, find_undelivered_events
from runlens.operators.routing import (
    ARCHIVE_RETENTION,
    EXPORTED_TABLES,
    HOT_PATH_RETENTION,
    route_tables,
)
from runlens.reports import ingestion
from runlens.schemas import (
    MESSAGES_SCHEMA,
    RAW_WIDTHS,
    RECORD_SCHEMA,
    RECORD_POSITION_SCHEMA,
    WORKSPACE_LOGS_SCHEMA,
)
from runlens.session import run_concurrently, new_workspace_path, pin
from runlens.sources.dataset import LOGS_TABLE, MESSAGES_TABLE, RAW_TABLE, Dataset
from runlens.sources.envelope_files import create_envelope_table, read_envelope_files
from runlens.sources.expiring_table import ExpiringTable
from runlens.sources.raw_table import RawTable
from runlens.sources.table import Table
from runlens.streaming.batches import for_each_batch, run_until_caught_up


def flatten_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per diagnostic record in the broker messages."""
    records = ingest.flatten_envelopes(Dataset(spark, data_dir).messages())
    return records.select(*RECORD_POSITION_SCHEMA, "enqueued_utc", *RECORD_SCHEMA)


def raw_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending records that violate a column width or not-null constraint of the raw table."""
    return find_constraint_violations(flatten_envelopes(spark, data_dir))


def adjust_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending records, adjusting event times that lag their partition by more than ten seconds."""
    return out_of_order.adjust_out_of_order(flatten_envelopes(spark, data_dir))


def envelope_read_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Audit broker messages per partition, writing malformed messages to the ``malformed`` table."""
    work_dir = work_dir or new_workspace_path(spark, "audit")
    outcomes = pin(
        ingestion.message_outcomes(
            ingest.parse_envelopes(Dataset(spark, data_dir).messages())
        )
    )
    Table(spark, f"{work_dir}/malformed", MESSAGES_SCHEMA).replace(
        outcomes.where("malformed")
    )
    return ingestion.envelope_audit(outcomes)


def raw_append_with_ids(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deterministically append pending messages to a working copy of the raw table, and return all appended rows."""
    return _ingest_pending_messages(Dataset(spark, data_dir), work_dir).appended()


def recover_rejected_records(
    spark: SparkSession,
    data_dir: str,
    source_width: int = 256,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest pending messages, reprocess rejects with a wider source column, and return the recovered records."""
    dataset = Dataset(spark, data_dir)
    work_dir = dataset.work_folder(work_dir, "raw", fixed=[RAW_TABLE])
    raw_table = RawTable(
        spark, work_dir, base=dataset.raw(), extra=RECORD_POSITION_SCHEMA
    )
    label_prefix = f"widened-to-{source_width}"
    for messages, batch_label in OffsetTracker(spark, f"{work_dir}/inbox").deliveries(
        dataset.messages()
    ):
        append_records(ingest.validate_messages(messages), raw_table, batch_label)
        reprocess_rejects(
            raw_table,
            {**RAW_WIDTHS, "source": source_width},
            f"{label_prefix}.{batch_label}",
        )
    return raw_table.appended(f"{label_prefix}.*").select(
        *RECORD_POSITION_SCHEMA, *RECORD_SCHEMA
    )


def backfill_from_files(
    spark: SparkSession,
    files_dir: str,
    now: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Load each newline-delimited envelope file in a directory into a raw table exactly once, and return the table."""
    work_dir = work_dir or new_workspace_path(spark, "raw")
    raw_table = RawTable(spark, work_dir)
    validated_df = ingest.validate_messages(
        read_envelope_files(spark, files_dir, streaming=True)
    )
    job = for_each_batch(
        validated_df,
        lambda batch_df, batch_label: append_records(
            batch_df, raw_table, batch_label, now
        ),
        f"{work_dir}/files",
    )
    run_until_caught_up(job)
    return raw_table.read()


def raw_scan_by_category_and_time(
    spark: SparkSession,
    data_dir: str,
    categories: Iterable[str] = ("ActivityRuns", "TriggerRuns"),
    start: datetime = datetime(2024, 12, 9),
    end: datetime = datetime(2024, 12, 16),
    work_dir: str | None = None,
) -> DataFrame:
    """Write the raw rows partitioned by category and event date, then read the given categories and time range."""
    dataset = Dataset(spark, data_dir)
    raw_table = RawTable(spark, dataset.work_folder(work_dir, "raw", fixed=[RAW_TABLE]))
    raw_table.append(dataset.raw(), "imported")
    return raw_table.read(categories, start, end)


def workspace_table_export(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str] = EXPORTED_TABLES,
    work_dir: str | None = None,
) -> DataFrame:
    """Export the given archive log tables to the hot path as envelope files, and return the exported rows."""
    dataset = Dataset(spark, data_dir)
    tables = sorted(tables)
    work_dir = dataset.work_folder(
        work_dir, "export", fixed=[LOGS_TABLE], settings=tables
    )
    hot_path_table = create_envelope_table(spark, f"{work_dir}/hot_path")
    dead_letter_table = Table(spark, f"{work_dir}/unreadable", WORKSPACE_LOGS_SCHEMA)
    return export_tables(
        dataset.workspace_logs(), hot_path_table, dead_letter_table, tables, "export"
    )


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 1, 15),
    work_dir: str | None = None,
) -> DataFrame:
    """Apply retention to working copies of the archive and hot path, and count kept and expired rows per segment."""
    dataset = Dataset(spark, data_dir)
    work_dir = dataset.work_folder(
        work_dir, "retention", fixed=[LOGS_TABLE, MESSAGES_TABLE]
    )

    def expire_store(
        name: str,
        df: DataFrame,
        segment_column: str,
        time_column: str,
        retention: timedelta,
    ) -> DataFrame:
        store = ExpiringTable(spark, f"{work_dir}/{name}", dict(df.dtypes), time_column)
        store.append(df, "imported")
        counts_before = pin(store.read().groupBy(segment_column).count())
        store.expire(retention, now)
        report_df = ingestion.retention_balance(
            counts_before, store.read(), segment_column, time_column
        )
        return report_df.select(F.lit(name).alias("store"), "*")

    archive_report, hot_path_report = run_concurrently(
        spark,
        [
            partial(
                expire_store,
                "archive",
                dataset.workspace_logs(),
                "table_name",
                "time_generated",
                ARCHIVE_RETENTION,
            ),
            partial(
                expire_store,
                "hot",
                dataset.messages(),
                "partition_id",
                "enqueued_utc",
                HOT_PATH_RETENTION,
            ),
        ],
    )
    return archive_report.union(hot_path_report)


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived events that are missing from both the raw table and the broker and need to be replayed."""
    dataset = Dataset(spark, data_dir)
    identity_columns = list(IDENTITY_SCHEMA)
    # Records that the export would reject have no category, so normalization drops them anyway.
    routed_logs = route_tables(dataset.workspace_logs())
    records = ingest.project_records(
        routed_logs.select(F.col("record_json").alias("payload_json"))
    )
    delivered_events = dataset.events(*identity_columns).union(
        normalize_events(
            ingest.messages_to_raw_rows(dataset.messages()), identity_columns
        )
    )
    return find_undelivered_events(
        normalize_events(records, identity_columns), delivered_events
    )


def replay_missing_events(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 1, 15),
    work_dir: str | None = None,
) -> DataFrame:
    """Replay undelivered archived events into a working copy of the raw table, and return the replayed rows."""
    dataset = Dataset(spark, data_dir)
    return replay_missing(
        dataset.workspace_logs(), _ingest_pending_messages(dataset, work_dir), now
    )


def _ingest_pending_messages(data: Dataset, work_dir: str | None) -> RawTable:
    """Append each broker message exactly once to a working copy of the raw table, and return that table."""
    work_dir = data.work_folder(work_dir, "raw", fixed=[RAW_TABLE])
    raw_table = RawTable(
        data.spark, work_dir, base=data.raw(), extra=RECORD_POSITION_SCHEMA
    )
    for messages, batch_label in OffsetTracker(
        data.spark, f"{work_dir}/inbox"
    ).deliveries(data.messages()):
        append_deterministically(messages, raw_table, batch_label)
    return raw_table

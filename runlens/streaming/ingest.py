"""Streaming ingestion of messages. Late records are never dropped or modified."""

from collections.abc import Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from runlens.loads.raw import InvalidRecordError, append_records, append_until_invalid
from runlens.loads.routing import fan_out
from runlens.operators.ingest import flatten_envelopes, validate_messages
from runlens.schemas import RAW_WIDTHS
from runlens.sources.archive import Archive
from runlens.sources.raw_table import RawTable
from runlens.sources.table import Table
from runlens.streaming.batches import for_each_batch


def ingest_stream(
    messages: DataFrame,
    raw_table: RawTable,
    checkpoint: str,
    widths: Mapping[str, int] = RAW_WIDTHS,
    stop_on_invalid: bool = False,
) -> DataStreamWriter:
    """Append every valid record to the raw table exactly once.

    Invalid records go to the rejects table or, with ``stop_on_invalid``, fail the job before any of the batch is written.
    """

    def append_batch(batch_df: DataFrame, label: str) -> None:
        append_records(batch_df, raw_table, label, stop_on_invalid=stop_on_invalid)

    return for_each_batch(validate_messages(messages, widths), append_batch, checkpoint)


def ingest_stream_strict(
    messages: DataFrame,
    raw_table: RawTable,
    checkpoint: str,
    widths: Mapping[str, int] = RAW_WIDTHS,
) -> DataStreamWriter:
    """Ingest messages delivered in arrival order, failing at the first one that contains an invalid record.

    All earlier messages are written. A restart fails at the same message until ``widths`` allows it.
    """
    validated_df = validate_messages(messages, widths)
    return for_each_batch(
        validated_df,
        lambda batch_df, label: append_until_invalid(batch_df, raw_table, label),
        checkpoint,
    )


def is_invalid_record_error(error: StreamingQueryException) -> bool:
    """Return whether a query failed on an invalid record. Spark only exposes the cause as text."""
    return f"{InvalidRecordError.__name__}:" in str(error)


def fan_out_stream(
    messages: DataFrame, archive: Archive, hot_path: Table, checkpoint: str
) -> DataStreamWriter:
    """Write every record exactly once to both the archive and the hot path."""
    records = flatten_envelopes(messages)
    return for_each_batch(
        records,
        lambda batch_df, label: fan_out(batch_df, archive, hot_path, label),
        checkpoint,
    )

"""Ingest jobs that add IDs and insert times to the output of ``validate_messages`` and append it to the raw table.

Loads are idempotent per ``label``: a rerun, whether or not the previous attempt failed, writes only
what is missing and adds no duplicates.
"""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from runlens.functions.times import round_to_millisecond, timestamp_literal
from runlens.operators.ingest import (
    ARRIVAL_ORDER,
    select_accepted,
    arrives_before,
    belongs_to_message,
    select_rejected,
    revalidate_rejects,
    validate_messages,
    with_replay_ingest_time,
)
from runlens.operators.ordering import assign_row_numbers
from runlens.schemas import RECORD_SCHEMA
from runlens.session import run_concurrently, pin
from runlens.sources.raw_table import RawTable
from runlens.sources.table import new_write_label


class InvalidRecordError(Exception):
    """Raised when a fail-fast ingest encounters a record that violates the raw table's constraints."""

    def __init__(self, message: str, place: Row):
        super().__init__(message)
        self.place = place


def append_records(
    validated: DataFrame,
    raw: RawTable,
    label: str | None = None,
    now: datetime | None = None,
    stop_on_invalid: bool = False,
) -> None:
    """Append valid records with sequential IDs and the insert time, and quarantine the rest.

    With ``stop_on_invalid``, an invalid record raises instead, before anything is written. Messages that
    ``append_until_invalid`` already wrote under this label are skipped.
    """
    label = label or new_write_label()
    if raw.has(label):
        return
    validated = pin(_filter_unwritten(validated, raw, label))
    if stop_on_invalid:
        _raise_if_invalid(validated)
    last_id = _quarantine_rejects(validated, raw, label)
    numbered, _ = assign_row_numbers(select_accepted(validated), "id", last_id)
    raw.append(with_insert_time(numbered, now), label)


def append_deterministically(
    messages: DataFrame, raw: RawTable, label: str | None = None
) -> None:
    """Validate and append messages, assigning IDs in arrival order and using the arrival time as the insert time.

    The output therefore depends only on the messages, at the cost of one shuffle before they are parsed.
    """
    label = label or new_write_label()
    if raw.has(label):
        return
    range_partitioned = validate_messages(messages.repartitionByRange(*ARRIVAL_ORDER))
    validated = pin(
        range_partitioned.sortWithinPartitions(*ARRIVAL_ORDER, "record_index")
    )
    numbered, _ = assign_row_numbers(
        select_accepted(validated), "id", _quarantine_rejects(validated, raw, label)
    )
    raw.append(with_replay_ingest_time(numbered), label)


def append_until_invalid(validated: DataFrame, raw: RawTable, label: str) -> None:
    """Append messages in arrival order, and raise at the first one that contains an invalid record.

    A retry with the same messages and label resumes from that message, so it halts there again until
    the messages are revalidated with larger width limits. ``raw`` must store the position of each record.
    """
    if raw.has(label):
        return
    pending = pin(
        _filter_unwritten(validated.dropna(subset=["record_index"]), raw, label)
    )
    first_invalid = (
        select_rejected(pending)
        .agg(F.min(F.struct(*ARRIVAL_ORDER, "record_index", "rejection")))
        .first()[0]
    )

    to_append = (
        pending
        if first_invalid is None
        else pending.where(arrives_before(first_invalid))
    )
    numbered, row_count = assign_row_numbers(to_append, "id", raw.last_id())
    if row_count:
        raw.append(with_insert_time(numbered, None), f"{label}.{new_write_label()}")
    if first_invalid is not None:
        raw.note_halt(
            select_rejected(pending).where(belongs_to_message(first_invalid)),
            f"{label}.{first_invalid.partition_id}.{first_invalid.sequence_no}",
        )
        location = f"record {first_invalid.record_index} of message {first_invalid.sequence_no} in partition {first_invalid.partition_id}"
        raise InvalidRecordError(
            f"{first_invalid.rejection}: {location}", first_invalid
        )


def reprocess_rejects(
    raw: RawTable, widths: Mapping[str, int], label: str, now: datetime | None = None
) -> None:
    """Append the quarantined records that fit the new width limits, leaving only the rest in quarantine.

    If this fails, retry it before any other load quarantines more records.
    """
    revalidated = pin(revalidate_rejects(raw.rejects.read(), widths))
    numbered, _ = assign_row_numbers(select_accepted(revalidated), "id", raw.last_id())
    raw.append(with_insert_time(numbered, now), label)
    raw.rejects.replace(select_rejected(revalidated), label)


def get_last_halt(raw: RawTable) -> Row | None:
    """Return the ``ARRIVAL_ORDER`` values of the message at which ``append_until_invalid`` last halted."""
    return raw.halts.read().agg(F.max(F.struct(*ARRIVAL_ORDER))).first()[0]


def with_insert_time(records: DataFrame, now: datetime | None) -> DataFrame:
    """Set ``ingest_utc`` to ``now``, defaulting to the current time."""
    return records.withColumn(
        "ingest_utc", round_to_millisecond(timestamp_literal(now or datetime.now(UTC)))
    )


def _filter_unwritten(validated: DataFrame, raw: RawTable, label: str) -> DataFrame:
    """Exclude the messages that a halted load already wrote under this label."""
    message_key = ["partition_id", "sequence_no"]
    label_pattern = f"{label}.*"
    return (
        validated.join(
            raw.appended(label_pattern).select(*message_key), message_key, "left_anti"
        )
        if raw.has(label_pattern)
        else validated
    )


def _raise_if_invalid(validated: DataFrame) -> None:
    invalid_row = (
        select_rejected(validated)
        .dropna(subset=["record_index"])
        .drop(*RECORD_SCHEMA, "malformed_body", "content")
        .first()
    )
    if invalid_row is not None:
        raise InvalidRecordError(
            ", ".join(
                f"{name}: {value}" for name, value in invalid_row.asDict().items()
            ),
            invalid_row,
        )


def _quarantine_rejects(validated: DataFrame, raw: RawTable, label: str) -> int:
    """Write the rejected records and return the raw table's last ID, which is looked up concurrently."""
    return run_concurrently(
        validated.sparkSession,
        [raw.last_id, lambda: raw.reject(select_rejected(validated), label)],
    )[0]

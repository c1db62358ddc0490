"""Raw table maintenance between ingests: backfilling from the archive and compacting files."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.loads.raw import with_insert_time
from runlens.operators.constraints import rejection_reason
from runlens.operators.events import EVENT_CATEGORIES, normalize_events
from runlens.operators.identity import IDENTITY_SCHEMA, identity_columns, has_identity
from runlens.operators.ingest import project_records
from runlens.operators.ordering import assign_row_numbers
from runlens.operators.routing import route_tables
from runlens.reports import ingestion
from runlens.schemas import RAW_SCHEMA, RAW_WIDTHS
from runlens.session import pin
from runlens.sources.raw_table import MAX_ROWS_PER_FILE, UNREPLAYABLE_SCHEMA, RawTable
from runlens.sources.table import new_write_label

_REPLAY_LABEL = "replay"


def replay_missing(
    logs: DataFrame,
    raw: RawTable,
    now: datetime | None = None,
    widths: Mapping[str, int] = RAW_WIDTHS,
) -> DataFrame:
    """Backfill archived events that are missing from the raw table, and return the rows from all replays so far.

    Each event's earliest valid record is used, with ties broken by the smallest payload text. Invalid records are
    deduplicated into ``raw.unreplayable``. Missing events come from an anti-join on the table, so reruns are idempotent.
    """
    records = project_records(
        route_tables(logs).select(
            "time_generated", F.col("record_json").alias("payload_json")
        )
    )
    archived = _select_event_identity(
        records.withColumn("rejection", rejection_reason(widths)), *UNREPLAYABLE_SCHEMA
    )
    ingested = _select_event_identity(raw.read(EVENT_CATEGORIES)).distinct()
    missing = pin(archived.join(ingested, "identity", "left_anti"))

    invalid = missing.dropna(subset=["rejection"]).select(*UNREPLAYABLE_SCHEMA)
    raw.unreplayable.append(invalid.subtract(raw.unreplayable.read()))

    earliest_payload = F.min(F.struct("time_generated", "payload_json"))[
        "payload_json"
    ].alias("payload_json")
    deduplicated = (
        missing.where(F.isnull("rejection"))
        .groupBy("identity")
        .agg(earliest_payload)
        .drop("identity")
    )
    numbered, row_count = assign_row_numbers(
        pin(project_records(deduplicated)), "id", raw.last_id()
    )
    if row_count:
        raw.append(
            with_insert_time(numbered, now), f"{_REPLAY_LABEL}.{new_write_label()}"
        )
    return raw.appended(f"{_REPLAY_LABEL}.*").select(*RAW_SCHEMA)


def compact_with_stats(
    raw: RawTable, max_rows_per_file: int = MAX_ROWS_PER_FILE, whole: bool = True
) -> DataFrame:
    """Compact a raw table, and return before-and-after content and file statistics per category and event date.

    Replaced files are deleted only if this ``raw`` instance wrote them. Others remain in storage but are no longer read.
    """
    stats_before = pin(ingestion.file_contents(raw.appended()))
    raw.compact(max_rows_per_file, whole)
    raw.discard_own_replaced()
    return ingestion.compaction_balance(
        stats_before, ingestion.file_contents(raw.appended())
    )


def _select_event_identity(raw_rows: DataFrame, *extra_columns: str) -> DataFrame:
    events = normalize_events(raw_rows, [*IDENTITY_SCHEMA, *extra_columns]).where(
        has_identity()
    )
    return events.select(
        F.struct(*identity_columns()).alias("identity"), *extra_columns
    )

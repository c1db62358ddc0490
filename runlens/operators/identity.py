"""Identify duplicate events caused by redelivery or by arrival through both feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.text import fold, folded
from runlens.schemas import Schema

IDENTITY_SCHEMA: Schema = {
    "entity_type": "string",
    "run_id": "string",
    "status": "string",
    "event_time_utc": "timestamp_ntz",
}


def identity_columns() -> list[Column]:
    """Return the columns of the deduplication key, which is independent of the payload format."""
    return [
        F.col("entity_type"),
        folded("run_id"),
        folded("status"),
        F.col("event_time_utc"),
    ]


def has_identity() -> Column:
    """Return whether a row has a run id and an event time. Rows missing either are never duplicates."""
    return F.col("run_id").isNotNull() & F.col("event_time_utc").isNotNull()


def deduplicate(events: DataFrame) -> DataFrame:
    """Return the first ingested row of each event, with its number of ``copies`` and latest ingestion time."""
    fallback_key = F.when(~has_identity(), F.col("raw_id"))
    aggregated = events.groupBy(
        "entity_type", "event_time_utc", fold("run_id"), fold("status"), fallback_key
    ).agg(
        F.min(F.struct("ingest_utc", "raw_id", "run_id", "status")).alias("first"),
        F.count("*").alias("copies"),
        F.max("ingest_utc").alias("last_ingest_utc"),
    )
    return aggregated.select(
        "first.raw_id",
        "entity_type",
        "first.run_id",
        "first.status",
        "event_time_utc",
        "first.ingest_utc",
        "copies",
        "last_ingest_utc",
    )


def find_undelivered_events(archived: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the deduplication keys of archived events with no delivered match, with their ``archived_rows`` count."""

    def select_event_keys(events: DataFrame, is_delivery: bool) -> DataFrame:
        return events.where(has_identity()).select(
            *identity_columns(), F.lit(is_delivery).alias("is_delivery")
        )

    event_keys = select_event_keys(archived, False).union(
        select_event_keys(delivered, True)
    )
    aggregated = event_keys.groupBy(*IDENTITY_SCHEMA).agg(
        F.count("*").alias("archived_rows"), F.max("is_delivery").alias("arrived")
    )
    return aggregated.where("NOT arrived").drop("arrived")

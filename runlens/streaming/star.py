"""Incrementally load the star schema from a stream of messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from runlens.loads.star import append_fact, load_members
from runlens.operators.events import normalize_events
from runlens.operators.ingest import (
    select_accepted,
    select_rejected,
    validate_messages,
    with_replay_ingest_time,
)
from runlens.schemas import EVENT_COLUMNS, RECORD_POSITION_SCHEMA, Schema
from runlens.session import pin
from runlens.sources.star_store import StarStore
from runlens.sources.table import Table
from runlens.streaming.batches import for_each_batch

REJECTED_RECORDS_SCHEMA: Schema = {
    **RECORD_POSITION_SCHEMA,
    "rejection": "string",
    "content": "string",
}


def update_star_stream(
    messages: DataFrame, store: StarStore, rejected_table: Table, checkpoint: str
) -> DataStreamWriter:
    """Load each micro-batch's new dimension members before appending its fact rows, so every key lookup succeeds.

    Events bypass the raw table and have no ``raw_id``. Pass ``RECORD_POSITION_SCHEMA`` as the
    store's ``fact_extra`` to trace them back to their source messages.
    """

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if store.fact.has(batch_label):
            return
        validated_df = pin(batch_df)
        raw_df = with_replay_ingest_time(select_accepted(validated_df)).withColumn(
            "id", F.lit(None).cast("bigint")
        )
        events_df = pin(normalize_events(raw_df, [*EVENT_COLUMNS, *store.fact_extra]))
        rejected_table.append(select_rejected(validated_df), batch_label)
        load_members(events_df, store)
        append_fact(events_df, store, batch_label)

    return for_each_batch(validate_messages(messages), process_batch, checkpoint)

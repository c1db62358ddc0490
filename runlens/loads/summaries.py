"""Summary tables that are maintained incrementally from new raw rows, without rescanning old ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.measures import (
    MEASURE_INPUT_COLUMNS,
    TOTALS_SCHEMA,
    derive_measures_from_totals,
    roll_up_totals,
    aggregate_event_totals,
)
from runlens.functions.text import fold
from runlens.operators.events import normalize_events, parse_run_events
from runlens.operators.latest import RECENCY_ORDER, get_latest_per_id
from runlens.schemas import Schema
from runlens.session import pin
from runlens.sources.table import KeyedTable

RUN_STATE_SCHEMA: Schema = {
    "pipeline_run_id": "string",
    "pipeline_name": "string",
    "status": "string",
    "event_time_utc": "timestamp_ntz",
    "ingest_utc": "timestamp_ntz",
    "duration_sec_derived": "int",
}


class RunStates:
    """Stores the latest event for each pipeline run."""

    def __init__(self, spark: SparkSession, path: str):
        schema = {
            "run": "string",
            "raw_id": "bigint",
            **RUN_STATE_SCHEMA,
            "change": "string",
            "changed_by": "string",
        }
        self._states = KeyedTable(spark, path, schema, key=["run"])

    def merge(self, raw_rows: DataFrame, label: str) -> None:
        """Upsert each run's latest event if it is newer than the stored state. Replayed events have no effect."""
        if self._states.has(label):
            return
        events = parse_run_events(raw_rows, ["raw_id", *RUN_STATE_SCHEMA])
        latest_events = pin(
            get_latest_per_id(events, "pipeline_run_id").withColumn(
                "run", fold("pipeline_run_id")
            )
        )
        existing_states = self._states.read(among=latest_events.select("run")).select(
            "run", F.struct(*RECENCY_ORDER).alias("stored")
        )
        is_new_run = F.col("stored").isNull()
        upserts = latest_events.join(existing_states, "run", "left").where(
            is_new_run | (F.struct(*RECENCY_ORDER) > F.col("stored"))
        )
        audit_columns = {
            "change": F.when(is_new_run, "inserted").otherwise("updated"),
            "changed_by": F.lit(label),
        }
        self._states.upsert(upserts.withColumns(audit_columns), label)

    def read(self, label: str | None = None) -> DataFrame:
        """Return the run states, with a ``change`` column showing how the merge under ``label`` affected each."""
        change = F.when(F.col("changed_by") == F.lit(label), F.col("change")).otherwise(
            "unchanged"
        )
        return self._states.read().select(*RUN_STATE_SCHEMA, change.alias("change"))


class DailySummary:
    """The five measures per event date and entity type, stored as additive totals to allow incremental updates."""

    _KEY: Schema = {"event_date": "date", "entity_type": "string"}

    def __init__(self, spark: SparkSession, path: str):
        schema = {
            **self._KEY,
            **TOTALS_SCHEMA,
            "new_events": "bigint",
            "changed_by": "string",
        }
        self._days = KeyedTable(spark, path, schema, key=list(self._KEY))

    def add(self, raw_rows: DataFrame, label: str) -> None:
        """Add the events to their dates' totals, however late they arrive. Idempotent per ``label``."""
        if self._days.has(label):
            return
        events = normalize_events(
            raw_rows, ["event_time_utc", "entity_type", *MEASURE_INPUT_COLUMNS]
        )
        event_date = F.col("event_time_utc").cast("date").alias("event_date")
        batch_totals = pin(
            events.groupBy(event_date, "entity_type").agg(*aggregate_event_totals())
        )
        existing_totals = self._days.read(among=batch_totals.select(*self._KEY)).select(
            *self._KEY, *TOTALS_SCHEMA
        )
        updated_totals = (
            batch_totals.withColumn("new_events", F.col("events"))
            .unionByName(existing_totals, allowMissingColumns=True)
            .groupBy(*self._KEY)
            .agg(*roll_up_totals(), F.sum("new_events").alias("new_events"))
        )
        self._days.upsert(updated_totals.withColumn("changed_by", F.lit(label)), label)

    def read(self, label: str | None = None) -> DataFrame:
        """Return the summary, with the ``new_events`` added under ``label`` and whether they ``restated`` an existing row."""
        new_events = F.when(
            F.col("changed_by") == F.lit(label), F.col("new_events")
        ).otherwise(0)
        is_restated = (new_events > 0) & (new_events < F.col("events"))
        return self._days.read().select(
            *self._KEY,
            *derive_measures_from_totals(),
            new_events.alias("new_events"),
            is_restated.alias("restated")
        )

"""Tables maintained by streaming aggregations over raw rows.

Late events are always accepted, so there is no watermark and state grows with the number of keys; the
recommended settings store it in RocksDB. Spark does a partial aggregation before the shuffle, so a
hot key produces one row per task, and only the keys updated by a batch are written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from runlens.functions.measures import (
    MEASURE_NAMES,
    MEASURE_INPUT_COLUMNS,
    aggregate_event_measures,
)
from runlens.functions.text import fold
from runlens.functions.times import truncate_to_hour
from runlens.loads.summaries import RUN_STATE_SCHEMA
from runlens.operators.events import normalize_events, parse_run_events
from runlens.operators.identity import IDENTITY_SCHEMA, identity_columns, has_identity
from runlens.operators.latest import RECENCY_ORDER
from runlens.sources.table import KeyedTable, Table
from runlens.streaming.batches import for_each_update


class LiveRunStates:
    """Maintain the latest event and the event count for each run."""

    def __init__(self, spark: SparkSession, path: str):
        schema = {"run": "string", **RUN_STATE_SCHEMA, "events_seen": "bigint"}
        self._states = KeyedTable(spark, f"{path}/states", schema, key=["run"])
        self._checkpoint = f"{path}/checkpoint"

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        event_struct = F.struct(
            *RECENCY_ORDER,
            *(name for name in RUN_STATE_SCHEMA if name not in RECENCY_ORDER),
        )
        run_states = (
            parse_run_events(raw_df, ["raw_id", *RUN_STATE_SCHEMA])
            .where(F.col("pipeline_run_id").isNotNull())
            .groupBy(fold("pipeline_run_id").alias("run"))
            .agg(F.max(event_struct).alias("latest"), F.count("*").alias("events_seen"))
            .select("run", "latest.*", "events_seen")
        )
        return for_each_update(run_states, self._states.upsert, self._checkpoint)

    def read(self) -> DataFrame:
        return self._states.read().drop("run")


class LiveHourlyMeasures:
    """Maintain the five event measures, aggregated by event-time hour and entity type."""

    def __init__(self, spark: SparkSession, path: str):
        key_schema = {"hour_utc": "timestamp_ntz", "entity_type": "string"}
        measure_schema = dict(
            zip(MEASURE_NAMES, ("bigint", "bigint", "double", "double", "double"))
        )
        self._hours = KeyedTable(
            spark, f"{path}/hours", {**key_schema, **measure_schema}, list(key_schema)
        )
        self._checkpoint = f"{path}/checkpoint"

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        hourly_measures = (
            normalize_events(
                raw_df, ["event_time_utc", "entity_type", *MEASURE_INPUT_COLUMNS]
            )
            .where(F.col("event_time_utc").isNotNull())
            .groupBy(
                truncate_to_hour(F.col("event_time_utc")).alias("hour_utc"),
                "entity_type",
            )
            .agg(*aggregate_event_measures())
        )
        return for_each_update(hourly_measures, self._hours.upsert, self._checkpoint)

    def read(self) -> DataFrame:
        return self._hours.read()


class EventDeduplicator:
    """Deduplicate events, however far apart the duplicates arrive. Events without an identity key are all kept."""

    def __init__(self, spark: SparkSession, path: str):
        self._events = Table(
            spark, f"{path}/events", {**IDENTITY_SCHEMA, "ingest_utc": "timestamp_ntz"}
        )
        self._checkpoint = f"{path}/checkpoint"

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        """Deduplicate by aggregating, since ``dropDuplicates`` would shuffle all duplicates of an event to one task.

        ``current_timestamp`` is constant within a batch, including on replay, so a key is new if and only
        if its first-seen and last-seen times are equal. Events without an identity key can never be
        duplicates, so they bypass the state store.
        """
        events = normalize_events(raw_df, [*IDENTITY_SCHEMA, "ingest_utc"]).select(
            *identity_columns(), "ingest_utc"
        )
        keyed_events = events.where(has_identity()).withColumn(
            "seen", F.current_timestamp()
        )
        seen_keys = keyed_events.groupBy(*IDENTITY_SCHEMA).agg(
            F.min("ingest_utc").alias("ingest_utc"),
            (F.min("seen") == F.max("seen")).alias("is_new"),
        )
        deduplicated_events = (
            seen_keys.where("is_new")
            .drop("is_new")
            .unionByName(events.where(~has_identity()))
        )
        return for_each_update(
            deduplicated_events, self._events.append, self._checkpoint
        )

    def read(self) -> DataFrame:
        return self._events.read()

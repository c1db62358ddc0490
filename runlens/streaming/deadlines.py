"""Alerts on runs that don't finish by their deadline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from runlens.functions.statuses import is_finished, is_unfinished
from runlens.functions.text import folded
from runlens.functions.times import timestamp_literal
from runlens.operators.events import parse_run_events
from runlens.schemas import Schema
from runlens.sources.table import KeyedTable, Table
from runlens.streaming.batches import for_each_update

_RUN_ID_COLUMN = "pipeline_run_id"
_DEADLINE_STATE_SCHEMA: Schema = {
    _RUN_ID_COLUMN: "string",
    "opened_utc": "timestamp_ntz",
    "deadline_utc": "timestamp_ntz",
    "closed_utc": "timestamp_ntz",
}


class DeadlineAlerts:
    """Track runs with no terminal status within ``timeout`` of starting, measured in stream time.

    Stream time is the maximum ``ingest_utc`` seen so far. Streaming state holds each run's start and
    end time. Runs whose deadline hasn't passed are kept in a small pending table, so they can time out
    without receiving another event and without a scan of all runs.
    """

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = timedelta(minutes=30)
    ):
        self._alerts = KeyedTable(
            spark, f"{path}/alerts", _DEADLINE_STATE_SCHEMA, key=[_RUN_ID_COLUMN]
        )
        self._waiting = Table(spark, f"{path}/waiting", _DEADLINE_STATE_SCHEMA)
        self._checkpoint = f"{path}/checkpoint"
        self._allowed = timeout

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        event_time = F.col("event_time_utc")
        run_events = parse_run_events(
            raw_df, [_RUN_ID_COLUMN, "status", "event_time_utc"]
        ).select(
            folded(_RUN_ID_COLUMN),
            F.when(is_unfinished(), event_time).alias("opened_utc"),
            F.when(is_finished(), event_time).alias("closed_utc"),
        )
        # Rows of any category advance stream time, which is tracked in the group with a null run id.
        ingest_times = raw_df.select(F.col("ingest_utc").alias("clock"))
        runs = (
            run_events.unionByName(ingest_times, allowMissingColumns=True)
            .groupBy(_RUN_ID_COLUMN)
            .agg(
                *(F.min(name).alias(name) for name in ("opened_utc", "closed_utc")),
                F.max("clock").alias("clock"),
            )
            .withColumn("deadline_utc", F.col("opened_utc") + F.lit(self._allowed))
        )
        return for_each_update(runs, self._apply, self._checkpoint)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _apply(self, updates: DataFrame, label: str) -> None:
        stream_time = updates.agg(F.max("clock")).first()[0]
        if stream_time is None:
            return
        updated_runs = updates.dropna(subset=[_RUN_ID_COLUMN, "opened_utc"]).select(
            *_DEADLINE_STATE_SCHEMA
        )
        runs = (
            self._waiting.read()
            .join(updated_runs, _RUN_ID_COLUMN, "left_anti")
            .union(updated_runs)
        )
        is_open_or_late = F.col("closed_utc").isNull() | (
            F.col("closed_utc") > F.col("deadline_utc")
        )
        is_past_deadline = F.col("deadline_utc") < timestamp_literal(stream_time)

        retracted_alerts = self._alerts.read(
            among=updated_runs.where(~is_open_or_late).select(_RUN_ID_COLUMN)
        )
        self._alerts.upsert(
            runs.where(is_open_or_late & is_past_deadline),
            label,
            remove=retracted_alerts,
        )
        self._waiting.replace(runs.where(is_open_or_late & ~is_past_deadline), label)

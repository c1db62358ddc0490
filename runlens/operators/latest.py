"""Derive the current state of runs and activity attempts from their latest events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.text import fold
from runlens.operators.events import is_activity, is_run

RECENCY_ORDER = ("event_time_utc", "ingest_utc", "raw_id")
"""Sort keys for finding the latest event. An event with a null timestamp counts as older than any with one."""

_STATE_COLUMNS = (
    "source",
    "entity_name",
    "pipeline_run_id",
    "status",
    "event_time_utc",
    "ingest_utc",
    "duration_sec_derived",
    "ingestion_latency_sec",
    "resource_id",
    "operation_name",
    "payload_json",
)
LATEST_VIEW_INPUTS = ("raw_id", "entity_type", *_STATE_COLUMNS)


def get_latest_per_id(
    events: DataFrame, id_column: str, *partition_columns: str
) -> DataFrame:
    """Return the latest event for each non-null ID, compared after ``fold``, with all columns unchanged.

    Spark runs this as a window group limit on both sides of the shuffle, so each task shuffles
    one row per ID, however many events the ID has.
    """
    recency_window = Window.partitionBy(*partition_columns, fold(id_column)).orderBy(
        *map(F.desc_nulls_last, RECENCY_ORDER)
    )
    ranked_df = events.where(F.col(id_column).isNotNull()).withColumn(
        "_rank", F.row_number().over(recency_window)
    )
    return ranked_df.where(F.col("_rank") == 1).drop("_rank")


def get_latest_states(events: DataFrame) -> DataFrame:
    """Return the latest event for each run and each activity attempt, in a single pass over the events."""
    return get_latest_per_id(events, "run_id", "entity_type")


def _get_latest_state_per_run(events: DataFrame, entity_filter: Column) -> DataFrame:
    latest_df = get_latest_per_id(events.where(entity_filter), "pipeline_run_id")
    return latest_df.select(*_STATE_COLUMNS, F.lit(1).alias("rn")).withColumnRenamed(
        "entity_name", "pipeline_name"
    )


def get_latest_run_events(events: DataFrame) -> DataFrame:
    """Return the latest run event for each run."""
    return _get_latest_state_per_run(events, is_run())


def get_latest_activity_per_run(events: DataFrame) -> DataFrame:
    """Return the latest activity event for each run.

    The schema matches ``get_latest_run_events``, so ``pipeline_name`` holds the activity name.
    """
    return _get_latest_state_per_run(events, is_activity())

"""Classify activity failures as fatal or non-fatal to their pipeline run."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from runlens.functions.statuses import is_failure
from runlens.functions.text import fold
from runlens.functions.times import time_bucket_index
from runlens.operators.events import is_activity, is_run, normalize_events
from runlens.operators.ordering import OrderedGroups
from runlens.schemas import Schema
from runlens.sources.period_table import PeriodTable
from runlens.sources.table import KeyedTable
from runlens.streaming.batches import for_each_batch

_FAILURE_SCHEMA: Schema = {
    "raw_id": "bigint",
    "entity_type": "string",
    "entity_name": "string",
    "pipeline_run_id": "string",
    "event_time_utc": "timestamp_ntz",
}
_MATCH_SCHEMA: Schema = {
    "raw_id": "bigint",
    "pipeline_run_id": "string",
    "activity_name": "string",
    "activity_failed_utc": "timestamp_ntz",
    "run_failed_utc": "timestamp_ntz",
    "fatal": "boolean",
}


class FatalFailures:
    """Match each activity failure to the next failure of its run, if one occurs within ``max_delay``.

    A stream-stream join would drop late events and pair every failure in a run with every other.
    Instead, failures are stored, and each batch recomputes the matches in the surrounding time buckets.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_delay: timedelta = timedelta(hours=1)
    ):
        self._failures = PeriodTable(
            spark, f"{path}/failures", {**_FAILURE_SCHEMA, "run": "string"}
        )
        self._matches = KeyedTable(
            spark, f"{path}/matches", _MATCH_SCHEMA, key=["raw_id"]
        )
        self._checkpoint = f"{path}/checkpoint"
        self._within = max_delay

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        events = normalize_events(raw_df, [*_FAILURE_SCHEMA, "status"])
        failures = events.where(is_failure()).dropna(
            subset=["pipeline_run_id", "event_time_utc"]
        )
        key_columns = {
            "run": fold("pipeline_run_id"),
            "period": time_bucket_index(F.col("event_time_utc"), self._within),
        }
        return for_each_batch(
            failures.withColumns(key_columns), self._apply, self._checkpoint
        )

    def read(self) -> DataFrame:
        return self._matches.read()

    def _apply(self, failures: DataFrame, label: str) -> None:
        if not self._matches.has(label):
            new_failures = self._failures.append(failures, label)
            self._matches.upsert(
                self._match(self._around(new_failures)).where("affected"), label
            )

    def _around(self, new_failures: DataFrame) -> DataFrame:
        """Return each run's stored failures within one period of a new failure.

        A new failure affects its own period and the previous one. The next is read because their matches may fall in it.
        """
        periods = (
            new_failures.withColumn("step", F.explode(F.lit([-1, 0, 1])))
            .groupBy("run", (F.col("period") + F.col("step")).alias("period"))
            .agg((F.min("step") <= 0).alias("affected"))
        )
        return self._failures.matching(periods, ["run"])

    def _match(self, failures: DataFrame) -> DataFrame:
        """Find the next run failure for each activity failure, using a running minimum in descending time order."""
        event_time = F.col("event_time_utc")
        latest_first = OrderedGroups.of(
            failures, ["run"], [event_time.desc(), is_activity()]
        )
        df = latest_first.with_earlier_min(
            "next_run_failure", F.when(is_run(), event_time)
        ).rows()
        is_fatal = F.coalesce(
            F.col("next_run_failure") <= event_time + F.lit(self._within), F.lit(False)
        )
        match_columns = {
            "activity_name": F.col("entity_name"),
            "activity_failed_utc": event_time,
            "run_failed_utc": F.when(is_fatal, F.col("next_run_failure")),
            "fatal": is_fatal,
        }
        return df.where(is_activity()).withColumns(match_columns)

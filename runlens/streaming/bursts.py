"""Alerts on bursts of failures within a single resource."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from runlens.functions.statuses import is_failure
from runlens.functions.text import folded
from runlens.functions.times import time_bucket_index
from runlens.operators.events import normalize_events
from runlens.schemas import Schema
from runlens.session import pin
from runlens.sources.period_table import PeriodTable
from runlens.sources.table import KeyedTable
from runlens.streaming.batches import for_each_batch

_FIRST = "first_failure_utc"
_LAST = "last_failure_utc"
_SPAN_SCHEMA: Schema = {
    "resource_id": "string",
    _FIRST: "timestamp_ntz",
    _LAST: "timestamp_ntz",
}


class FailureBursts:
    """Sessionize each resource's failures into bursts, with at most ``gap`` between consecutive failures.

    Spark's session windows would drop events behind the watermark and sort an entire resource in one
    task. Instead, failures are pre-aggregated into time buckets (*periods*) of length ``gap``. All failures
    in a period belong to the same burst, so bursts can be built from periods, whose count depends on the
    time range rather than the event volume. Each batch rewrites only the bursts it affects.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=10)
    ):
        counts_schema = {
            **_SPAN_SCHEMA,
            "pipeline_run_id": "string",
            "failures": "bigint",
        }
        burst_schema = {**_SPAN_SCHEMA, "failures": "bigint", "runs": "bigint"}
        self._tallies = PeriodTable(spark, f"{path}/tallies", counts_schema)
        self._bursts = KeyedTable(
            spark, f"{path}/bursts", burst_schema, key=["resource_id", _FIRST]
        )
        self._checkpoint = f"{path}/checkpoint"
        self._gap = gap

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        events = normalize_events(
            raw_df, ["resource_id", "pipeline_run_id", "status", "event_time_utc"]
        )
        failures = events.where(is_failure()).dropna(
            subset=["resource_id", "event_time_utc"]
        )
        return for_each_batch(failures, self._apply, self._checkpoint)

    def read(self, min_failures: int = 3) -> DataFrame:
        return self._bursts.read().where(F.col("failures") >= min_failures)

    def _apply(self, failures: DataFrame, label: str) -> None:
        if self._bursts.has(label):
            return
        spans = pin(
            self._merge_spans(self._tallies.append(self._tally(failures), label))
        )
        affected_bursts = spans.select("resource_id", "burst").distinct()
        superseded_bursts = spans.where(
            ~F.col("is_new") & (F.col(_FIRST) != F.col(f"burst.{_FIRST}"))
        )
        self._bursts.upsert(
            self._with_counts(affected_bursts), label, remove=superseded_bursts
        )

    def _period(self, time_col: str) -> Column:
        return time_bucket_index(F.col(time_col), self._gap)

    def _tally(self, failures: DataFrame) -> DataFrame:
        time_col = "event_time_utc"
        grouped = failures.groupBy(
            folded("resource_id"),
            self._period(time_col).alias("period"),
            folded("pipeline_run_id"),
        )
        return grouped.agg(
            F.min(time_col).alias(_FIRST),
            F.max(time_col).alias(_LAST),
            F.count("*").alias("failures"),
        )

    def _merge_spans(self, period_counts: DataFrame) -> DataFrame:
        """Return the new periods and the stored bursts they merge with, each tagged with its resulting ``burst``."""
        new_spans = period_counts.groupBy("resource_id", "period").agg(
            F.min(_FIRST).alias(_FIRST), F.max(_LAST).alias(_LAST)
        )
        spans = new_spans.select(*_SPAN_SCHEMA, F.lit(True).alias("is_new")).union(
            self._near(period_counts).select(*_SPAN_SCHEMA, F.lit(False))
        )

        resource_window = Window.partitionBy("resource_id").orderBy(_FIRST)
        merge_cutoff = F.max(_LAST).over(
            resource_window.rowsBetween(Window.unboundedPreceding, -1)
        ) + F.lit(self._gap)
        flagged_spans = spans.withColumn("opens", F.col(_FIRST) > merge_cutoff)
        numbered_spans = flagged_spans.withColumn(
            "number", F.count_if("opens").over(resource_window)
        )
        burst_window = Window.partitionBy("resource_id", "number")
        burst_columns = {
            "burst": F.struct(
                F.min(_FIRST).over(burst_window).alias(_FIRST),
                F.max(_LAST).over(burst_window).alias(_LAST),
            ),
            "is_touched": F.max("is_new").over(burst_window),
        }
        return numbered_spans.withColumns(burst_columns).where("is_touched")

    def _near(self, period_counts: DataFrame) -> DataFrame:
        """Return the stored bursts that overlap or are adjacent to a new period. Others are too far away to merge."""
        candidate_periods = period_counts.select(
            "resource_id",
            F.explode(F.sequence(F.col("period") - 1, F.col("period") + 1)),
        )
        burst_periods = F.explode(
            F.sequence(self._period(_FIRST), self._period(_LAST))
        ).alias("period")
        stored_bursts = self._bursts.read(
            among=period_counts.select("resource_id").distinct()
        ).select(*_SPAN_SCHEMA, burst_periods)
        join_keys = ["resource_id", "period"]
        return (
            stored_bursts.join(
                candidate_periods.toDF(*join_keys).distinct(), join_keys, "left_semi"
            )
            .select(*_SPAN_SCHEMA)
            .distinct()
        )

    def _with_counts(self, bursts: DataFrame) -> DataFrame:
        burst_periods = F.sequence(
            self._period(f"burst.{_FIRST}"), self._period(f"burst.{_LAST}")
        )
        period_counts = self._tallies.matching(
            bursts.withColumn("period", F.explode(burst_periods)), ["resource_id"]
        )
        return period_counts.groupBy(
            "resource_id", f"burst.{_FIRST}", f"burst.{_LAST}"
        ).agg(
            F.sum("failures").alias("failures"),
            F.count_distinct("pipeline_run_id").alias("runs"),
        )

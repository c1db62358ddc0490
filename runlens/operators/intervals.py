"""Overlap statistics for time intervals, computed with a sweep line instead of a self-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.times import to_decimal_seconds
from runlens.operators.ordering import OrderedGroups


def compute_overlap_stats(intervals: DataFrame, by: str) -> DataFrame:
    """Return each group's interval count, peak concurrency, time of the first peak, and total busy time.

    Intervals are half-open, ``[start_utc, end_utc)``, and must end after they start.
    """
    endpoints = F.array(
        F.struct(F.col("start_utc").alias("instant"), F.lit(1).alias("step")),
        F.struct(F.col("end_utc").alias("instant"), F.lit(-1).alias("step")),
    )
    deltas_df = (
        intervals.select(by, F.inline(endpoints))
        .groupBy(by, "instant")
        .agg(
            F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("starts")
        )
    )
    cumulative_df = (
        OrderedGroups.of(deltas_df, [by], ["instant"])
        .with_earlier_sum("before", "change")
        .rows()
    )
    concurrency = F.col("before") + F.col("change")
    # Total busy time is the sum of the busy periods' end times minus the sum of their start times.
    seconds = to_decimal_seconds(F.col("instant"))
    signed_seconds = F.when(concurrency == 0, seconds).when(
        F.col("before") == 0, -seconds
    )
    return cumulative_df.groupBy(by).agg(
        F.sum("starts").alias("intervals"),
        F.max(concurrency).alias("peak_running"),
        F.min_by("instant", F.struct(-concurrency, "instant")).alias("peak_utc"),
        F.sum(signed_seconds).cast("double").alias("busy_sec"),
    )

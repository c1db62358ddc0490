"""Approximate aggregations using fixed-size sketches, for dashboards on logs too large to count exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.text import fold, folded
from runlens.operators.calendar import explode_trailing_window

# 2^14 registers give a standard error of 0.8 percent.
_HLL_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Tracking this many messages overestimates a count by less than 0.1 percent of all messages.
_MAX_TRACKED_MESSAGES = 3000
# Per-task sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def estimate_distinct_runs_and_resources(
    events: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Estimate distinct runs and resources per day, and over a trailing window by merging the daily HLL sketches."""
    id_columns = {"runs": "pipeline_run_id", "resources": "resource_id"}
    # Hash the IDs first: the sketch ignores empty strings, which are valid IDs here.
    hashes = {
        name: F.when(F.col(column).isNotNull(), F.xxhash64(fold(column)))
        for name, column in id_columns.items()
    }
    daily_sketches = (
        events.dropna(subset=["event_time_utc"])
        .groupBy(F.col("event_time_utc").cast("date").alias("event_date"))
        .agg(
            F.count("*").alias("events"),
            *(
                F.hll_sketch_agg(value, _HLL_PRECISION).alias(name)
                for name, value in hashes.items()
            ),
        )
    )
    is_current_day = F.col("age") == 0
    estimates = (
        explode_trailing_window(daily_sketches, "event_date", trailing_days)
        .groupBy("event_date")
        .agg(
            F.max(F.when(is_current_day, F.col("events"))).alias("events"),
            *(
                F.max(F.when(is_current_day, F.hll_sketch_estimate(name))).alias(name)
                for name in id_columns
            ),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(
                    f"{name}_{trailing_days}d"
                )
                for name in id_columns
            ),
        )
    )
    return estimates.dropna(subset=["events"])


def estimate_duration_percentiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 durations per pipeline and activity name, alongside the exact min and max."""
    duration_col = "duration_sec_derived"
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        duration_col,
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        events.dropna(subset=[duration_col])
        .groupBy("entity_type", folded("entity_name"))
        .agg(
            F.count("*").alias("measured"),
            F.min(duration_col).alias("min_sec"),
            F.max(duration_col).alias("max_sec"),
            *(
                quantiles[index].alias(f"p{percentile}_sec")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_frequent_errors(errors: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the normalized messages that account for at least ``min_share`` of all errors, in a single pass.

    ``errors`` is the output of ``parse_error_events``. The sketch never underestimates, so there are no
    false negatives, but messages just below the threshold may be included.
    """
    max_tracked = max(_MAX_TRACKED_MESSAGES, int(30 / min_share))
    partial_sketches = (
        errors.select(
            folded("error_message"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("error_message"), F.lit(max_tracked)
            ).alias("sketch"),
            F.count("*").alias("events"),
        )
    )
    # Spark fails when combining zero sketches; grouping by a constant skips the combine on empty input.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
        ).alias("sketch"),
        F.sum("events").alias("total_events"),
    )
    top_messages = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / min_share))
    )
    return merged_sketch.select(
        F.inline(top_messages).alias("error_message", "estimated_events"),
        "total_events",
    ).where(F.col("estimated_events") / F.col("total_events") >= min_share)

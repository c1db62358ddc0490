"""Activity performance reports. ``attempts`` holds the latest event of each activity attempt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.measures import sum_or_zero
from runlens.functions.statuses import is_failure, is_success
from runlens.functions.text import folded
from runlens.functions.times import to_decimal_seconds
from runlens.operators.intervals import compute_overlap_stats
from runlens.operators.joins import join_lookup
from runlens.operators.quantiles import build_histogram, with_median
from runlens.session import pin


def copy_throughput(attempts: DataFrame) -> DataFrame:
    """Summarize rows copied, throughput and queue time per day and copy activity."""
    rows_copied = F.col("rows_copied")
    copy_seconds = F.col("copy_duration_sec")
    total_timed_rows, total_timed_seconds = (
        F.sum(F.when(copy_seconds > 0, value.cast("double")))
        for value in (rows_copied, copy_seconds)
    )
    return (
        attempts.where(rows_copied.isNotNull())
        .groupBy(
            F.col("event_time_utc").cast("date").alias("copy_date"),
            folded("activity_name"),
        )
        .agg(
            F.count("*").alias("copies"),
            F.try_sum(rows_copied).alias("rows_copied"),
            F.try_sum(copy_seconds).alias("copy_sec"),
            F.avg("queuing_duration_sec").alias("avg_queue_sec"),
            F.max("queuing_duration_sec").alias("max_queue_sec"),
            (total_timed_rows / total_timed_seconds).alias("rows_per_sec"),
        )
    )


def summarize_retries(attempts: DataFrame) -> DataFrame:
    """Summarize failures within runs, successful retries and time lost to failed attempts, per activity."""
    event_time = F.col("event_time_utc")
    duration = F.col("duration_sec_derived")
    per_run_stats = (
        attempts.dropna(subset=["pipeline_run_id", "activity_name", "event_time_utc"])
        .groupBy(folded("activity_name"), folded("pipeline_run_id"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_failure()).alias("failed"),
            (
                F.max(F.when(is_success(), event_time))
                > F.max(F.when(is_failure(), event_time))
            ).alias("recovered"),
            F.sum(F.when(is_failure() & (duration > 0), duration)).alias("lost_sec"),
        )
    )
    return per_run_stats.groupBy("activity_name").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failed").alias("failed_attempts"),
        F.count("*").alias("runs"),
        F.count_if(F.col("failed") > 0).alias("runs_with_failure"),
        F.count_if("recovered").alias("recovered_runs"),
        sum_or_zero("lost_sec").alias("lost_sec"),
    )


def _select_nonempty_intervals(attempts: DataFrame, key_column: str) -> DataFrame:
    """Select the normalized key, start time and end time of attempts with a positive duration."""
    nonempty_attempts = attempts.dropna(
        subset=[key_column, "duration_sec_derived"]
    ).where(F.col("end_utc") > F.col("start_utc"))
    return nonempty_attempts.select(folded(key_column), "start_utc", "end_utc")


def peak_concurrency(attempts: DataFrame) -> DataFrame:
    """Compute each resource's peak concurrent attempts, when the peak first occurred, and total busy time."""
    return compute_overlap_stats(
        _select_nonempty_intervals(attempts, "resource_id"), "resource_id"
    ).withColumnRenamed("intervals", "attempts")


def compute_idle_time(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute the time during which no attempt was running, for each run that has a duration and attempts.

    Attempts are clipped to their run's start and end times. Idle time is null for a run that ends before it starts.
    """
    run_key = "pipeline_run_id"
    run_start = F.col("run_start")
    run_end = F.col("run_end")
    run_bounds = runs.dropna(subset=["duration_sec_derived"]).select(
        folded(run_key), "pipeline_name", "duration_sec_derived", "start_utc", "end_utc"
    )
    run_bounds = run_bounds.toDF(
        run_key, "pipeline_name", "run_sec", "run_start", "run_end"
    )
    clipped_bounds = {
        "start_utc": F.greatest("start_utc", run_start),
        "end_utc": F.least("end_utc", run_end),
    }
    intervals = pin(
        join_lookup(
            _select_nonempty_intervals(attempts, run_key),
            run_bounds,
            [run_key],
            "inner",
        ).withColumns(clipped_bounds)
    )

    overlap_stats = compute_overlap_stats(
        intervals.where(F.col("end_utc") > F.col("start_utc")), run_key
    ).select(run_key, "peak_running", "busy_sec")
    attempt_counts = intervals.groupBy(*run_bounds.columns).agg(
        F.count("*").alias("attempts")
    )
    elapsed_sec = F.when(
        run_end >= run_start,
        (to_decimal_seconds(run_end) - to_decimal_seconds(run_start)).cast("double"),
    )
    run_stats = attempt_counts.join(overlap_stats, run_key, "left").fillna(
        0, ["peak_running", "busy_sec"]
    )
    return run_stats.withColumn("idle_sec", elapsed_sec - F.col("busy_sec")).drop(
        "run_start", "run_end"
    )


def find_slow_outliers(
    attempts: DataFrame, threshold: float = 5.0, min_attempts: int = 5
) -> DataFrame:
    """Find successful attempts more than ``threshold`` median absolute deviations above their activity's median duration."""
    duration_column = "duration_sec_derived"
    group_keys = ["activity_name"]
    successful_attempts = pin(
        attempts.where(
            is_success()
            & F.col("activity_name").isNotNull()
            & (F.col(duration_column) >= 0)
        ).select("activity_run_id", folded("activity_name"), duration_column)
    )
    deviation = F.col(duration_column) - F.col("median_sec")
    histogram = with_median(
        build_histogram(successful_attempts, group_keys, duration_column),
        group_keys,
        duration_column,
        "median_sec",
    )
    histogram = with_median(
        histogram.withColumn("deviation", F.abs(deviation)),
        group_keys,
        "deviation",
        "mad_sec",
    )
    baselines = histogram.groupBy(*group_keys, "median_sec", "mad_sec").agg(
        F.sum("frequency").alias("attempts")
    )
    with_baselines = join_lookup(
        successful_attempts,
        baselines.where(F.col("attempts") >= min_attempts).drop("attempts"),
        group_keys,
        "inner",
    )
    return with_baselines.withColumn(
        "score", deviation / F.greatest("mad_sec", F.lit(1.0))
    ).where(F.col("score") > threshold)

"""Operational monitoring jobs: pipeline outcomes, failures, performance and dependencies."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from runlens.operators.events import (
    parse_error_events,
    extract_record_times,
    parse_run_events,
    parse_trigger_firings,
)
from runlens.operators.latest import RECENCY_ORDER
from runlens.reports import activities, errors, ingestion, lineage, runs
from runlens.sources.dataset import Dataset


def run_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes per day and pipeline name, counting each run once by its latest state."""
    return runs.summarize_daily_outcomes(
        Dataset(spark, data_dir).runs("pipeline_name", "status", "duration_sec_derived")
    )


def run_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity attempts per run, including runs without activities and orphaned activities."""
    columns = (
        "pipeline_run_id",
        "entity_name",
        "status",
        "duration_sec_derived",
        "rows_copied",
    )
    return runs.summarize_activities(Dataset(spark, data_dir).states(*columns))


def failed_run_first_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed run with its first failed activity attempt and that attempt's error message."""
    columns = (
        "pipeline_run_id",
        "entity_name",
        "status",
        "activity_type",
        "error_message",
    )
    return runs.find_first_errors(Dataset(spark, data_dir).states(*columns))


def stuck_runs(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 1, 3),
    allowed_silence: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Find queued or in-progress runs that have logged no events for longer than ``allowed_silence``."""
    columns = (
        *RECENCY_ORDER,
        "entity_type",
        "pipeline_run_id",
        "entity_name",
        "status",
        "resource_id",
    )
    return runs.find_stuck_runs(
        Dataset(spark, data_dir).events(*columns), now, allowed_silence
    )


def run_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions of runs and activity attempts, with the time spent in each status."""
    return runs.summarize_status_transitions(
        Dataset(spark, data_dir).events(
            *RECENCY_ORDER, "entity_type", "run_id", "status"
        )
    )


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed runs into incidents, each with its time to recovery."""
    return runs.failure_incidents(
        Dataset(spark, data_dir).runs("resource_id", "pipeline_name", "status")
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors that differ only in IDs and numbers, counting occurrences and affected runs and resources."""
    columns = (
        "raw_id",
        "error_message",
        "pipeline_run_id",
        "resource_id",
        "event_time_utc",
    )
    return errors.signatures(
        parse_error_events(Dataset(spark, data_dir).raw(), columns)
    )


def copy_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rows copied, throughput and queue time per day and copy activity."""
    columns = (
        "activity_name",
        "rows_copied",
        "copy_duration_sec",
        "queuing_duration_sec",
    )
    return activities.copy_throughput(Dataset(spark, data_dir).attempts(*columns))


def activity_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures within runs, successful retries and time lost, to identify flaky activities."""
    columns = ("pipeline_run_id", "activity_name", "status", "duration_sec_derived")
    return activities.summarize_retries(Dataset(spark, data_dir).attempts(*columns))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent attempts and busy time per resource, for capacity planning."""
    columns = ("resource_id", "start_utc", "end_utc", "duration_sec_derived")
    return activities.peak_concurrency(Dataset(spark, data_dir).attempts(*columns))


def slow_activity_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Find successful attempts that took much longer than their activity's median duration."""
    attempts = Dataset(spark, data_dir).attempts(
        "activity_name", "status", "duration_sec_derived"
    )
    return activities.find_slow_outliers(attempts, threshold)


def run_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's orchestration overhead: the time during which no activity was running."""
    data = Dataset(spark, data_dir)
    attempts = data.attempts(
        "pipeline_run_id", "start_utc", "end_utc", "duration_sec_derived"
    )
    return activities.compute_idle_time(
        data.runs("pipeline_name", "duration_sec_derived", "start_utc", "end_utc"),
        attempts,
    )


def trigger_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs per trigger: how many were fired, never logged or failed, and their start delay."""
    raw = Dataset(spark, data_dir).raw()
    run_events = parse_run_events(
        raw, ["pipeline_run_id", "status", "start_utc", *RECENCY_ORDER]
    )
    return runs.trigger_outcomes(parse_trigger_firings(raw), run_events)


def resource_logging_gaps(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 1, 3),
    allowed_silence: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Find the start and length of each resource's logging gaps, so outages aren't mistaken for healthy periods."""
    return ingestion.logging_gaps(
        extract_record_times(Dataset(spark, data_dir).raw()), now, allowed_silence
    )


def run_call_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run through its parent runs to its root run."""
    return lineage.build_call_tree(
        Dataset(spark, data_dir).events("pipeline_run_id", "output_json")
    )


def dataset_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that are stale because the latest copy into them, or into any upstream dataset, failed."""
    return lineage.find_stale_datasets(
        Dataset(spark, data_dir).attempts("status", "input_json")
    )

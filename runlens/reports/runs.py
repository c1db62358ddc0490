"""Reports on pipeline run outcomes.

``runs`` holds the latest event of each run. ``states`` holds the latest event of each run and of
each activity attempt, as returned by ``get_latest_states``; grouping it by run ID combines runs
and attempts without a join.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.measures import avg_duration, success_rate
from runlens.functions.statuses import is_failure, is_success, is_unfinished
from runlens.functions.text import fold, folded
from runlens.functions.times import (
    PLACEHOLDER_TIME_CUTOFF,
    seconds_between,
    timestamp_literal,
)
from runlens.operators.events import is_activity, is_run
from runlens.operators.joins import join_lookup
from runlens.operators.latest import RECENCY_ORDER
from runlens.operators.ordering import OrderedGroups


def summarize_daily_outcomes(runs: DataFrame) -> DataFrame:
    """Aggregate run outcomes by day and pipeline name, counting each run once."""
    outcomes = {
        "succeeded": is_success(),
        "failed": is_failure(),
        "unfinished": is_unfinished(),
    }
    known_count = F.count_if(is_success() | is_failure() | is_unfinished())
    return runs.groupBy(
        F.col("event_time_utc").cast("date").alias("run_date"), folded("pipeline_name")
    ).agg(
        F.count("*").alias("runs"),
        *(F.count_if(condition).alias(name) for name, condition in outcomes.items()),
        (F.count("*") - known_count).alias("other"),
        success_rate().alias("success_rate"),
        avg_duration().alias("avg_duration_sec"),
    )


def _aggregate_run_columns(*columns: str) -> Column:
    """Aggregate a run's states into a struct of columns from its run-level row, or null if it has none."""
    return F.max(F.when(is_run(), F.struct(*columns)))


def _attempt_value(column: str) -> Column:
    return F.when(is_activity(), F.col(column))


def summarize_activities(states: DataFrame) -> DataFrame:
    """Aggregate activity attempts per run, including runs without attempts and attempts without a run event."""
    run = _aggregate_run_columns("entity_name", "status", "duration_sec_derived")
    return (
        states.dropna(subset=["pipeline_run_id"])
        .groupBy(folded("pipeline_run_id"))
        .agg(
            run.isNotNull().alias("has_run_event"),
            run["entity_name"].alias("pipeline_name"),
            run["status"].alias("run_status"),
            run["duration_sec_derived"].alias("run_duration_sec"),
            F.count_if(is_activity()).alias("attempts"),
            F.count_if(is_activity() & is_failure()).alias("failed_attempts"),
            F.try_sum(_attempt_value("duration_sec_derived")).alias("activity_sec"),
            F.try_sum(_attempt_value("rows_copied")).alias("rows_copied"),
            F.max(_attempt_value("event_time_utc")).alias("last_activity_utc"),
        )
    )


def find_first_errors(states: DataFrame) -> DataFrame:
    """Return each failed run with its earliest failed attempt, even if a retry of that attempt succeeded."""
    event_time = F.col("event_time_utc")
    attempt = F.struct(
        event_time.isNull(),
        event_time,
        "raw_id",
        "run_id",
        "entity_name",
        "activity_type",
        "error_message",
    )
    failures = (
        states.where(is_failure() & F.col("pipeline_run_id").isNotNull())
        .groupBy(fold("pipeline_run_id"))
        .agg(
            _aggregate_run_columns(
                "pipeline_run_id", "entity_name", "event_time_utc"
            ).alias("run"),
            F.count_if(is_activity()).alias("failed_attempts"),
            F.min(F.when(is_activity(), attempt)).alias("first"),
        )
    )
    return failures.where(F.col("run").isNotNull()).select(
        "run.pipeline_run_id",
        F.col("run.entity_name").alias("pipeline_name"),
        F.col("run.event_time_utc").alias("run_failed_utc"),
        "failed_attempts",
        F.col("first.run_id").alias("activity_run_id"),
        F.col("first.entity_name").alias("activity_name"),
        "first.activity_type",
        "first.error_message",
        F.col("first.event_time_utc").alias("activity_failed_utc"),
    )


def find_stuck_runs(
    events: DataFrame, now: datetime, max_inactivity: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return unfinished runs whose latest run or activity event is older than ``max_inactivity``."""
    state = F.struct(
        *RECENCY_ORDER, "pipeline_run_id", "entity_name", "status", "resource_id"
    )
    runs = (
        events.dropna(subset=["pipeline_run_id"])
        .groupBy(fold("pipeline_run_id"))
        .agg(
            F.max(F.when(is_run(), state)).alias("run"),
            F.max("event_time_utc").alias("last_sign_utc"),
        )
    )
    is_inactive = F.col("last_sign_utc") < timestamp_literal(now - max_inactivity)
    return runs.where(is_unfinished("run.status") & is_inactive).select(
        "run.pipeline_run_id",
        F.col("run.entity_name").alias("pipeline_name"),
        "run.status",
        "run.resource_id",
        "last_sign_utc",
        seconds_between(F.col("last_sign_utc"), timestamp_literal(now)).alias(
            "silent_sec"
        ),
    )


def summarize_status_transitions(events: DataFrame) -> DataFrame:
    """Count the status transitions of runs and attempts, and measure the time spent in the previous status."""
    status_events = events.dropna(subset=["run_id", "status", "event_time_utc"]).select(
        "entity_type", folded("run_id"), folded("status"), *RECENCY_ORDER
    )
    event = F.struct(*RECENCY_ORDER, "status")
    status_changes = (
        OrderedGroups.of(status_events, ["entity_type", "run_id"], RECENCY_ORDER)
        .with_earlier_max("previous_event", event)
        .where(~F.col("status").eqNullSafe(F.col("previous_event.status")))
        .with_earlier_max("previous_stay", event)
        .rows()
    )
    duration = seconds_between(
        F.col("previous_stay.event_time_utc"), F.col("event_time_utc")
    )
    return (
        status_changes.where(F.col("previous_stay").isNotNull())
        .groupBy(
            "entity_type",
            F.col("previous_stay.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(duration).alias("avg_sec"),
            F.max(duration).alias("max_sec"),
        )
    )


def failure_incidents(runs: DataFrame) -> DataFrame:
    """Group consecutive failed runs per resource and pipeline into incidents, each with its time to recovery.

    Failures belong to the same incident if they share the same next successful run, or if none follows them.
    """
    event_time = F.col("event_time_utc")
    completed_runs = (
        runs.where(is_success() | is_failure())
        .dropna(subset=["resource_id", "pipeline_name", "event_time_utc"])
        .select(
            *map(folded, ("resource_id", "pipeline_name", "pipeline_run_id")),
            event_time,
            is_failure().alias("failed"),
        )
    )
    run = F.struct(event_time, "pipeline_run_id")
    newest_first = OrderedGroups.of(
        completed_runs,
        ["resource_id", "pipeline_name"],
        [event_time.desc(), F.desc("pipeline_run_id")],
    )
    failures = (
        newest_first.with_earlier_min("recovery", F.when(~F.col("failed"), run))
        .rows()
        .where("failed")
    )
    recovered_at = F.col("recovery.event_time_utc")
    incidents = failures.groupBy("resource_id", "pipeline_name", "recovery").agg(
        F.min(run).alias("first"),
        F.count("*").alias("failed_runs"),
        F.max(event_time).alias("last_failure_utc"),
    )
    return incidents.select(
        F.col("first.pipeline_run_id").alias("first_run_id"),
        "resource_id",
        "pipeline_name",
        "failed_runs",
        F.col("first.event_time_utc").alias("started_utc"),
        "last_failure_utc",
        recovered_at.alias("recovered_utc"),
        seconds_between(F.col("first.event_time_utc"), recovered_at).alias(
            "recovery_sec"
        ),
    )


def trigger_outcomes(trigger_events: DataFrame, run_events: DataFrame) -> DataFrame:
    """For each trigger, count the runs that failed or logged no events, and measure the start delay.

    A run's start time is its earliest reported start, falling back to the time of its first event.
    """
    triggered_runs = (
        trigger_events.dropna(subset=["trigger_name", "pipeline_run_id"])
        .groupBy(folded("trigger_name"), folded("pipeline_run_id"))
        .agg(F.min("fired_utc").alias("fired_utc"))
    )
    reported_start = F.when(
        F.col("start_utc") > timestamp_literal(PLACEHOLDER_TIME_CUTOFF),
        F.col("start_utc"),
    )
    logged_runs = run_events.groupBy(folded("pipeline_run_id")).agg(
        F.coalesce(F.min(reported_start), F.min("event_time_utc")).alias("began_utc"),
        F.max(F.struct(*RECENCY_ORDER, "status")).alias("latest"),
    )
    delay = seconds_between(F.col("fired_utc"), F.col("began_utc"))
    return (
        join_lookup(triggered_runs, logged_runs, ["pipeline_run_id"])
        .groupBy("trigger_name")
        .agg(
            F.count("*").alias("fired_runs"),
            F.count_if(F.isnull("latest")).alias("silent_runs"),
            F.count_if(is_failure("latest.status")).alias("failed_runs"),
            F.avg(delay).alias("avg_delay_sec"),
            F.max(delay).alias("max_delay_sec"),
            F.max("fired_utc").alias("last_fired_utc"),
        )
    )

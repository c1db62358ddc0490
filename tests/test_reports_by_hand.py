"""Test the reports on small synthetic inputs against hand-computed expected results."""

from datetime import date, timedelta

import pytest

from runlens.plans.catalog import JOBS
from tests.builders import (
    make_activity_record,
    at,
    iso_timestamp,
    raw_row,
    run,
    values,
    write_tables,
)

_SECONDS_PER_DAY = 86400
_SUNDAY = date(2024, 1, 7)
_PLACEHOLDER_TIMESTAMP = "1601-01-01T00:00:00Z"


@pytest.fixture
def report(spark, tmp_path):
    """Run a job on raw rows with sequential IDs, each built from a record or a (record, column overrides) pair."""

    def run_job(job_name: str, *records: dict | tuple[dict, dict], **job_kwargs):
        pairs = (
            record if isinstance(record, tuple) else (record, {}) for record in records
        )
        rows = [
            raw_row(row_id, record, **overrides)
            for row_id, (record, overrides) in enumerate(pairs, 1)
        ]
        return JOBS[job_name](
            spark, write_tables(tmp_path, raw_diagnostics=rows), **job_kwargs
        )

    return run_job


def _make_interval(start: float, end: float) -> dict:
    return {"start": iso_timestamp(start), "end": iso_timestamp(end)}


def _make_attempt_record(
    run_id: str,
    attempt_id: str,
    status: str,
    start: float,
    end: float,
    activity_name: str = "copy",
    **extra_fields,
) -> dict:
    return make_activity_record(
        run_id,
        attempt_id,
        status,
        end,
        activityName=activity_name,
        **_make_interval(start, end),
        **extra_fields,
    )


def _collect_rows(df) -> list:
    return values(df, *df.columns)


def test_daily_outcomes_count_each_run_once_on_latest_event_date(report):
    states = [("a", "Queued", -_SECONDS_PER_DAY), ("A ", "Failed", 5)]
    states += [("b", "Succeeded", 5), ("b", "Cancelled", 5), ("c", "Queued", 9)]
    outcomes_df = report(
        "run_outcomes_daily", *(run(*state, pipelineName="Nightly") for state in states)
    )
    columns = (
        "run_date",
        "pipeline_name",
        "runs",
        "succeeded",
        "failed",
        "unfinished",
        "other",
    )
    assert values(outcomes_df, *columns) == [(_SUNDAY, "nightly", 3, 0, 1, 1, 1)]


def test_activity_summary_includes_unmatched_runs_and_attempts(report):
    attempts = [
        _make_attempt_record("B", "1", "Queued", 0, 1),
        _make_attempt_record("b", "1", "Failed", 0, 4),
    ]
    attempts.append(_make_attempt_record("b", "2", "Succeeded", 5, 7))
    summary_df = report("run_activity_summary", run("a", "Queued", 0), *attempts)
    columns = (
        "pipeline_run_id",
        "has_run_event",
        "attempts",
        "failed_attempts",
        "activity_sec",
        "last_activity_utc",
    )
    assert values(summary_df, *columns) == [
        ("a", True, 0, 0, None, None),
        ("b", False, 2, 1, 6, at(7)),
    ]


def test_first_error_uses_earliest_non_null_timestamp_and_breaks_ties_by_id(report):
    event_times = {"undated": None, "z": 3, "y": 3, "late": 4}
    attempts = [
        make_activity_record("a", attempt_id, "Error", event_time)
        for attempt_id, event_time in event_times.items()
    ]
    attempts.append(make_activity_record("c", "absorbed", "Failed", 1))
    runs = [run("a", "Failed", 9), run("b", "Failed", 9), run("c", "Succeeded", 9)]
    errors_df = report("failed_run_first_error", *attempts, *runs)
    assert values(
        errors_df, "pipeline_run_id", "failed_attempts", "activity_run_id"
    ) == [("a", 4, "z"), ("b", 0, None)]


def test_run_is_stuck_only_when_run_and_activities_exceed_inactivity_threshold(report):
    runs = [
        run("stuck", "InProgress", -1),
        run("edge", "Queued", 0),
        run("busy", "Queued", -9),
    ]
    runs.append(run("done", "Failed", -9))
    stuck_df = report(
        "stuck_runs",
        *runs,
        make_activity_record("busy", "1", "Queued", 5),
        now=at(3600),
    )
    assert values(stuck_df, "pipeline_run_id", "silent_sec") == [("stuck", 3601)]


def test_status_transitions_collapse_consecutive_duplicates(report):
    states = [
        ("a", "Queued", 0),
        ("a", "QUEUED", 4),
        ("a", "Failed", 10),
        ("b", "Queued", 0.9),
        ("b", "Failed", 2.1),
    ]
    transitions_df = report(
        "run_status_transitions", *(run(*state) for state in states)
    )
    assert _collect_rows(transitions_df) == [
        ("pipeline_run", "queued", "failed", 2, 6.0, 10)
    ]


def test_only_successful_run_closes_incident(report):
    statuses = ["Failed", "Cancelled", "Error", "Succeeded", "Failed"]
    runs = (
        run(f"r{n}", status, 10 * n, pipelineName="p", resourceId="f")
        for n, status in enumerate(statuses)
    )
    incidents_df = report("failure_incidents", *runs)
    assert values(incidents_df, "first_run_id", "failed_runs", "recovery_sec") == [
        ("r0", 2, 30),
        ("r4", 1, None),
    ]


def test_trigger_delay_uses_reported_start_or_falls_back_to_first_event_time(report):
    trigger_events = (
        run(name, None, 0, triggerName=name, category="TriggerRuns")
        for name in ("prompt", "silent", "vague")
    )
    runs = [
        run("prompt", "Failed", 100, start=iso_timestamp(0)),
        run("vague", "Queued", 7, start=_PLACEHOLDER_TIMESTAMP),
    ]
    columns = ("trigger_name", "silent_runs", "failed_runs", "max_delay_sec")
    outcomes = values(report("trigger_outcomes", *trigger_events, *runs), *columns)
    assert outcomes == [("prompt", 0, 1, 0), ("silent", 1, 0, None), ("vague", 0, 0, 7)]


def test_zero_duration_copies_are_counted_but_excluded_from_throughput(report):
    copies = [(100, 1), (20, 3), (7, 0), (None, 5)]
    outputs = [
        {"Output": {"rowsCopied": row_count, "copyDuration": seconds}}
        for row_count, seconds in copies
    ]
    attempts = (
        _make_attempt_record("a", str(n), "Succeeded", 0, 1, properties=output)
        for n, output in enumerate(outputs)
    )
    throughput_df = report("copy_throughput", *attempts)
    assert values(
        throughput_df, "copies", "rows_copied", "copy_sec", "rows_per_sec"
    ) == [(3, 127, 4, 30.0)]


def test_retry_recovery_requires_success_after_last_failure(report):
    attempt_specs = [("a", "Failed", 0, 5), ("a", "Succeeded", 6, 7)]
    attempt_specs += [
        ("b", "Failed", 0, 2),
        ("b", "Succeeded", 1, 2),
        ("c", "Succeeded", 0, 1),
    ]
    attempts = (
        _make_attempt_record(run_id, str(n), *rest)
        for n, (run_id, *rest) in enumerate(attempt_specs)
    )
    assert _collect_rows(report("activity_retries", *attempts)) == [
        ("copy", 5, 2, 3, 2, 1, 7)
    ]


def test_peak_concurrency_treats_adjacent_intervals_as_non_overlapping(report):
    intervals = [(0, 10), (10, 20), (15, 30), (40, 40), (50, 51.5), (50, 51)]
    attempts = (
        _make_attempt_record("a", str(n), "Succeeded", *interval, resourceId="F")
        for n, interval in enumerate(intervals)
    )
    assert _collect_rows(report("peak_concurrency", *attempts)) == [
        ("f", 5, 2, at(15), 31.5)
    ]


def test_idle_time_clips_attempts_to_run_interval(report):
    runs = [
        run(run_id, "Succeeded", 0, **_make_interval(0, end))
        for run_id, end in [("a", 100), ("b", 100), ("backwards", -5)]
    ]
    intervals = [("a", 90, 190), ("b", 100, 110), ("backwards", -3, -2)]
    attempts = (
        _make_attempt_record(run_id, run_id, "Succeeded", start, end)
        for run_id, start, end in intervals
    )
    idle_times = values(
        report("run_idle_time", *runs, *attempts),
        "pipeline_run_id",
        "busy_sec",
        "idle_sec",
    )
    assert idle_times == [
        ("a", 10.0, 90.0),
        ("b", 0.0, 100.0),
        ("backwards", 0.0, None),
    ]


def test_outlier_median_is_interpolated_for_even_attempt_count(report):
    attempts = [
        _make_attempt_record("a", str(end), "Succeeded", 0, end)
        for end in (10, 11, 12, 15, 16, 100)
    ]
    outliers_df = report(
        "slow_activity_outliers",
        *attempts,
        _make_attempt_record("a", "failed", "Failed", 0, 999),
    )
    assert values(outliers_df, "activity_run_id", "median_sec", "mad_sec", "score") == [
        ("100", 13.5, 2.5, 34.6)
    ]


def test_error_signatures_ignore_ids_numbers_and_stack_traces(report):
    error_messages = ["Job 7 of 0a1b2c3d-0000-1111-2222-333344445555\nat line 1"]
    error_messages += ["JOB 12 of FFFFFFFF-0000-1111-2222-333344445555", ""]
    events = (
        make_activity_record(
            "a", "1", "Failed", n, properties={"Error": {"message": text}}
        )
        for n, text in enumerate(error_messages)
    )
    assert _collect_rows(report("error_signatures", *events)) == [
        ("job # of <id>", 2, 1, 0, at(0), at(1), 1)
    ]


def test_late_arriving_event_does_not_mask_logging_gap(report):
    timestamps = [
        (0, 0),
        (-9, 0.9 * _SECONDS_PER_DAY),
        (1.5 * _SECONDS_PER_DAY, 1.5 * _SECONDS_PER_DAY),
        (None, 2.5 * _SECONDS_PER_DAY),
        (99 * _SECONDS_PER_DAY, 3 * _SECONDS_PER_DAY),
    ]
    rows = (
        (run("a", None, event_time, resourceId="F"), {"ingest_utc": at(ingest_time)})
        for event_time, ingest_time in timestamps
    )
    gaps_df = report(
        "resource_logging_gaps",
        *rows,
        now=at(5 * _SECONDS_PER_DAY),
        allowed_silence=timedelta(days=1),
    )
    assert _collect_rows(gaps_df) == [
        ("f", at(0), at(1.5 * _SECONDS_PER_DAY), 1.5 * _SECONDS_PER_DAY),
        ("f", at(3 * _SECONDS_PER_DAY), None, 2 * _SECONDS_PER_DAY),
    ]

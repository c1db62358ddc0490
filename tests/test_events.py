"""Test the transformation of envelopes into events against hand-computed values."""

import json
from datetime import date

import pytest

from runlens.functions.measures import aggregate_event_measures
from runlens.loads.raw import append_records
from runlens.operators.calendar import build_calendar
from runlens.operators.events import parse_error_events, normalize_events
from runlens.operators.ingest import validate_messages
from runlens.operators.latest import get_latest_activity_per_run, get_latest_run_events
from runlens.schemas import EVENT_COLUMNS, MESSAGES_SCHEMA, RAW_SCHEMA
from runlens.sources.raw_table import RawTable
from tests.builders import (
    make_activity_record,
    at,
    make_df,
    iso_timestamp,
    message,
    make_raw_df,
    raw_row,
    run,
    values,
)

_COPY_OUTPUT = {
    "rowsCopied": 120,
    "copyDuration": 4,
    "executionDetails": [{"profile": {"queue": {"duration": 1}}}],
}
_RECORDS = [
    make_activity_record(
        "r1",
        "a1",
        "Failed",
        5.9,
        operationName="Ex.Jobs/run",
        activityName="copy_orders",
        start=iso_timestamp(0.9),
        end=iso_timestamp(5.1),
        properties={"Output": _COPY_OUTPUT, "Error": {"message": "timeout"}},
    ),
    {
        "TimeGenerated": iso_timestamp(6),
        "Category": "ActivityRuns",
        "Status": "InProgress",
        "ActivityName": "copy_items",
        "ActivityRunId": "a2",
        "CorrelationId": "r1",
        "Start": iso_timestamp(6),
        "End": "1601-01-01T00:00:00Z",
        "Output": '{"rowsCopied": 7}',
    },
    run(
        "r1",
        "Succeeded",
        7,
        resourceProvider="Ex.Direct",
        pipelineName="nightly",
        start=iso_timestamp(0),
        end=iso_timestamp(7),
    ),
    {"time": iso_timestamp(0), "category": "TriggerRuns", "status": "Succeeded"},
]


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory):
    raw = RawTable(spark, str(tmp_path_factory.mktemp("raw")))
    append_records(
        validate_messages(make_df(spark, MESSAGES_SCHEMA, [message(1, *_RECORDS)])),
        raw,
        now=at(8),
    )
    return normalize_events(raw.read(), [*EVENT_COLUMNS, "date_key"])


def _collect_event_column(spark, column: str, *records: dict) -> list:
    events = normalize_events(make_raw_df(spark, *records), ["raw_id", column])
    return [value for _, value in values(events, "raw_id", column)]


def test_both_record_formats_normalize_to_same_columns(events):
    assert values(
        events, "raw_id", "entity_name", "source", "run_id", "pipeline_run_id", "status"
    ) == [
        (1, "copy_orders", "Ex.Jobs", "a1", "r1", "Failed"),
        (2, "copy_items", "unknown", "a2", "r1", "InProgress"),
        (3, "nightly", "Ex.Direct", "r1", "r1", "Succeeded"),
    ]
    derived_columns = (
        "ingestion_latency_sec",
        "duration_sec_derived",
        "rows_copied",
        "queuing_duration_sec",
        "error_message",
    )
    assert values(events, "raw_id", *derived_columns) == [
        (1, 3, 5, 120, 1, "timeout"),
        (2, 2, None, 7, None, None),
        (3, 1, 7, None, None, None),
    ]


def test_measures_latest_activity_and_calendar_match_expected(events):
    assert tuple(events.agg(*aggregate_event_measures()).first()) == (
        3,
        1,
        2 / 3,
        6.0,
        2.0,
    )
    assert values(get_latest_activity_per_run(events), "pipeline_name") == [
        "copy_items"
    ]
    calendar = build_calendar(events, date(2030, 1, 1))
    assert values(calendar, "date_key", "week_of_year", "day_of_week", "day_name") == [
        (20240107, 1, 1, "Sunday")
    ]


def test_runs_and_activities_fall_back_to_different_timestamp_fields(spark):
    time_fields = {
        "time": "soon",
        "env_time": iso_timestamp(1),
        "TimeGenerated": iso_timestamp(2),
    }
    records = make_activity_record("r", "a", None, None, **time_fields), run(
        "r", None, None, **time_fields
    )
    assert _collect_event_column(spark, "event_time_utc", *records) == [at(1), at(2)]


def test_nested_json_is_extracted_only_in_expected_format(spark):
    variants = [
        {"properties": {"Output": {"a": 1}}, "Output": "[2]"},
        {"properties": {"Output": '{"a":1}'}, "Output": "[2]"},
        {"Output": {"a": 1}},
        {"Output": "oops"},
        {"Output": "1"},
        {"properties": "none", "Output": "[3]"},
    ]
    records = [make_activity_record("r", "a", None, 0, **fields) for fields in variants]
    assert _collect_event_column(spark, "output_json", *records) == [
        '{"a":1}',
        "[2]",
        None,
        None,
        None,
        "[3]",
    ]
    assert _collect_event_column(
        spark, "output_json", run("r", None, 0, Output="[1]")
    ) == [None]
    assert _collect_event_column(
        spark, "tags_json", run("r", None, 0, tags="oops", Tags={"a": 1})
    ) == ['{"a":1}']


def test_fractional_or_overflowing_copy_metrics_are_null(spark):
    records = [
        make_activity_record("r", "a", None, 0, Output=json.dumps({"copyDuration": n}))
        for n in ("12", 12.7, 3 * 10**9)
    ]
    assert _collect_event_column(spark, "copy_duration_sec", *records) == [
        12,
        None,
        None,
    ]


def test_error_messages_are_not_truncated_and_may_be_empty(spark):
    errors = [
        {"message": "", "details": "d"},
        {"details": [1]},
        {"Message": "x" * 50_000},
    ]
    records = [
        make_activity_record("r", "a", None, 0, properties={"Error": error})
        for error in errors
    ]
    assert _collect_event_column(spark, "error_message", *records) == [
        "",
        None,
        "x" * 50_000,
    ]


def test_parse_error_events_handles_unicode_escaped_key(spark):
    row = raw_row(
        1,
        make_activity_record("r", "a", None, 0),
        payload_json='{"properties": {"\\u0045rror": {"message": "m"}}}',
    )
    assert values(
        parse_error_events(make_df(spark, RAW_SCHEMA, [row]), ["error_message"]),
        "error_message",
    ) == ["m"]


def test_malformed_payload_preserves_row_and_stored_columns(spark):
    # The truncated payload is synthetic test data.
    truncated_json = '{"runId": "r", "status": "Failed", '
    row = raw_row(
        1, run("r", None, 0), payload_json=truncated_json, status="Queued", source=None
    )
    assert values(
        normalize_events(make_df(spark, RAW_SCHEMA, [row])),
        "run_id",
        "status",
        "source",
    ) == [(None, "Queued", "adf")]


def test_latest_event_is_selected_by_event_time_then_ingest_time_then_id(spark):
    rows = [
        raw_row(1, run("dated", "wins", 0)),
        raw_row(2, run("DATED ", "loses", None), ingest_utc=at(99)),
        raw_row(3, run("tie", "wins", 5), ingest_utc=at(99)),
        raw_row(4, run("tie", "loses", 5)),
        raw_row(5, run("twins", "loses", None)),
        raw_row(6, run("twins", "wins", None)),
        raw_row(7, run(None, "loses", 9)),
    ]
    assert (
        values(
            get_latest_run_events(normalize_events(make_df(spark, RAW_SCHEMA, rows))),
            "status",
        )
        == ["wins"] * 3
    )

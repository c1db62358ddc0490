"""Test the measures and audits on six synthetic events against hand-computed results."""

import json
from datetime import date

import pytest

from runlens.plans.catalog import JOBS
from runlens.schemas import ENTITY, OPERATION, RESOURCE, SEVERITY, STATUS
from tests.builders import at, message, raw_row, run, values, write_tables

_SECONDS_PER_DAY = 86400
_MEASURES = ("events", "failures")
# Fields: status, days after 7 January, run name, operation, resource and tags.
# Days 24 and 25 fall in the same week but in different months.
_EVENTS = [
    ("Failed", 24, "a", "x", "f1", {"Team": "Red", "team ": "red"}),
    ("FAILED ", 25, "b", "y", "f2", {"team": "RED", "nested": {}}),
    ("Succeeded", 25, "b", "y", "f2", {"team": "blue"}),
    ("Error", 31, "c", "z", "f2", {"team": "blue"}),
    ("Succeeded", 32, "c", "z", "unknown", ["team"]),
    ("Failed", None, "unknown", "unknown", None, None),
]
_RECORDS = [
    run(
        str(index),
        status,
        day and day * _SECONDS_PER_DAY,
        pipelineName=name,
        resourceId=resource,
        tags=tags,
    )
    for index, (status, day, name, _, resource, tags) in enumerate(_EVENTS)
]
_MEMBERS = {
    STATUS: [(1, "Failed"), (2, "Succeeded"), (3, "Retired")],
    ENTITY: [(key, "pipeline_run", name) for key, name in enumerate("abc")],
    OPERATION: [(9, "x"), (4, "y"), (1, "z")],
    RESOURCE: [(1, "f1", "S", "g1"), (2, "f2", "s", "g2")],
    SEVERITY: [(1, "Info")],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    raw_rows = [
        raw_row(
            index, record, operation_name=event[3], level="info" if index < 2 else None
        )
        for index, (record, event) in enumerate(zip(_RECORDS, _EVENTS))
    ]
    pending_record = run("waiting", "Queued", 0)
    missing_record = run("Lost", None, 0)
    archived_records = [
        _RECORDS[1] | {"status": "failed"},
        pending_record,
        missing_record,
        missing_record,
        run("undated", "Queued", None),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("by_hand"),
        raw_diagnostics=raw_rows,
        hub_messages=[message(1, pending_record)],
        workspace_logs=[
            {
                "table_name": "ADFPipelineRun",
                "time_generated": at(0),
                "record_json": json.dumps(record),
            }
            for record in archived_records
        ],
        **{
            dim.table_name: [dict(zip(dim.schema, row)) for row in members]
            for dim, members in _MEMBERS.items()
        },
    )
    return lambda job_name: JOBS[job_name](spark, data_dir)


def test_daily_measures_fill_date_gaps_and_use_seven_day_rolling_window(report):
    days = values(
        report("measures_by_day"), "calendar_date", *_MEASURES, "success_rate_7d"
    )
    assert len(days) == 9
    assert days[:2] == [(date(2024, 1, 31), 1, 1, 0.0), (date(2024, 2, 1), 2, 1, 1 / 3)]
    assert days[2] == (date(2024, 2, 2), 0, 0, 1 / 3)
    assert days[-2:] == [(date(2024, 2, 7), 1, 0, 2 / 3), (date(2024, 2, 8), 1, 0, 1.0)]


def test_calendar_rollup_splits_week_at_month_boundary(report):
    rollup_df = report("measures_calendar_rollup")
    expected_weeks = [(None, None, 1, 1), (1, 5, 1, 1), (2, 5, 2, 1), (2, 6, 2, 0)]
    assert (
        values(rollup_df.where("depth = 4"), "month_number", "week_of_year", *_MEASURES)
        == expected_weeks
    )
    assert values(rollup_df.where("depth < 2"), "depth", "year", "events") == [
        (0, None, 6),
        (1, None, 1),
        (1, 2024, 5),
    ]


def test_tied_entities_share_rank_and_unknown_entities_are_unranked(report):
    ranks = values(
        report("measures_by_entity"), "entity_name", *_MEASURES, "failure_rank"
    )
    assert ranks == [(None, 1, 1, None), ("a", 1, 1, 1), ("b", 2, 1, 1), ("c", 2, 0, 3)]


def test_tag_measures_deduplicate_per_event_and_use_event_status(report):
    tags = values(report("measures_by_tag"), "tag_key", "tag_value", *_MEASURES)
    assert tags == [("team", "blue", 2, 1), ("team", "red", 2, 2)]


def test_resource_rollup_groups_subscriptions_case_insensitively(report):
    rollup_df = report("measures_resource_rollup").where("depth < 3")
    assert values(
        rollup_df, "depth", "subscription_id", "resource_group_name", *_MEASURES
    ) == [
        (0, None, None, 6, 3),
        (1, None, None, 2, 1),
        (1, "s", None, 4, 2),
        (2, None, None, 2, 1),
        (2, "s", "g1", 1, 1),
        (2, "s", "g2", 3, 1),
    ]


def test_cube_distinguishes_null_members_from_totals(report):
    cube_df = report("measures_source_severity_cube")
    expected_cells = [(False, None, 6, 3), (True, None, 4, 1), (True, "Info", 2, 2)]
    assert values(cube_df, "by_severity", "severity", *_MEASURES) == [
        cell for cell in expected_cells for _ in range(4)
    ]


def test_top_failing_operations_excludes_unknown_and_breaks_ties_by_lowest_key(report):
    assert values(
        report("top_failing_operations"), "failure_rank", "operation_name"
    ) == [(1, "y"), (2, "x")]


def test_audit_counts_missing_and_unused_dimension_members(report):
    audit_df = report("unkeyed_fact_audit").where(
        "dimension IN ('resource', 'source', 'status')"
    )
    expected = [
        ("resource", 4, 1, 1, 1, 0),
        ("source", 0, 0, 6, 1, 0),
        ("status", 5, 0, 1, 1, 1),
    ]
    assert values(audit_df, *audit_df.columns) == expected


def test_reconciliation_reports_only_identifiable_events_missing_from_both_tables(
    report,
):
    missing_df = report("archive_reconciliation")
    assert values(missing_df, *missing_df.columns) == [
        ("pipeline_run", "lost", None, at(0), 2)
    ]

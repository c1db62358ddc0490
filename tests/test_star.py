from datetime import date

import pytest
from pyspark.sql import functions as F

from runlens.loads.star import (
    DIMENSION_INPUT_COLUMNS,
    load_all_dimensions,
    load_calendar,
    load_members,
    refresh_star,
)
from runlens.loads.summaries import DailySummary, RunStates
from runlens.operators.events import normalize_events
from runlens.operators.measures import (
    event_totals,
    aggregate_fact_totals,
    slice_measures,
)
from runlens.operators.views import register_views
from runlens.reports.star_audit import check_constraints
from runlens.schemas import ENTITY, OPERATION, RESOURCE, SOURCE, STATUS
from runlens.sources.dataset import Dataset
from runlens.sources.raw_table import RawTable
from runlens.sources.star_store import StarStore
from tests.builders import make_df, make_raw_df, run, values
from tests.comparison import assert_matches_statement, assert_same_rows
from tests.crashes import run_with_injected_crashes

_TODAY = date(2024, 3, 1)


def test_dimension_members_keep_surrogate_key_and_first_loaded_spelling(
    spark, tmp_path
):
    store = StarStore(spark, str(tmp_path))
    for statuses in (["Failed", "FAILED", None], ["Error", "failed "], ["Error"]):
        load_members(
            make_df(spark, {"status": "string"}, [(status,) for status in statuses]),
            store,
            [STATUS],
        )
    assert values(store.members[STATUS].read(), "status_key", "status") == [
        (1, "FAILED"),
        (2, "Error"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_large_dimension_gets_contiguous_surrogate_keys(spark, tmp_path):
    store = StarStore(spark, str(tmp_path))
    for row_count in (3000, 5000):
        events_df = spark.range(row_count).selectExpr(
            "concat('op', id) AS operation_name", "string(id % 7) AS source"
        )
        load_members(events_df, store, [SOURCE, OPERATION])
    assert values(store.members[OPERATION].read(), "operation_key") == list(
        range(1, 5001)
    )
    assert values(store.members[SOURCE].read(), "source_key") == list(range(1, 8))


def test_calendar_is_overwritten_and_defaults_to_range_ending_today(spark, tmp_path):
    store = StarStore(spark, str(tmp_path))
    load_calendar(make_df(spark, {"date_key": "int"}, [(None,)]), store, _TODAY)
    dates = values(store.calendar.read(), "calendar_date")
    assert (len(dates), dates[0], dates[-1]) == (31, date(2024, 1, 31), _TODAY)
    load_calendar(make_df(spark, {"date_key": "int"}, [(20210101,)]), store, _TODAY)
    assert values(
        store.calendar.read(), "year", "week_of_year", "day_of_week", "day_name"
    ) == [(2021, 53, 6, "Friday")]


def test_calendar_supports_multi_century_date_range(spark, tmp_path):
    store = StarStore(spark, str(tmp_path))
    start_date = date(1500, 3, 1)
    end_date = date(2024, 1, 7)
    load_calendar(
        make_df(spark, {"date_key": "int"}, [(15000301,), (20240107,)]), store, _TODAY
    )
    calendar_df = store.calendar.read()
    assert calendar_df.count() == (end_date - start_date).days + 1
    assert values(
        calendar_df.where("date_key = 15000301"), "calendar_date", "day_name"
    ) == [(start_date, f"{start_date:%A}")]


def test_refresh_loads_each_raw_row_exactly_once(spark, tmp_path, monkeypatch):
    raw_df = make_raw_df(
        spark,
        run("r", "Queued", 0),
        run("r", "Failed", 2 * 86400),
        run("s", "Queued", -86400),
    )
    raw_table = RawTable(spark, f"{tmp_path}/raw", base=raw_df.where("id = 1"))
    store = StarStore(spark, f"{tmp_path}/star")
    refresh_star(raw_table, store, _TODAY)
    raw_table.append(raw_df.where("id = 2"))
    run_with_injected_crashes(
        lambda: refresh_star(raw_table, store, _TODAY), monkeypatch
    )
    raw_table.append(raw_df.where("id = 3"))
    raw_table.compact()
    refresh_star(raw_table, store, _TODAY)
    assert values(store.fact.read(), "raw_id", "status_key") == [(1, 1), (2, 2), (3, 1)]
    assert store.calendar.read().count() == 4

    dimensions = store.dimensions([STATUS, SOURCE])
    fact_totals_df = aggregate_fact_totals(store.fact.read(), dimensions)
    event_totals_df = event_totals(normalize_events(raw_df), dimensions)
    assert_same_rows(
        *(
            slice_measures(totals_df, ["source", "status"]).collect()
            for totals_df in (fact_totals_df, event_totals_df)
        )
    )


def test_refresh_skips_already_processed_files(spark, tmp_path):
    raw_df = make_raw_df(spark, *(run("r", "Queued", day * 86400) for day in (0, 1, 4)))
    raw_table = RawTable(spark, f"{tmp_path}/raw")
    store = StarStore(spark, f"{tmp_path}/star")
    for row_id in (1, 2):
        raw_table.append(raw_df.where(F.col("id") == row_id))
        refresh_star(raw_table, store, _TODAY)
    # Corrupt the files that the refresh must skip, so that reading them fails the test.
    for path in (
        *tmp_path.glob("raw/**/*.parquet"),
        *tmp_path.glob("star/fact_events/*-write-1/**/*.parquet"),
    ):
        path.write_bytes(b"spoiled")
    raw_table.append(raw_df.where("id = 3"))
    for _ in range(2):
        refresh_star(raw_table, store, _TODAY)
    assert (store.calendar.read().count(), len(store.fact.current_commits())) == (5, 3)


def test_failure_measure_overrides_status_filter_unless_keep_status_filter_is_set(
    spark,
):
    records = [
        run("r", status, 0) for status in ("Failed", "Failed", "Succeeded", "Error")
    ]
    status_dim_df = make_df(spark, STATUS.schema, [(1, "Failed"), (2, "Succeeded")])
    totals_df = event_totals(
        normalize_events(make_raw_df(spark, *records)), {STATUS: status_dim_df}
    )

    def collect_measures(group_by=(), **options) -> list:
        return values(
            slice_measures(totals_df, group_by, **options),
            *group_by,
            "events",
            "failures",
            "success_rate",
        )

    assert collect_measures() == [(4, 2, 0.5)]
    assert collect_measures(["status"]) == [
        (None, 1, 2, -1.0),
        ("Failed", 2, 2, 0.0),
        ("Succeeded", 1, 2, -1.0),
    ]
    assert collect_measures(["status"], keep_status_filter=True)[1:] == [
        ("Failed", 2, 2, 0.0),
        ("Succeeded", 1, 0, 1.0),
    ]
    assert collect_measures(["status"], statuses=["succeeded"]) == [
        ("Succeeded", 1, 2, -1.0)
    ]
    assert collect_measures(statuses=["succeeded"], keep_status_filter=True) == [
        (1, 0, 1.0)
    ]
    assert collect_measures(where=F.lit(False)) == [(0, 0, 0.0)]


def test_slice_grouping_ignores_case_and_trailing_spaces(spark):
    resource_groups = list(enumerate(["core ", "CORE", " core"]))
    resources = [
        {"resource_key": key, "resource_id": str(key), "resource_group_name": name}
        for key, name in resource_groups
    ]
    dimensions = {
        STATUS: make_df(spark, STATUS.schema, []),
        RESOURCE: make_df(spark, RESOURCE.schema, resources),
    }
    events_df = normalize_events(
        make_raw_df(
            spark,
            *(run("r", None, 0, resourceId=str(key)) for key, _ in resource_groups),
        )
    )
    measures_df = slice_measures(
        event_totals(events_df, dimensions), ["resource_group_name"]
    )
    assert values(measures_df, "resource_group_name", "events") == [
        (" core", 1),
        ("CORE", 2),
    ]


def test_check_constraints_counts_all_violations(spark):
    rows = [
        (1, "t", "a"),
        (1, "t", "b"),
        (2, "T", "A "),
        (None, "t", "c"),
        (3, None, "d"),
        (4, "t" * 65, "n" * 513),
    ]
    dimensions = {
        ENTITY: make_df(spark, ENTITY.schema, rows),
        STATUS: make_df(spark, STATUS.schema, []),
    }
    assert_same_rows(
        check_constraints(dimensions).collect(),
        [("entity", 6, 2, 2, 2, 1), ("status", 0, 0, 0, 0, 0)],
    )


def test_each_view_matches_reference_query(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    view_names = register_views(dataset.raw(), dataset.dimensions())
    assert len(view_names) == 7
    for view_name in view_names:
        assert_matches_statement(
            spark.sql(f"SELECT * FROM {view_name}"), view_name, odd_dir
        )


def test_run_states_ignore_late_and_duplicate_events(spark, tmp_path):
    initial_records = run("a", "old", 5), run("b", "old", 5)
    raw_df = make_raw_df(
        spark,
        *initial_records,
        run("A", "new", 6),
        run("b", "late", 4),
        run("c", "new", None),
    )
    run_states = RunStates(spark, str(tmp_path))
    run_states.merge(raw_df.where("id <= 2"), "first")
    run_states.merge(raw_df.where("id > 2"), "second")
    run_states.merge(raw_df, "again")
    expected = [
        ("A", "new", "updated"),
        ("b", "old", "unchanged"),
        ("c", "new", "inserted"),
    ]
    assert (
        values(run_states.read("second"), "pipeline_run_id", "status", "change")
        == expected
    )
    assert values(run_states.read("again"), "change") == ["unchanged"] * 3


def test_daily_summary_rewrites_only_affected_dates_and_is_idempotent(spark, tmp_path):
    raw_df = make_raw_df(
        spark,
        run("r", "Failed", 0),
        run("r", "Queued", 86400),
        run("r", None, None),
        run("r", None, None),
    )
    summary = DailySummary(spark, str(tmp_path))
    summary.add(raw_df.where("id < 4"), "first")
    for _ in range(2):
        summary.add(raw_df.where("id = 4"), "late")
    expected = [
        (None, 2, 1, True),
        (date(2024, 1, 7), 1, 0, False),
        (date(2024, 1, 8), 1, 0, False),
    ]
    assert (
        values(summary.read("late"), "event_date", "events", "new_events", "restated")
        == expected
    )
    assert spark.read.parquet(str(tmp_path / "*-late")).count() == 1

"""Compare sketches with exact results, and models with baselines on holdout data."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean, linear_regression

import pytest
from pyspark.sql import functions as F

from runlens.models.copy_duration import CopyDurationModel
from runlens.models.error_families import label_families
from runlens.models.failure_risk import FailureRiskModel
from runlens.models.volume_forecast import forecast_volume, aggregate_hourly_volume
from runlens.plans import estimates
from runlens.reports import sketches
from runlens.sources.dataset import Dataset
from tests.builders import make_df, values
from tests.comparison import get_expected_rows

_TRAINING_END = datetime(2024, 12, 23)


@pytest.fixture(scope="module")
def large_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


def test_approx_distinct_counts_within_tolerance_on_edge_cases(spark, odd_dir):
    events = [
        event
        for event in get_expected_rows("stored_events", odd_dir)
        if event["event_time_utc"]
    ]
    days = estimates.approx_distinct_runs(spark, odd_dir).collect()
    assert {day.event_date: day.events for day in days} == Counter(
        event["event_time_utc"].date() for event in events
    )
    for day in days:
        for suffix, window_days in (("", 1), ("_7d", 7)):
            in_window = [
                event
                for event in events
                if 0
                <= (day.event_date - event["event_time_utc"].date()).days
                < window_days
            ]
            for name, column in (
                ("runs", "folded_run"),
                ("resources", "folded_resource"),
            ):
                assert day[name + suffix] == pytest.approx(
                    len({event[column] for event in in_window} - {None}), rel=0.05
                )


def test_approx_distinct_counts_within_tolerance_at_high_cardinality(spark):
    events = spark.range(400_000).selectExpr(
        "timestampadd(DAY, id % 2, TIMESTAMP_NTZ '2024-01-01') AS event_time_utc",
        "string(id div 3) AS pipeline_run_id",
        "string(NULL) AS resource_id",
    )
    for day in sketches.estimate_distinct_runs_and_resources(events).collect():
        assert (day.runs, day.runs_7d, day.resources_7d) == pytest.approx(
            (133_334, 133_334, 0), rel=0.05
        )


def test_approx_percentiles_have_bounded_rank_error(spark, large_dir):
    durations_by_entity = defaultdict(list)
    for event in get_expected_rows("stored_events", large_dir):
        if event["duration_sec_derived"] is not None:
            durations_by_entity[event["entity_type"], event["folded_name"]].append(
                event["duration_sec_derived"]
            )
    rows = estimates.approx_duration_percentiles(spark, large_dir).collect()
    assert len(rows) == len(durations_by_entity)
    for row in rows:
        durations = durations_by_entity[row.entity_type, row.entity_name]
        assert (row.measured, row.min_sec, row.max_sec) == (
            len(durations),
            min(durations),
            max(durations),
        )
        for quantile, estimate in (
            (0.5, row.p50_sec),
            (0.95, row.p95_sec),
            (0.99, row.p99_sec),
        ):
            assert estimate in durations
            assert fmean(value <= estimate for value in durations) >= quantile - 0.005
            assert fmean(value < estimate for value in durations) <= quantile + 0.005


@pytest.mark.usefixtures("as_if_large")
def test_finds_frequent_errors_at_high_cardinality(spark):
    message_sql = "CASE WHEN id % 100 = 0 THEN 'Just Enough ' WHEN id % 10 = 1 THEN 'common' WHEN id % 250 = 2 THEN 'rare' END"
    errors = spark.range(200_000, numPartitions=3).selectExpr(
        f"coalesce({message_sql}, string(id)) AS error_message"
    )
    frequent_errors = sketches.estimate_frequent_errors(errors).collect()
    assert {row.total_events for row in frequent_errors} == {200_000}
    estimated_counts = {
        row.error_message: row.estimated_events for row in frequent_errors
    }
    assert estimated_counts == pytest.approx(
        {"common": 20_000, "just enough": 2_000}, abs=200
    )


def _roc_auc(scored: list[tuple[float, bool]]) -> float:
    failed, succeeded = (
        [score for score, outcome in scored if outcome is label]
        for label in (True, False)
    )
    return fmean((pos > neg) + (pos == neg) / 2 for pos in failed for neg in succeeded)


def test_failure_risk_auc_matches_per_pipeline_failure_rate_baseline(spark, large_dir):
    runs = [
        run
        for run in get_expected_rows("latest_runs", large_dir)
        if run["failed"] or run["folded_status"] == "succeeded"
    ]
    train_runs = [
        run for run in runs if run["start_utc"] and run["start_utc"] < _TRAINING_END
    ]
    holdout_runs = [
        run for run in runs if run["start_utc"] and run["start_utc"] >= _TRAINING_END
    ]
    labels_by_name = defaultdict(list)
    for run in train_runs:
        labels_by_name[run["folded_name"]].append(run["failed"])
    train_labels = [run["failed"] for run in train_runs]
    baseline_auc = _roc_auc(
        [
            (fmean(labels_by_name.get(run["folded_name"], train_labels)), run["failed"])
            for run in holdout_runs
        ]
    )

    scored = estimates.run_failure_risk(spark, large_dir).collect()
    assert {row.pipeline_run_id: row.failed for row in scored} == {
        run["pipeline_run_id"]: run["failed"] for run in holdout_runs
    }
    assert _roc_auc([(row.risk, row.failed) for row in scored]) >= baseline_auc - 0.02
    assert fmean(row.risk for row in scored) == pytest.approx(
        fmean(row.failed for row in scored), abs=0.03
    )


def test_failure_risk_is_valid_probability_for_any_training_set(spark):
    runs = spark.range(60).selectExpr(
        "element_at(array('bad', 'good', NULL), int(id % 3) + 1) AS pipeline_name",
        "string(NULL) AS resource_id",
        "'test' AS source",
        "TIMESTAMP_NTZ '2024-01-01' AS start_utc",
        "id % 3 = 0 AS failed",
    )

    def fit_and_score(train_df) -> dict:
        return dict(
            FailureRiskModel.fit(train_df)
            .score(runs.drop("failed"))
            .select("pipeline_name", "risk")
            .collect()
        )

    assert set(fit_and_score(runs.where("false")).values()) == {0.5}
    assert all(0.9 < risk < 1 for risk in fit_and_score(runs.where("failed")).values())
    risks = fit_and_score(runs)
    assert 0 < risks["good"] < risks[None] < risks["bad"] < 1


def test_copy_duration_model_beats_linear_regression_baseline(spark, large_dir):
    copies = [
        (
            attempt["event_time_utc"],
            math.log1p(attempt["rows_copied"]),
            math.log1p(attempt["copy_duration_sec"]),
        )
        for attempt in get_expected_rows("latest_attempts", large_dir)
        if attempt["event_time_utc"]
        and attempt["rows_copied"] is not None
        and (attempt["copy_duration_sec"] or 0) > 0
    ]
    baseline = linear_regression(
        *zip(*((x, y) for time, x, y in copies if time < _TRAINING_END))
    )
    baseline_errors = [
        abs(baseline.slope * x + baseline.intercept - y)
        for time, x, y in copies
        if time >= _TRAINING_END
    ]

    predictions = estimates.copy_duration_model(spark, large_dir).collect()
    assert len(predictions) == len(baseline_errors)
    assert fmean(
        abs(math.log1p(row.predicted_sec) - math.log1p(row.copy_duration_sec))
        for row in predictions
    ) < fmean(baseline_errors)


@pytest.mark.parametrize("training_copies", [0, 1, 2])
def test_copy_predictions_are_finite_for_small_training_sets(spark, training_copies):
    schema = {
        "rows_copied": "bigint",
        "copy_duration_sec": "int",
        "parallel_copies": "int",
    }
    schema |= dict.fromkeys(["activity_name", "source_type", "sink_type"], "string")
    copies = [
        (10, 5, 4, "a", "table", "file"),
        (11, 900, 4, "a", "table", None),
        (2**63 - 1, 1, -1, None, None, None),
    ]
    model = CopyDurationModel.fit(make_df(spark, schema, copies[:training_copies]))
    predictions = values(
        model.predict(make_df(spark, schema, copies).drop("copy_duration_sec")),
        "predicted_sec",
    )
    assert len(predictions) == 3 and all(
        0 <= seconds < math.inf for seconds in predictions
    )
    assert any(predictions) == bool(training_copies)


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    volume = {
        (row.category, row.hour_utc): row.rows
        for row in aggregate_hourly_volume(Dataset(spark, large_dir).raw()).collect()
    }
    forecast = estimates.ingest_volume_forecast(spark, large_dir).collect()
    assert len(forecast) == 168 * len(
        {category for category, hour in volume if hour < datetime(2024, 12, 27)}
    )
    assert all(
        row.actual_rows == volume.get((row.category, row.hour_utc), 0)
        for row in forecast
    )
    naive_mae = fmean(
        abs(
            row.actual_rows
            - volume.get((row.category, row.hour_utc - timedelta(days=7)), 0)
        )
        for row in forecast
    )
    assert (
        fmean(abs(row.actual_rows - row.forecast_rows) for row in forecast)
        < 0.9 * naive_mae
    )


def test_forecast_excludes_outages_and_future_data(spark):
    start = datetime(2024, 1, 29)
    days = [
        start - timedelta(days=days_ago)
        for days_ago in range(1, 22)
        if days_ago not in (7, 14)
    ]
    history = [
        (None, day + timedelta(hours=9), 10 if day.weekday() >= 5 else 40)
        for day in days
    ]
    future = [(None, start + timedelta(hours=9), 999), ("unseen", start, 5)]
    volume = make_df(
        spark,
        {"category": "string", "hour_utc": "timestamp_ntz", "rows": "bigint"},
        history + future,
    )
    forecast = forecast_volume(volume, start)
    assert forecast.count() == 168
    nonzero_hours = values(
        forecast.where(F.col("forecast_rows") > 0), "hour_utc", "forecast_rows"
    )
    assert nonzero_hours == [
        (start + timedelta(days=day, hours=9), 10.0 if day >= 5 else 40.0)
        for day in range(7)
    ]


def test_forecast_uses_full_history_weighted_by_recency(spark):
    start = datetime(2024, 1, 29)
    schema = {"category": "string", "hour_utc": "timestamp_ntz", "rows": "bigint"}
    steady_rows = [
        ("steady", start - timedelta(days=days_ago), 100) for days_ago in range(1, 400)
    ]
    one_off_rows = [
        ("old", start - timedelta(days=364), 5),
        ("recent", start - timedelta(days=7), 5),
    ]
    forecast = forecast_volume(
        make_df(spark, schema, steady_rows + one_off_rows),
        start,
        horizon=timedelta(hours=1),
    )
    by_category = dict(values(forecast, "category", "forecast_rows"))
    assert (
        0 < by_category["old"] < by_category["recent"] < 1
        and round(by_category["steady"]) == 100
    )


def test_error_families_cluster_messages_with_same_cause(spark):
    # The messages are synthetic test data.
    messages_by_cause = [
        [
            "File in/a-1.csv was not found.",
            "File out\\b.json was not found.\n\tat worker.Stage.next(line 3)",
            "The file 'orders' was not found",
        ],
        [
            "Connection to db-1.example.invalid timed out after 30 seconds.",
            "CONNECTION to warehouse timed out",
        ],
        ["Worker 7 ran out of memory.\n\tat worker.Stage.next(line 3)"],
        ["接続が30秒後に切断されました", "接続が5秒後に切断されました"],
        [None, "", "404"],
    ]
    rows = [
        (cause, text) for cause, texts in enumerate(messages_by_cause) for text in texts
    ]
    labelled = label_families(
        make_df(spark, {"cause": "int", "error_message": "string"}, rows)
    )
    families = labelled.groupBy("family_id", "family_size").agg(
        F.collect_list("cause").alias("causes")
    )
    assert values(families, "causes", "family_size") == [
        ([cause] * len(texts), len(texts))
        for cause, texts in enumerate(messages_by_cause)
    ]


def test_error_families_match_held_out_error_codes(spark, large_dir):
    codes = Dataset(spark, large_dir).attempts("error_json")
    codes = codes.select(
        "activity_run_id", F.get_json_object("error_json", "$.errorCode").alias("code")
    )
    labelled = estimates.error_message_clusters(spark, large_dir).join(
        codes, "activity_run_id"
    )
    pairs = values(
        labelled.where("error_message != ''").select("code", "family_id").distinct(),
        "code",
        "family_id",
    )
    assert len(pairs) == len({code for code, _ in pairs})
    assert len({family for _, family in pairs}) >= 0.9 * len(pairs)

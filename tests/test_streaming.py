"""Test that each streaming job matches its batch result, given three input batches and a crash after every write."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from runlens.functions.times import to_whole_seconds
from runlens.loads.raw import reprocess_rejects
from runlens.operators.ingest import messages_to_raw_rows, flatten_envelopes
from runlens.schemas import (
    MESSAGES_SCHEMA,
    RAW_SCHEMA,
    RAW_WIDTHS,
    RECORD_SCHEMA,
    RECORD_POSITION_SCHEMA,
)
from runlens.sources.dataset import Dataset
from runlens.sources.raw_table import RawTable
from runlens.sources.table import Table
from runlens.streaming.batches import run_until_caught_up
from runlens.streaming.bursts import FailureBursts
from runlens.streaming.deadlines import DeadlineAlerts
from runlens.streaming.fatal_failures import FatalFailures
from runlens.streaming.ingest import (
    ingest_stream,
    ingest_stream_strict,
    is_invalid_record_error,
)
from runlens.streaming.live_tables import LiveRunStates
from runlens.streaming.out_of_order import AdjustedRecords
from runlens.streaming.replay import Replay, run_replay
from tests.builders import (
    at,
    make_df,
    iso_timestamp,
    message,
    make_raw_df,
    raw_row,
    run,
    values,
)
from tests.comparison import (
    assert_matches_statement,
    assert_same_rows,
    get_expected_rows,
)
from tests.crashes import run_with_injected_crashes


@pytest.fixture
def messages(spark, odd_dir, tmp_path):
    return Replay(
        Dataset(spark, odd_dir).messages(),
        to_whole_seconds(F.col("enqueued_utc")),
        f"{tmp_path}/in",
        3,
    )


@pytest.fixture
def raw_rows(spark, odd_dir, tmp_path):
    return Replay(Dataset(spark, odd_dir).raw(), F.xxhash64("id"), f"{tmp_path}/in", 3)


@pytest.fixture
def run_roughly(monkeypatch):
    def run_job_with_crashes(job, replay: Replay) -> None:
        while replay.deliver():
            run_with_injected_crashes(lambda: run_until_caught_up(job), monkeypatch)

    return run_job_with_crashes


def _make_replay(spark, tmp_path, schema, *batches: list[dict]) -> Replay:
    """Build a replay that delivers the given batches one at a time. All batches must have the same row count."""
    df = make_df(
        spark,
        {**schema, "step": "int"},
        [row | {"step": n} for n, batch in enumerate(batches) for row in batch],
    )
    return Replay(df, F.col("step"), f"{tmp_path}/in", len(batches))


def test_streaming_ingest_matches_batch_result(
    spark, odd_dir, tmp_path, messages, run_roughly
):
    raw_table = RawTable(spark, f"{tmp_path}/raw", base=Dataset(spark, odd_dir).raw())
    run_roughly(
        ingest_stream(messages.stream(), raw_table, f"{tmp_path}/checkpoint"), messages
    )
    expected_rows = get_expected_rows("raw_append_with_ids", odd_dir)
    assert_same_rows(
        raw_table.appended().select(*RECORD_SCHEMA).collect(),
        [[row[name] for name in RECORD_SCHEMA] for row in expected_rows],
    )
    assert values(raw_table.appended(), "id") == sorted(
        row["id"] for row in expected_rows
    )
    expected_reject_count = sum(
        row["records"] + row["malformed"]
        for row in get_expected_rows("envelope_read_audit", odd_dir)
    ) - len(expected_rows)
    assert raw_table.rejects.read().count() == expected_reject_count


def test_out_of_order_policy_matches_batch_result(
    spark, odd_dir, tmp_path, run_roughly
):
    ordered_replay = Replay(
        Dataset(spark, odd_dir).messages(), F.col("sequence_no"), f"{tmp_path}/in", 3
    )
    adjusted_records = AdjustedRecords(spark, str(tmp_path))
    run_roughly(adjusted_records.follow(ordered_replay.stream()), ordered_replay)
    assert_matches_statement(adjusted_records.read(), "adjust_out_of_order", odd_dir)


@pytest.mark.parametrize(
    ("table_type", "statement"),
    [
        (LiveRunStates, "stream_runs_latest"),
        (FailureBursts, "stream_failure_bursts"),
        (FatalFailures, "stream_failure_to_run_end"),
        (DeadlineAlerts, "stream_run_deadline_alerts"),
    ],
)
def test_tables_derived_from_raw_stream_match_batch_result(
    spark, odd_dir, tmp_path, raw_rows, run_roughly, table_type, statement
):
    table = table_type(spark, str(tmp_path))
    run_roughly(table.follow(raw_rows.stream()), raw_rows)
    assert_matches_statement(table.read(), statement, odd_dir)


def test_queries_with_separate_checkpoints_can_write_to_same_table(spark, tmp_path):
    replay = _make_replay(spark, tmp_path, MESSAGES_SCHEMA, [message(1, {})])
    raw_table = RawTable(spark, f"{tmp_path}/raw")
    stream_df = replay.stream()
    replay.deliver()
    for checkpoint_name in ("first", "first", "second"):
        run_until_caught_up(
            ingest_stream(stream_df, raw_table, f"{tmp_path}/{checkpoint_name}")
        )
    assert values(raw_table.read(), "id") == [1, 2]


def test_raw_table_stream_skips_uncommitted_writes(spark, tmp_path):
    raw_table = RawTable(spark, f"{tmp_path}/raw")
    run_states = LiveRunStates(spark, f"{tmp_path}/states")
    job = run_states.follow(raw_table.stream())
    raw_table.append(
        make_raw_df(
            spark, run("complete", "Queued", 0), run("complete", "Failed", None)
        )
    )
    make_raw_df(spark, run("unfinished", "Queued", 0)).write.parquet(
        f"{tmp_path}/raw/rows/_writing-0/event_date=2024-01-07"
    )
    run_until_caught_up(job)
    assert values(run_states.read(), "pipeline_run_id", "events_seen") == [
        ("complete", 2)
    ]


def test_strict_ingest_fails_on_same_message_until_width_limit_is_increased(
    spark, tmp_path
):
    oversized_message = message(4, {}, {"level": "l" * 33})
    batches = [message(0, {}), message(1, body="ping"), message(2, {})], [
        message(3, {}),
        oversized_message,
        message(5, {}),
    ]
    replay = _make_replay(spark, tmp_path, MESSAGES_SCHEMA, *batches)
    raw_table = RawTable(spark, f"{tmp_path}/raw", extra=RECORD_POSITION_SCHEMA)
    checkpoint_dir = f"{tmp_path}/checkpoint"
    job = ingest_stream_strict(replay.stream(), raw_table, checkpoint_dir)
    for run_job in (
        lambda: run_replay(job, [replay]),
        lambda: run_until_caught_up(job),
    ):
        with pytest.raises(
            StreamingQueryException, match="level too_long: record 1 of message 4"
        ) as exc_info:
            run_job()
        assert is_invalid_record_error(exc_info.value)
        assert values(raw_table.appended(), "sequence_no") == [0, 2, 3]

    run_until_caught_up(
        ingest_stream_strict(
            replay.stream(), raw_table, checkpoint_dir, {**RAW_WIDTHS, "level": 33}
        )
    )
    reprocess_rejects(raw_table, {**RAW_WIDTHS, "level": 33}, "recovery")
    assert values(raw_table.appended(), "sequence_no") == [0, 2, 3, 4, 4, 5]
    assert values(raw_table.appended(), "id") == [1, 2, 3, 4, 5, 6]


def test_out_of_order_watermark_survives_restart_and_redeliveries_are_deduplicated(
    spark, tmp_path
):
    input_messages = [
        message(sequence_no, {"time": iso_timestamp(second)})
        for sequence_no, second in enumerate([100, 95, 90, 80, 120, 105])
    ]
    replay = _make_replay(
        spark,
        tmp_path,
        MESSAGES_SCHEMA,
        [*input_messages[:3], input_messages[0]],
        [input_messages[1], *input_messages[3:]],
    )
    adjusted_records = AdjustedRecords(spark, str(tmp_path))
    run_replay(adjusted_records.follow(replay.stream()), [replay])
    expected_times = [at(second) for second in (100, 95, 90, 90, 120, 110)]
    assert values(adjusted_records.read(), "sequence_no", "adjusted_time") == list(
        enumerate(expected_times)
    )


def test_late_failure_merges_two_bursts(spark, tmp_path):
    event_seconds = [0, 1200, 600]
    batches = [
        [raw_row(second, run(f"r{second % 1200}", "Failed", second, resourceId="f"))]
        for second in event_seconds
    ]
    replay = _make_replay(spark, tmp_path, RAW_SCHEMA, *batches)
    bursts = FailureBursts(spark, str(tmp_path))
    job = bursts.follow(replay.stream())
    snapshots = []
    while replay.deliver():
        run_until_caught_up(job)
        snapshots.append(
            values(bursts.read(min_failures=1), "first_failure_utc", "failures", "runs")
        )
    assert snapshots == [
        [(at(0), 1, 1)],
        [(at(0), 1, 1), (at(1200), 1, 1)],
        [(at(0), 3, 2)],
    ]


def test_alert_fires_when_ingest_time_passes_deadline_and_late_outcome_retracts_it(
    spark, tmp_path
):
    batches = [
        [raw_row(1, run("R", "Queued", 0))],
        [raw_row(2, {"category": "Audit"}, ingest_utc=at(1800))],
        [raw_row(3, {"category": "Audit"}, ingest_utc=at(1801))],
        [raw_row(4, run("r", "Succeeded", 1800))],
    ]
    replay = _make_replay(spark, tmp_path, RAW_SCHEMA, *batches)
    alerts = DeadlineAlerts(spark, str(tmp_path))
    job = alerts.follow(replay.stream())
    snapshots = []
    while replay.deliver():
        run_until_caught_up(job)
        snapshots.append(values(alerts.read(), "pipeline_run_id"))
    assert snapshots == [[], [], ["r"], []]

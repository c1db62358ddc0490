"""Test that a job rerun in the same work directory processes new input exactly once or raises an error."""

import json
from pathlib import Path

import pytest

from runlens.loads.inbox import OffsetTracker
from runlens.plans.catalog import JOBS
from runlens.plans.ingest import backfill_from_files
from runlens.schemas import MESSAGES_SCHEMA, RAW_SCHEMA, WORKSPACE_LOGS_SCHEMA
from runlens.session import BATCH_BYTES_CONF
from runlens.sources.dataset import ChangedInputError
from tests.builders import (
    at,
    make_df,
    message,
    raw_row,
    run,
    values,
    write_rows,
    write_tables,
)
from tests.crashes import run_with_injected_crashes


def _make_message(number: int) -> dict:
    """Build a message with one run event and one record whose source exceeds the column width limit."""
    return message(
        number, run(f"r{number}", "Failed", number), {"resourceProvider": "s" * 33}
    )


def _make_log_row(number: int) -> dict:
    return {
        "table_name": "ADFPipelineRun",
        "time_generated": at(number),
        "record_json": json.dumps({"Level": number}),
    }


def _events(result_df) -> int:
    return (
        sum(values(result_df, "events"))
        if "events" in result_df.columns
        else result_df.count()
    )


def _add_parquet_file(
    data_dir: Path, table_name: str, schema, rows: list[dict]
) -> None:
    (data_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
    write_rows(
        data_dir / f"{table_name}.parquet/{len(list(data_dir.rglob('*')))}.parquet",
        schema,
        rows,
    )


@pytest.mark.parametrize(
    "name",
    [
        "raw_append_with_ids",
        "recover_rejected_records",
        "runs_latest_upsert",
        "daily_measures_incremental",
        "star_incremental_refresh",
        "telemetry_end_to_end",
    ],
)
def test_rerun_processes_new_messages_exactly_once(spark, tmp_path, name):
    write_tables(tmp_path)
    for message_count in (1, 2, 2):
        write_rows(
            tmp_path / "hub_messages.parquet",
            MESSAGES_SCHEMA,
            list(map(_make_message, range(message_count))),
        )
        assert (
            _events(JOBS[name](spark, str(tmp_path), work_dir=f"{tmp_path}/work"))
            == message_count
        )


@pytest.mark.parametrize(
    "name",
    [
        "raw_scan_by_category_and_time",
        "workspace_table_export",
        "apply_retention",
        "star_initial_build",
        "stream_runs_latest",
    ],
)
def test_rerun_raises_when_input_table_is_overwritten(spark, tmp_path, name):
    def run_job() -> int:
        return JOBS[name](spark, str(tmp_path), work_dir=f"{tmp_path}/work").count()

    write_tables(
        tmp_path,
        raw_diagnostics=[raw_row(1, run("r", "Queued", 0))],
        workspace_logs=[_make_log_row(10**8)],
    )
    assert run_job() == run_job()
    write_rows(tmp_path / "raw_diagnostics.parquet", RAW_SCHEMA, [])
    write_rows(tmp_path / "workspace_logs.parquet", WORKSPACE_LOGS_SCHEMA, [])
    with pytest.raises(ChangedInputError):
        run_job()


def test_offset_tracker_keeps_batches_stable_and_rejects_backfilled_offsets(
    spark, tmp_path
):
    def collect_batches(*sequence_numbers: int) -> list:
        messages_df = make_df(
            spark,
            MESSAGES_SCHEMA,
            [message(number, partition=number // 10) for number in sequence_numbers],
        )
        return [
            (label, values(batch_df, "sequence_no"))
            for batch_df, label in OffsetTracker(spark, str(tmp_path)).deliveries(
                messages_df
            )
        ]

    assert collect_batches(1, 3) == [("delivery-1", [1, 3])]
    assert collect_batches(1, 3, 4, 4, 10) == [
        ("delivery-1", [1, 3]),
        ("delivery-2", [4, 4, 10]),
    ]
    assert collect_batches(1, 1, 3, 4, 10) == [("delivery-2", [4, 10])]
    with pytest.raises(ChangedInputError):
        collect_batches(1, 2, 3, 4)


def test_backfill_ingests_each_file_exactly_once(spark, tmp_path):
    (tmp_path / "files").mkdir()
    for file_stem, expected_count in (("a", 1), ("b", 2), ("b", 2)):
        (tmp_path / f"files/{file_stem}.json").write_text(message(0, {})["body"])
        assert (
            backfill_from_files(
                spark, f"{tmp_path}/files", work_dir=f"{tmp_path}/work"
            ).count()
            == expected_count
        )


def test_each_feed_resumes_from_its_own_offset_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "1")

    def run_job():
        return JOBS["merged_feeds_ingest"](
            session, str(tmp_path), work_dir=f"{tmp_path}/work"
        )

    for number in (1, 2):
        _add_parquet_file(
            tmp_path,
            "hub_messages",
            MESSAGES_SCHEMA,
            [message(number, {"level": number})],
        )
    _add_parquet_file(
        tmp_path, "workspace_logs", WORKSPACE_LOGS_SCHEMA, [_make_log_row(3)]
    )
    run_with_injected_crashes(run_job, monkeypatch)
    _add_parquet_file(
        tmp_path, "workspace_logs", WORKSPACE_LOGS_SCHEMA, [_make_log_row(4)]
    )
    assert values(run_job(), "level", "feed") == [
        ("1", "hub"),
        ("2", "hub"),
        ("3", "export"),
        ("4", "export"),
    ]
    assert len(list(tmp_path.glob("work/raw/rows/commit=*"))) == 3

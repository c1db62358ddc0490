"""Test raw table maintenance: replaying missing events from the archive, and compaction."""

import json
import math

import pyarrow.parquet as pq

from runlens.cli import main
from runlens.loads.raw import append_records
from runlens.loads.upkeep import compact_with_stats
from runlens.operators.events import normalize_events
from runlens.operators.identity import IDENTITY_SCHEMA, identity_columns
from runlens.operators.ingest import project_records, validate_messages
from runlens.plans.ingest import replay_missing_events
from runlens.schemas import MESSAGES_SCHEMA, RAW_SCHEMA, WORKSPACE_LOGS_SCHEMA
from runlens.sources.raw_table import RawTable
from tests.builders import (
    at,
    make_df,
    iso_timestamp,
    message,
    raw_row,
    run,
    values,
    write_rows,
    write_tables,
)
from tests.comparison import get_expected_rows
from tests.crashes import run_with_injected_crashes


def _make_archive_row(
    run_id: str | None,
    time_generated: int,
    level: str,
    status: str | None = "Failed",
    **overrides,
) -> dict:
    record = {
        "Category": "PipelineRuns",
        "RunId": run_id,
        "Status": status,
        "TimeGenerated": iso_timestamp(0),
        "Level": level,
    }
    return {
        "table_name": "ADFPipelineRun",
        "time_generated": at(time_generated),
        "record_json": json.dumps(record),
        **overrides,
    }


def test_replay_appends_first_valid_record_per_missing_event_exactly_once(
    spark, tmp_path, monkeypatch
):
    archive_rows = [
        _make_archive_row("stored", 0, "delivered"),
        _make_archive_row("waiting", 0, "delivered", status=None),
        _make_archive_row("lost", 1, "w" * 33),
        *(
            _make_archive_row("lost", time_generated, level)
            for time_generated, level in [(2, "c"), (2, "b"), (2, "b"), (3, "a")]
        ),
        _make_archive_row("wide", 0, "w" * 33),
        _make_archive_row(None, 0, "no identity"),
        _make_archive_row("unlisted", 0, "other table", table_name="Audit"),
        _make_archive_row("stored", 0, "other status", status=None),
    ]
    existing_rows = [raw_row(7, run("STORED ", "failed", 0))]
    pending_messages = [message(1, run("waiting", None, 0))]
    data_dir = write_tables(
        tmp_path,
        raw_diagnostics=existing_rows,
        hub_messages=pending_messages,
        workspace_logs=archive_rows,
    )

    def run_job():
        return replay_missing_events(spark, data_dir, at(99), f"{tmp_path}/work")

    run_with_injected_crashes(run_job, monkeypatch)
    replayed_df = run_job()
    assert dict(replayed_df.dtypes) == RAW_SCHEMA
    assert values(replayed_df, "level", "event_time_utc") == [
        ("b", None),
        ("other status", None),
    ]
    assert values(replayed_df, "id", "ingest_utc") == [(9, at(99)), (10, at(99))]
    assert (
        values(RawTable(spark, f"{tmp_path}/work").unreplayable.read(), "rejection")
        == ["level too_long"] * 2
    )


def test_replay_appends_or_rejects_every_event_reported_by_reconciliation(
    spark, sample_dir, tmp_path
):
    def collect_event_keys(df) -> list[tuple]:
        return values(
            normalize_events(df, list(IDENTITY_SCHEMA)).select(*identity_columns()),
            *IDENTITY_SCHEMA,
        )

    replayed_keys = collect_event_keys(
        replay_missing_events(spark, sample_dir, work_dir=str(tmp_path))
    )
    rejected_keys = collect_event_keys(
        project_records(RawTable(spark, str(tmp_path)).unreplayable.read())
    )
    expected_keys = {
        tuple(row[name] for name in IDENTITY_SCHEMA)
        for row in get_expected_rows("archive_reconciliation", sample_dir)
    }
    assert len(set(replayed_keys)) == len(replayed_keys) > 0
    assert {*replayed_keys, *rejected_keys} == expected_keys


def test_replay_accepts_rejected_record_after_width_limit_is_increased(
    spark, tmp_path, capsys
):
    write_rows(
        tmp_path / "archive",
        WORKSPACE_LOGS_SCHEMA,
        [_make_archive_row("a", 0, "fits"), _make_archive_row("b", 0, "w" * 33)],
    )
    raw_arg = f"--raw={tmp_path}/raw"
    for width_args in ([], ["--width", "level=33"]):
        main(["replay", raw_arg, f"--archive={tmp_path}/archive", *width_args])
    main(["compact", raw_arg, "--recent", "--count"])
    assert "files_after" in capsys.readouterr().out
    assert values(RawTable(spark, f"{tmp_path}/raw").read(), "id", "level") == [
        (1, "fits"),
        (2, "w" * 33),
    ]


def test_compaction_packs_files_to_row_limit_and_preserves_rows(
    spark, tmp_path, monkeypatch, as_if_large
):
    categories = ["ActivityRuns", "ACTIVITYRUNS ", "Audit", "audit ", "b", "", None]
    rows = [
        raw_row(
            n, {}, category=categories[n % 7], event_time_utc=at(0) if n % 5 else None
        )
        for n in range(1, 71)
    ]
    raw_table = RawTable(spark, str(tmp_path))
    for label, batch in (("a", rows[:35]), ("b", rows[35:])):
        raw_table.append(
            make_df(spark, RAW_SCHEMA, batch).repartition(3), label, rebalance=False
        )
    run_with_injected_crashes(lambda: compact_with_stats(raw_table, 6), monkeypatch)
    files = sorted(tmp_path.rglob("*.parquet"))
    row_counts = [pq.read_metadata(path).num_rows for path in files]
    assert (max(row_counts), sum(row_counts)) == (6, 70)
    for path in files:
        file_rows = pq.ParquetFile(path).read().to_pylist()
        sort_keys = [
            (
                row["category"] is not None,
                (row["category"] or "").rstrip().lower(),
                row["id"],
            )
            for row in file_rows
        ]
        assert sort_keys == sorted(sort_keys)
    assert values(raw_table.read(), *RAW_SCHEMA) == values(
        make_df(spark, RAW_SCHEMA, rows), *RAW_SCHEMA
    )

    stats = {
        (row.category, row.event_date): row
        for row in compact_with_stats(raw_table, 6).collect()
    }
    assert sorted(tmp_path.rglob("*.parquet")) == files
    assert len(stats) == 10
    assert all(
        1 <= row.files_after <= math.ceil(row.raw_rows / 6) + 1
        for row in stats.values()
    )
    assert (stats[None, None][2:6], stats["", None][2:6]) == (
        (2, 20, 55, 4),
        (2, 5, 40, 4),
    )

    for label in ("a", "c"):
        append_records(
            validate_messages(make_df(spark, MESSAGES_SCHEMA, [message(1, {})])),
            raw_table,
            label,
        )
    assert values(raw_table.read(), "id") == list(range(1, 72))


def test_incremental_compaction_skips_already_compacted_files(spark, tmp_path):
    raw_table = RawTable(spark, str(tmp_path))
    raw_table.append(make_df(spark, RAW_SCHEMA, [raw_row(1, {})]))
    raw_table.compact(whole=False)
    original_contents = {
        path: path.read_bytes() for path in tmp_path.rglob("*.parquet")
    }
    # Corrupt the existing files, so that reading them fails the test. They are restored below.
    for path in original_contents:
        path.write_bytes(b"spoiled")
    for row_id in (2, 3):
        raw_table.append(make_df(spark, RAW_SCHEMA, [raw_row(row_id, {})]))
    raw_table.compact(whole=False)
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert (
        values(raw_table.read(), "id"),
        len(raw_table.read().inputFiles()),
        raw_table.last_id(),
    ) == ([1, 2, 3], 2, 3)

    previous_run_files = set(tmp_path.rglob("*.parquet"))
    stats_df = compact_with_stats(RawTable(spark, str(tmp_path)))
    assert values(stats_df, "raw_rows", "files_before", "files_after") == [(3, 2, 1)]
    assert previous_run_files < set(tmp_path.rglob("*.parquet"))

import pytest
from pyspark.errors import StreamingQueryException

from runlens.cli import main
from runlens.plans.catalog import JOBS
from runlens.schemas import MESSAGES_SCHEMA, RECORD_POSITION_SCHEMA
from runlens.sources.raw_table import RawTable
from tests.builders import message, run, values, write_rows


def test_ingest_refresh_and_report_end_to_end(spark, tmp_path, capsys):
    input_dir = tmp_path / "files"
    raw_args = ["--raw", f"{tmp_path}/raw"]
    star_args = ["--star", f"{tmp_path}/star"]
    input_dir.mkdir()
    for i, status in enumerate(["Queued", "Failed"]):
        (input_dir / f"{i}.json").write_text(
            message(i, run("r", status, i, pipelineName="nightly"))["body"]
        )
        main(
            [
                "ingest",
                "--files",
                str(input_dir),
                *raw_args,
                "--checkpoint",
                f"{tmp_path}/checkpoint",
            ]
        )
        main(["refresh", *raw_args, *star_args])
        main(["watch", "run-states", *raw_args, "--into", f"{tmp_path}/states"])
        assert f"nightly|{status}|" in capsys.readouterr().out

    main(
        [
            "report",
            *star_args,
            "--by",
            "entity_name",
            "day_name",
            "--output",
            f"{tmp_path}/report",
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert values(report_df, "entity_name", "day_name", "events", "success_rate") == [
        ("nightly", "Sunday", 2, 0.5)
    ]

    from_clause = "fact_events_keyed JOIN dim_status USING (status_key) JOIN dim_date USING (date_key)"
    main(
        [
            "sql",
            *raw_args,
            *star_args,
            f"SELECT status, year FROM {from_clause} WHERE raw_id = 2",
        ]
    )
    assert "|Failed|2024|" in capsys.readouterr().out
    main(
        [
            "sql",
            *raw_args,
            *star_args,
            "--pascal-case",
            "SELECT PipelineName FROM runs_latest WHERE PipelineRunId = 'r'",
        ]
    )
    assert "nightly|" in capsys.readouterr().out


def test_stop_on_invalid_fails_ingest_until_width_limit_is_raised(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a.json").write_text(message(1, {}, {"level": "l" * 33})["body"])
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("files", "raw", "checkpoint")
    ]
    raw_table = RawTable(spark, f"{tmp_path}/raw")
    with pytest.raises(
        StreamingQueryException,
        match="a.json, record_index: 1, rejection: level too_long",
    ):
        main(["ingest", *path_args, "--stop-on-invalid"])
    assert raw_table.read().isEmpty()
    main(["ingest", *path_args, "--stop-on-invalid", "--width", "level=33"])
    assert values(raw_table.read(), "id") == [1, 2]


def test_run_accepts_job_parameters_as_options(spark, sample_dir, tmp_path):
    main(
        [
            "run",
            "top_failing_operations",
            "--data",
            sample_dir,
            "--limit",
            "2",
            "--output",
            f"{tmp_path}/top",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/top"), "failure_rank") == [1, 2]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_incremental_message_ingest_and_compaction_produce_no_duplicates(
    spark, tmp_path
):
    (tmp_path / "messages").mkdir()
    raw_arg = f"--raw={tmp_path}/raw"
    watch_args = ["watch", "run-states", f"--into={tmp_path}/states"]
    for sequence_no in (1, 2):
        write_rows(
            tmp_path / f"messages/{sequence_no}.parquet",
            MESSAGES_SCHEMA,
            [message(sequence_no, run("r", "Queued", sequence_no))],
        )
        main(
            [
                "ingest",
                raw_arg,
                f"--messages={tmp_path}/messages",
                f"--checkpoint={tmp_path}/checkpoint",
            ]
        )
    main(["compact", raw_arg])
    main([*watch_args, raw_arg, f"--output={tmp_path}/seen"])
    stored_df = RawTable(
        spark, f"{tmp_path}/raw", extra=RECORD_POSITION_SCHEMA
    ).appended()
    assert values(stored_df, "id", "sequence_no") == [(1, 1), (2, 2)]
    assert values(spark.read.parquet(f"{tmp_path}/seen"), "events_seen") == [2]

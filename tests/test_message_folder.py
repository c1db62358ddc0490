import pytest
from pyspark.errors import StreamingQueryException

from runlens.cli import main
from runlens.schemas import MESSAGES_SCHEMA
from runlens.session import BATCH_BYTES_CONF
from runlens.streaming.message_folder import MessageFolderIngest
from tests.builders import message, values, write_rows
from tests.crashes import run_with_injected_crashes

_OVERSIZED_FIELDS = {"level": "l" * 33}


def _write_message_file(tmp_path, name: str, *messages: dict) -> None:
    (tmp_path / "messages").mkdir(exist_ok=True)
    write_rows(tmp_path / f"messages/{name}.parquet", MESSAGES_SCHEMA, list(messages))


def _collect_ingest_stats(ingest: MessageFolderIngest) -> list[tuple]:
    return sorted(map(tuple, ingest.account().collect()))


def test_each_run_ingests_new_files_exactly_once(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "1")
    ingest = MessageFolderIngest(session, f"{tmp_path}/raw")

    def run_ingest() -> None:
        ingest.run(f"{tmp_path}/messages", f"{tmp_path}/checkpoint")

    _write_message_file(
        tmp_path,
        "a",
        message(5, {}, _OVERSIZED_FIELDS),
        message(5, {}, _OVERSIZED_FIELDS),
    )
    _write_message_file(tmp_path, "b", message(6, body=None), message(7))
    # The last crash is injected after run 1 completes, so the restart is recorded as run 2 with no new data.
    run_with_injected_crashes(run_ingest, monkeypatch)
    _write_message_file(
        tmp_path, "c", message(1, {}), message(2, {}, None, partition=1)
    )
    run_ingest()
    assert _collect_ingest_stats(ingest) == [
        (1, 0, 4, 2, 2, 2, 7),
        (1, 1, 0, 0, 0, 0, None),
        (2, 0, 0, 0, 0, 2, 7),
        (2, 1, 0, 0, 0, 0, None),
        (3, 0, 1, 1, 0, 3, 7),
        (3, 1, 1, 1, 1, 1, 2),
    ]
    assert values(ingest.raw.appended(), "id", "run_no") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
    ]
    assert values(ingest.raw.rejects.read(), "sequence_no", "record_index") == [
        (2, 1),
        (5, 1),
        (5, 1),
        (6, None),
    ]


@pytest.mark.parametrize(
    ("way_out", "appended", "rejected"),
    [([], 3, 1), (["--stop-on-invalid", "--width", "level=33"], 4, 0)],
)
def test_stop_on_invalid_reports_resume_points_and_restarts_without_duplicates(
    spark, tmp_path, capsys, way_out, appended, rejected
):
    _write_message_file(
        tmp_path,
        "a",
        message(0, body=""),
        message(1, {}),
        message(2, {}, _OVERSIZED_FIELDS),
        message(3, {}, partition=1),
    )
    command = [
        "ingest",
        *(f"--{name}={tmp_path}/{name}" for name in ("messages", "raw", "checkpoint")),
    ]
    ingest = MessageFolderIngest(spark, f"{tmp_path}/raw")
    with pytest.raises(
        StreamingQueryException, match="record 1 of message 2 in partition 0"
    ):
        main([*command, "--stop-on-invalid"])
    assert "resume_sequence_no" in capsys.readouterr().out
    resume_points = values(
        ingest.resume_points.read(), "partition_id", "resume_sequence_no", "caused_stop"
    )
    assert (resume_points, values(ingest.raw.appended(), "sequence_no")) == (
        [(0, 2, True), (1, 3, False)],
        [1],
    )

    main([*command, *way_out])
    assert values(ingest.raw.read(), "id") == list(range(1, appended + 1))
    assert ingest.raw.rejects.read().count() == rejected + 1
    assert _collect_ingest_stats(ingest) == [
        (1, 0, 3, appended - 1, rejected, appended - 1, 2),
        (1, 1, 1, 1, 0, 1, 3),
    ]
    main(["runs", f"--raw={tmp_path}/raw"])
    assert "rows_stored" in capsys.readouterr().out

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from runlens.loads.raw import (
    append_records,
    append_deterministically,
    reprocess_rejects,
)
from runlens.loads.routing import export_tables, fan_out
from runlens.operators.constraints import find_constraint_violations
from runlens.operators.ingest import (
    MALFORMED_REASON,
    flatten_envelopes,
    validate_messages,
)
from runlens.plans.ingest import backfill_from_files, envelope_read_audit
from runlens.plans.streams import stream_ingest_raw
from runlens.schemas import (
    MESSAGES_SCHEMA,
    RAW_SCHEMA,
    RAW_WIDTHS,
    RECORD_SCHEMA,
    RECORD_POSITION_SCHEMA,
    WORKSPACE_LOGS_SCHEMA,
)
from runlens.session import pin
from runlens.sources.archive import Archive
from runlens.sources.broker import messages_from_kafka
from runlens.sources.dataset import Dataset
from runlens.sources.envelope_files import create_envelope_table, read_envelope_files
from runlens.sources.raw_table import RawTable
from runlens.sources.table import Table
from tests.builders import at, make_df, message, raw_row, values
from tests.comparison import assert_same_rows, get_expected_rows


def test_source_is_derived_from_provider_operation_or_resource(spark):
    records = [
        {"resourceProvider": "", "operationName": "a/b"},
        {"operationName": "a/b", "resourceId": "/providers/Ex.F"},
        {"OperationName": "plain"},
        {"operationName": "/x"},
        {"operationName": {"not": "a scalar"}, "resourceId": "/providers/Ex.F"},
        {"resourceId": "/other"},
    ]
    flattened_df = flatten_envelopes(
        make_df(spark, MESSAGES_SCHEMA, [message(1, *records)])
    )
    assert values(flattened_df, "record_index", "source") == list(
        enumerate(["", "a", "plain", "", "Ex.F", "unknown"])
    )


def test_flattens_array_elements_of_any_json_type(spark):
    flattened_df = flatten_envelopes(
        make_df(
            spark,
            MESSAGES_SCHEMA,
            [message(1, None, 7, [1], "ping", '{"level": 4}'), message(2)],
        )
    )
    assert values(flattened_df, "record_index", "payload_json", "level") == [
        (0, None, None),
        (1, "7", None),
        (2, "[1]", None),
        (3, "ping", None),
        (4, '{"level": 4}', "4"),
    ]


def test_length_constraints_count_code_points_and_trailing_spaces(spark):
    msg = message(
        1,
        {"resourceProvider": "🌙" * 32},
        {"resourceProvider": "s" * 32 + " ", "level": "l" * 40},
        None,
    )
    violations = find_constraint_violations(
        flatten_envelopes(make_df(spark, MESSAGES_SCHEMA, [msg, msg]))
    )
    assert values(
        violations, "record_index", "column_name", "rule", "actual_length", "max_length"
    ) == [
        (1, "level", "too_long", 40, 32),
        (1, "source", "too_long", 33, 32),
        (2, "payload_json", "not_null", None, None),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_deterministic_append_assigns_ids_in_arrival_order_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    duplicate_msg = message(9, {}, {}, enqueued_utc=at(1))
    messages_df = make_df(
        spark, MESSAGES_SCHEMA, [message(2, {}, None, {}), duplicate_msg, duplicate_msg]
    )
    pin_calls = []
    monkeypatch.setattr(
        "runlens.loads.raw.pin", lambda df: pin_calls.append(df) or pin(df)
    )
    raw = RawTable(
        spark,
        str(tmp_path),
        base=make_df(spark, RAW_SCHEMA, [raw_row(40, {})]),
        extra=RECORD_POSITION_SCHEMA,
    )
    for _ in range(2):
        append_deterministically(messages_df, raw, "load")
    assert len(pin_calls) == 1
    expected_positions = [
        (41, 9, 0),
        (42, 9, 0),
        (43, 9, 1),
        (44, 9, 1),
        (45, 2, 0),
        (46, 2, 2),
    ]
    assert (
        values(raw.appended(), "id", "sequence_no", "record_index")
        == expected_positions
    )
    assert raw.read().count() == 7
    assert values(raw.rejects.read(), "sequence_no", "record_index", "rejection") == [
        (2, 1, "payload_json not_null")
    ]


def test_id_sequence_continues_after_empty_load(spark, tmp_path):
    raw = RawTable(spark, str(tmp_path))
    for records in ([{}, {}], [], [{}]):
        append_records(
            validate_messages(make_df(spark, MESSAGES_SCHEMA, [message(1, *records)])),
            raw,
        )
    assert values(raw.read(), "id") == [1, 2, 3]


def test_reprocess_rejects_is_idempotent(spark, tmp_path):
    raw = RawTable(spark, str(tmp_path))
    messages = [
        message(1, {}, {"level": "l" * 33}, {"level": "l" * 99}),
        message(2, body='{"level": "cut'),
    ]
    append_records(validate_messages(make_df(spark, MESSAGES_SCHEMA, messages)), raw)
    for label in ("first", "first", "second"):
        reprocess_rejects(raw, {**RAW_WIDTHS, "level": 40}, label)
    assert values(raw.read(), "id", "level") == [(1, None), (2, "l" * 33)]
    assert values(raw.rejects.read(), "rejection") == [
        "level too_long",
        MALFORMED_REASON,
    ]


def test_backfill_quarantines_malformed_lines_and_invalid_records(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        '{"records": [{"level": "é"}, null]}',
        '{"records": [{"level": "cut"}, {',
        '[{"records": [{}]}]',
    ]
    (tmp_path / "files/day=1").mkdir(parents=True)
    (tmp_path / "files/a.json").write_text("\r\n".join(lines), encoding="utf-8")
    (tmp_path / "files/day=1/b.json").write_text(
        '{"records": [{"level": "b"}]}\n', encoding="utf-8"
    )

    loaded_df = backfill_from_files(
        spark, str(tmp_path / "files"), at(0), str(tmp_path / "raw")
    )
    assert loaded_df.columns == list(RAW_SCHEMA)
    assert values(loaded_df, "id", "ingest_utc") == [(1, at(0)), (2, at(0))]
    assert values(loaded_df, "level") == ["b", "é"]
    rejects_df = RawTable(spark, str(tmp_path / "raw")).rejects.read()
    assert values(
        rejects_df.where(F.col("file_path").endswith("a.json")), "content"
    ) == [None, lines[2], lines[1]]


def test_audit_persists_malformed_messages(spark, odd_dir, tmp_path):
    envelope_read_audit(spark, odd_dir, str(tmp_path))
    expected = [
        [row[name] for name in MESSAGES_SCHEMA]
        for row in get_expected_rows("opened_messages", odd_dir)
        if row["malformed"]
    ]
    assert_same_rows(
        Table(spark, str(tmp_path / "malformed"), MESSAGES_SCHEMA).read().collect(),
        expected,
    )


def test_stream_ingest_appends_every_valid_record_with_a_new_id(spark, odd_dir):
    start_time = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    appended_df = stream_ingest_raw(spark, odd_dir)
    expected = get_expected_rows("raw_append_with_ids", odd_dir)
    assert_same_rows(
        appended_df.select(*RECORD_SCHEMA).collect(),
        [[row[name] for name in RECORD_SCHEMA] for row in expected],
    )
    assert values(appended_df, "id") == sorted(row["id"] for row in expected)
    assert all(
        start_time <= time <= datetime.now(UTC).replace(tzinfo=None)
        for time in values(appended_df, "ingest_utc")
    )


def test_exported_envelopes_round_trip_to_original_records(spark, odd_dir, tmp_path):
    logs_df = Dataset(spark, odd_dir).workspace_logs()
    unreadable_table = Table(spark, str(tmp_path / "unreadable"), WORKSPACE_LOGS_SCHEMA)
    exported_df = export_tables(
        logs_df,
        create_envelope_table(spark, str(tmp_path / "hot")),
        unreadable_table,
        ["Audit"],
    )
    round_trip_df = flatten_envelopes(read_envelope_files(spark, str(tmp_path / "hot")))

    def normalize_json(texts: list[str]) -> list[str]:
        return sorted(json.dumps(json.loads(text)) for text in texts)

    assert (
        normalize_json(values(round_trip_df, "payload_json"))
        == normalize_json(values(exported_df, "record_json"))
        != []
    )
    assert (
        0
        < unreadable_table.read().count()
        == logs_df.where("table_name = 'Audit'").count() - exported_df.count()
    )


def test_fan_out_partitions_by_category_and_preserves_payloads(spark, tmp_path):
    categories = ["Jobs", "JOBS ", "a/b", "a_b", "", None, "uncategorized", "é" * 400]
    msg = message(
        1,
        *({"category": name} for name in categories),
        "two\nlines",
        '"quoted"',
        7,
        None
    )
    records_df = flatten_envelopes(make_df(spark, MESSAGES_SCHEMA, [msg]))
    archive = Archive(spark, str(tmp_path / "archive"))
    hot_path = create_envelope_table(spark, str(tmp_path / "hot"))
    fan_out(records_df, archive, hot_path)

    assert [archive.read_category(name).count() for name in categories] == [
        2,
        2,
        1,
        1,
        1,
        4,
        1,
        1,
    ]
    expected_payloads = values(
        records_df.dropna(subset=["payload_json"]), "payload_json"
    )
    assert (
        values(archive.read(), "payload_json")
        == values(flatten_envelopes(hot_path.read()), "payload_json")
        == expected_payloads
    )


def test_kafka_rows_map_to_messages_schema(spark):
    kafka_df = spark.sql(
        "SELECT 3 AS partition, 17L AS offset, TIMESTAMP '2024-01-07 10:00:00.25Z' AS timestamp, binary('{}') AS value"
    )
    messages_df = messages_from_kafka(kafka_df)
    assert dict(messages_df.dtypes) == MESSAGES_SCHEMA
    assert tuple(messages_df.first()) == (3, 17, at(0.25), "{}")

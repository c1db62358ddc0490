import base64
import hashlib
import re
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from runlens.llm import jobs
from runlens.llm.support import keys
from runlens.llm.warc import ContentArchive, extract_header_field
from runlens.llm.warc_files import read_warc_files, write_warc_files
from tests.crashes import run_with_injected_crashes
from tests.llm.corpus import with_conflicting_columns

_FETCHED_AT = datetime(2024, 5, 6, 7, 8, 9)
# Synthetic pages, including a URL that attempts header injection.
_PAGES = [
    (1, "http://a.example/", "<p>é</p>"),
    (7, "http://b.example/", "<p>é</p>"),
    (7, "http://b.example/", "<p>é</p>"),
    (None, "http://c.example/", "<p>é</p>"),
    (2, None, None),
    (-3, "http://d.example/a b\r\nWARC-Type: forged", ""),
    (
        4,
        "http://e.example/ü",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" + "long " * 100_000,
    ),
]


def _make_pages_df(spark, rows=_PAGES):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def _records(archive: ContentArchive) -> list[bytes]:
    return sorted(bytes(row.record) for row in archive.records().collect())


def test_highest_page_id_becomes_response_and_duplicates_become_revisits(
    spark, tmp_path
):
    with_conflicting_columns(_make_pages_df(spark), "payload").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    types_and_refs = [
        ("revisit", 7),
        ("response", None),
        ("revisit", 7),
        ("revisit", 7),
        ("response", None),
        ("revisit", 2),
    ]
    expected = Counter()
    for (page_id, _, html), type_and_ref in zip(
        _PAGES, [*types_and_refs, ("response", None)]
    ):
        payload = (html or "").encode()
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    assert (
        Counter(
            row[:5] for row in jobs.archived_records(spark, str(tmp_path)).collect()
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_records_are_valid_and_round_trip_through_warc_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 0)
    source_archive = ContentArchive(spark, f"{tmp_path}/first")
    target_archive = ContentArchive(spark, f"{tmp_path}/second")
    source_archive.add_pages(_make_pages_df(spark), _FETCHED_AT)
    binary_record = (
        b"WARC/1.0\r\nwarc-type:  resource\r\nX-Odd: \xff\r\ncontent-length: 256\r\n\r\n"
        + bytes(range(256))
    )
    source_archive.add_records(
        spark.createDataFrame([(binary_record,), (None,)], "record binary")
    )
    records = _records(source_archive)
    assert binary_record in records and len(set(records)) == len(_PAGES) + 1
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        assert int(re.search(rb"(?i)\ncontent-length: (\d+)", header)[1]) == len(block)

    write_warc_files(source_archive.records(), f"{tmp_path}/files")
    target_archive.add_records(read_warc_files(spark, f"{tmp_path}/files"))
    assert _records(target_archive) == records
    assert (
        source_archive.payloads.read().count()
        == target_archive.payloads.read().count()
        == 4
    )


def test_recrawl_stores_only_new_payloads_despite_repeated_crashes(
    spark, tmp_path, monkeypatch
):
    archive = ContentArchive(spark, str(tmp_path))
    archive.add_pages(_make_pages_df(spark, _PAGES[:1]), _FETCHED_AT)
    recrawl_df = _make_pages_df(spark, _PAGES[:6])
    run_with_injected_crashes(
        lambda: archive.add_pages(
            recrawl_df, _FETCHED_AT, min_revisit_bytes=1, label="again"
        ),
        monkeypatch,
    )
    assert sorted(bytes(row.payload) for row in archive.payloads.read().collect()) == [
        b"",
        "<p>é</p>".encode(),
    ]
    type_counts = Counter(
        record_type
        for (record_type,) in archive.records()
        .select(extract_header_field("head", "WARC-Type"))
        .collect()
    )
    assert type_counts == {"response": 4, "revisit": 3}


def test_read_fails_on_corrupted_payload(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path))
    archive.add_pages(_make_pages_df(spark, _PAGES[:1]), _FETCHED_AT)
    # Simulate corruption by storing a different payload under the same key.
    corrupted_table = pa.table(
        {"key": [bytes(archive.payloads.read().first().key)], "payload": [b"other"]}
    )
    archive.payloads.replace(spark.createDataFrame(corrupted_table))
    with pytest.raises(Exception, match="missing or damaged"):
        archive.records().collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    pq.write_table(_make_pages_df(spark, []).toArrow(), tmp_path / "pages.parquet")
    assert jobs.archived_records(spark, str(tmp_path)).collect() == []

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from runlens.schemas import RAW_SCHEMA
from runlens.sources.expiring_table import ExpiringTable
from runlens.sources.folders import Folder
from runlens.sources.raw_table import RawTable
from runlens.sources.table import KeyedTable, Table
from tests.builders import at, make_df, raw_row, values

_KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}
_SECONDS_PER_DAY = 86400


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = Table(spark, str(tmp_path), _KEY_VALUE_SCHEMA)
    assert dict(table.read().dtypes) == _KEY_VALUE_SCHEMA
    for label, value in [("batch-11", 1), ("batch-11", 2), ("11", 3), ("batch-1", 4)]:
        table.append(make_df(spark, _KEY_VALUE_SCHEMA, [("k", value)]), label)
    assert values(table.read(), "value") == [1, 3, 4]
    assert values(table.read("11"), "value") == [3]


def test_append_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Table(spark, str(tmp_path), _KEY_VALUE_SCHEMA).append(
            make_df(spark, _KEY_VALUE_SCHEMA, []), "../elsewhere"
        )


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path), _KEY_VALUE_SCHEMA)
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "'k' AS key", "if(id < 7, id, raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, "load")
    assert table.read().isEmpty()
    table.append(make_df(spark, _KEY_VALUE_SCHEMA, [("k", 1)]), "load")
    assert values(table.read(), "value") == [1]


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path), _KEY_VALUE_SCHEMA)
    table.append(make_df(spark, _KEY_VALUE_SCHEMA, [("k", 1)]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.lit(2)))
    table.append(make_df(spark, _KEY_VALUE_SCHEMA, [("k", 3)]))
    assert (values(snapshot_df, "value"), values(table.read(), "value")) == (
        [1],
        [2, 3],
    )


@pytest.mark.parametrize("compact_every", [2, 32])
def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path, compact_every):
    table = KeyedTable(spark, str(tmp_path), _KEY_VALUE_SCHEMA, ["key"], compact_every)
    batches = [
        ({"a": 1, None: 1, "b": 1}, []),
        ({"a": 2}, ["b"]),
        ({None: 3}, ["a"]),
        ({"b": 4}, ["absent"]),
        ({}, [None]),
    ]
    expected = {}
    for upserts, deleted_keys in batches:
        deletes_df = make_df(spark, {"key": "string"}, [(key,) for key in deleted_keys])
        table.upsert(
            make_df(spark, _KEY_VALUE_SCHEMA, list(upserts.items())), remove=deletes_df
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )
        null_key_df = table.read(among=make_df(spark, {"key": "string"}, [(None,)]))
        assert dict(null_key_df.collect()) == {
            key: value for key, value in expected.items() if key is None
        }


def test_raw_read_prunes_partitions_by_category_and_date(spark, tmp_path):
    categories = ["ActivityRuns", "ACTIVITYRUNS ", "Audit", "audit/2", None]
    event_times = [at(0), at(_SECONDS_PER_DAY), at(9 * _SECONDS_PER_DAY), None]
    combinations = [
        (category, event_time) for category in categories for event_time in event_times
    ]
    raw_table = RawTable(spark, str(tmp_path))
    raw_table.append(
        make_df(
            spark,
            RAW_SCHEMA,
            [
                raw_row(n, {}, category=c, event_time_utc=t)
                for n, (c, t) in enumerate(combinations)
            ],
        )
    )
    assert values(raw_table.read(["audit"]), "id") == [8, 9, 10, 11]

    # Corrupt the files in partitions that must be pruned, so that reading them fails the test.
    for path in tmp_path.rglob("*.parquet"):
        if "activityruns" not in str(path) or "2024-01-0" not in str(path):
            path.write_bytes(b"spoiled")
    assert values(
        raw_table.read(["ActivityRuns"], at(0), at(_SECONDS_PER_DAY)), "id"
    ) == [0, 4]


def test_expire_rewrites_only_cutoff_date_partition(spark, tmp_path):
    schema = {"time": "timestamp_ntz"}
    table = ExpiringTable(spark, str(tmp_path), schema, "time")
    table.append(
        make_df(
            spark,
            schema,
            [
                (at(second),)
                for second in (
                    -_SECONDS_PER_DAY,
                    -1,
                    0,
                    0,
                    _SECONDS_PER_DAY,
                    99 * _SECONDS_PER_DAY,
                )
            ],
        )
    )
    for _ in range(2):
        table.expire(timedelta(days=7), now=at(7 * _SECONDS_PER_DAY))
        assert values(table.read(), "time") == [
            at(0),
            at(0),
            at(_SECONDS_PER_DAY),
            at(99 * _SECONDS_PER_DAY),
        ]
        assert (
            sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
            == 4
        )
    assert len(list(tmp_path.glob("commit=*"))) == 2

    table.append(make_df(spark, schema, [(at(-_SECONDS_PER_DAY),)]))
    table.expire(timedelta(days=30), now=at(7 * _SECONDS_PER_DAY))
    assert table.read().count() == 5
    table.expire(timedelta(days=1), now=at(7 * _SECONDS_PER_DAY))
    assert values(table.read(), "time") == [at(99 * _SECONDS_PER_DAY)]


def test_expire_soft_deletes_files_written_by_another_run(spark, tmp_path):
    schema = {"time": "timestamp_ntz"}
    ExpiringTable(spark, str(tmp_path), schema, "time").append(
        make_df(spark, schema, [(at(-_SECONDS_PER_DAY),), (at(_SECONDS_PER_DAY),)])
    )
    table = ExpiringTable(spark, str(tmp_path), schema, "time")
    table.expire(timedelta(), now=at(0))
    assert values(table.read(), "time") == [at(_SECONDS_PER_DAY)]
    assert [
        Path(folder).name for folder in table.expired_folders() if Path(folder).exists()
    ] == ["day=2024-01-06"]


def test_lookup_and_upsert_prune_buckets_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), _KEY_VALUE_SCHEMA, ["key"])
    table.upsert(
        make_df(
            spark, _KEY_VALUE_SCHEMA, [(str(number), number) for number in range(50)]
        )
    )
    # Corrupt the files in buckets that must be pruned, so that reading them fails the test.
    other_bucket_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if "7" not in pq.ParquetFile(path).read()["key"].to_pylist()
    ]
    for path in other_bucket_files:
        path.write_bytes(b"spoiled")
    keys_df = make_df(spark, {"key": "string"}, [("7",)])
    table.upsert(table.read(among=keys_df).withColumn("value", -F.col("value")))
    assert other_bucket_files and values(table.read(among=keys_df), "value") == [-7]


def test_read_skips_files_superseded_by_compaction(spark, tmp_path):
    raw_table = RawTable(spark, str(tmp_path), extra={"feed": "string"})
    for row_id in (1, 2, 3):
        raw_table.append(
            make_df(spark, {**RAW_SCHEMA, "feed": "string"}, [raw_row(row_id, {})])
        )
    with pytest.raises(ValueError, match="feed"):
        RawTable(spark, str(tmp_path)).compact()
    pre_compaction_files = list(tmp_path.rglob("*.parquet"))
    raw_table.compact()
    # Corrupt the superseded files, so that reading them fails the test.
    for path in pre_compaction_files:
        path.write_bytes(b"spoiled")
    assert (
        values(raw_table.read(), "id"),
        len(raw_table.read().inputFiles()),
        raw_table.last_id(),
    ) == ([1, 2, 3], 1, 3)


def test_temporary_folder_is_deleted_on_error(spark):
    with pytest.raises(KeyError), Folder.temporary(spark, "test") as folder:
        parent, _, name = folder.path.rpartition("/")
        assert list(Folder(spark, parent).names_descending(name)) == [name]
        raise KeyError
    assert list(Folder(spark, parent).names_descending(name)) == []

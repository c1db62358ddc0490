import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from runlens.llm import jobs
from runlens.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)


def _assert_balanced_and_gapless(rows: list, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def _make_numbered_documents(spark, count: int):
    return spark.range(count).selectExpr("id AS doc_id", "'same text' AS text")


def _collect_ordered_doc_ids(sharded_df) -> list[int]:
    return [
        row.doc_id
        for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    ]


def test_sample_documents_round_trip_through_shards(spark, sample_dir):
    rows = jobs.shard_slots(spark, sample_dir).collect()
    texts = [
        (row.doc_id, row.text.encode())
        for row in jobs.read_table(spark, sample_dir, "documents").collect()
    ]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    _assert_balanced_and_gapless(rows, 24)


def test_order_is_pseudorandom_and_depends_only_on_content_and_seed(spark):
    docs_df = _make_numbered_documents(spark, 3000)
    order = _collect_ordered_doc_ids(
        shuffle_into_shards(docs_df, 7, bucket_bytes=100_000)
    )
    assert sorted(order) == list(range(3000))
    assert abs(np.corrcoef(order, range(3000))[0, 1]) < 0.08
    assert abs((np.diff(order) > 0).mean() - 0.5) < 0.03
    assert order == _collect_ordered_doc_ids(
        shuffle_into_shards(docs_df.repartition(5), 7, bucket_bytes=100_000)
    )
    assert (
        abs(
            np.corrcoef(
                order,
                _collect_ordered_doc_ids(shuffle_into_shards(docs_df, 7, 1, 100_000)),
            )[0, 1]
        )
        < 0.08
    )


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    rows = shuffle_into_shards(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS), "slot"),
        24,
        bucket_bytes=100_000,
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(EDGE_CASE_DOCUMENTS)
    _assert_balanced_and_gapless(rows, 24)
    assert_conflicting_columns_preserved(rows)


def test_heavily_duplicated_row_does_not_skew_buckets(spark):
    docs_df = _make_numbered_documents(spark, 30_000).withColumn(
        "doc_id", F.least("doc_id", F.lit(5000))
    )
    sharded_df = shuffle_into_shards(docs_df, 3, bucket_bytes=1_000_000)
    partition_sizes = [
        row["count"]
        for row in sharded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 30_000
        and len(partition_sizes) == 8
        and max(partition_sizes) < 1.2 * min(partition_sizes)
    )


def test_writes_shard_files_in_slot_order_without_python_udfs(spark, tmp_path, capsys):
    sharded_df = shuffle_into_shards(
        _make_numbered_documents(spark, 1000), 2, bucket_bytes=50_000
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    files = sorted((tmp_path / "shards/shard=1").glob("*.parquet"))
    assert [
        slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(500))
    sharded_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(
            shuffle_into_shards(make_documents_df(spark, []), 3), f"{tmp_path}/shards"
        ).collect()
        == []
    )

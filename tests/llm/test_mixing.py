from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from runlens.llm import jobs
from runlens.llm.mixing import (
    Mixture,
    BlockSchedule,
    compute_capped_targets,
    permute_indexes,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
    words,
)


def _assert_targets_are_met(usage: list) -> None:
    sampled_by_source = Counter()
    size_by_source = Counter()
    for row in usage:
        assert 0 <= row.taken <= 2 * row.size
        sampled_by_source[row.source] += row.taken
        size_by_source[row.source] += row.size
    assert all(
        (row.source_size, round(row.target))
        == (size_by_source[row.source], sampled_by_source[row.source])
        for row in usage
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    assert compute_capped_targets([10, 100, 290], [5, 2, 1], 1.5, 2) == [20, 200, 380]
    assert compute_capped_targets(
        [100, 100, 100, 0], [5, 2, 1, 5], 1.5, 2
    ) == pytest.approx([200, 500 / 3, 250 / 3, 0])
    assert compute_capped_targets([10, 10], [1, 0], 3, 2) == [20, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_different_keys_produce_uncorrelated_permutations(size):
    perm_a, perm_b = (
        permute_indexes(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 2)
    )
    assert sorted(perm_a) == sorted(perm_b) == list(range(size))
    assert (
        size < 1000
        or np.abs(np.corrcoef([perm_a, perm_b, np.arange(size)]) - np.eye(3)).max()
        < 0.12
    )


def test_shard_composition_is_random_and_quotas_are_exact():
    schedule = BlockSchedule(
        np.array([100_003, 50_000, 7, 0]),
        np.array([200_006, 70_001, 10, 0]),
        10,
        100,
        seed=3,
    )
    slots = pa.Table.from_batches(
        batch for task in range(schedule.tasks) for batch in schedule.slots(task)
    ).to_pandas()
    assert slots.groupby("stream").words.sum().tolist() == [200_006, 70_001, 10]
    assert not slots.duplicated(["stream", "epoch", "block"]).any()
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in slots.groupby("shard")
    )
    assert slots.groupby("shard").size().between(98, 101).all()
    counts = slots[slots.stream == 1].groupby("shard").size()
    assert counts.var() == pytest.approx(100 * 0.26 * 0.74, rel=0.4)


def test_sample_meets_targets_regardless_of_partitioning(spark, sample_dir):
    usage = sorted(jobs.mixed_words(spark, sample_dir).collect())
    docs = jobs.read_table(spark, sample_dir, "documents")
    assert [row[:2] for row in usage] == sorted(
        (row.doc_id, len(words(row.text))) for row in docs.collect()
    )
    targets = {row.source: row.target for row in usage}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in usage))
    _assert_targets_are_met(usage)
    assert usage == sorted(
        jobs.build_source_mixture(docs.repartition(5)).usage().collect()
    )


@pytest.mark.usefixtures("as_if_large")
def test_blocks_and_passages_contain_same_words_for_edge_case_documents(spark):
    mixture = Mixture(
        with_conflicting_columns(
            make_documents_df(spark, EDGE_CASE_DOCUMENTS), "start"
        ),
        (5, 2, 1),
        1.5,
        block_words=500,
        shard_blocks=4,
    )
    usage, blocks, passages = (
        df.collect() for df in (mixture.usage(), mixture.blocks(), mixture.passages())
    )
    assert len(usage) == len(EDGE_CASE_DOCUMENTS)
    _assert_targets_are_met(usage)
    block_word_counts = Counter(word for block in blocks for word in block.words)
    assert block_word_counts == Counter(
        word for passage in passages for word in words(passage.text)
    )
    assert block_word_counts.total() == sum(row.taken for row in usage)
    assert (
        max(
            Counter(
                block.source for block in blocks if len(block.words) != 500
            ).values()
        )
        <= 3
    )
    assert all(
        any(
            row[0] == passage.doc_id and passage.text in row[1]
            for row in EDGE_CASE_DOCUMENTS
        )
        for passage in passages
    )
    assert_conflicting_columns_preserved(passages)


def test_weights_map_to_sources_in_code_point_order_nulls_last_or_by_name(spark):
    docs = make_documents_df(
        spark,
        [
            (doc_id, "word " * 100, None, source)
            for doc_id, source in enumerate(["Z", "a", "é", None])
        ],
    )
    assert [
        row.target for row in sorted(Mixture(docs, (4, 3, 2, 1)).usage().collect())
    ] == [160, 120, 80, 40]
    assert [
        row.taken
        for row in sorted(Mixture(docs, {"a": 1, None: 3}, 0.5).usage().collect())
    ] == [0, 50, 0, 150]


def test_empty_input_produces_empty_mixture(spark):
    mixture = jobs.build_source_mixture(make_documents_df(spark, []))
    assert mixture.usage().collect() == mixture.spans().collect() == []

import gc
import math
import struct
import sys
import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from runlens.llm import jobs
from runlens.llm.packing import OpenSequences, assemble_sequences, pack_pieces
from runlens.llm.support.words import WordCache
from runlens.llm.support.workers import resolve_tokenizer_path
from runlens.llm.tokens import tokenize_into_pieces
from runlens.session import pin
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)


def _pieces(rows, tokenizer_name: str, max_length: int) -> Counter:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    pieces = Counter()
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), max_length):
            chunk = token_ids[start : start + max_length]
            pieces[
                doc_id,
                start // max_length,
                start,
                len(chunk),
                struct.pack(f"<{len(chunk)}I", *chunk),
            ] += 1
    return pieces


def _assert_gapless(packed_rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS), "ids"),
        resolve_tokenizer_path(name),
        100,
        1,
    )
    assert Counter(
        (*row[:4], bytes(row.ids)) for row in pieces_df.collect()
    ) == _pieces(EDGE_CASE_DOCUMENTS, name, 100)


def test_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps: list[int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    rng, sequences, gaps = Random(1), OpenSequences(20), []
    for length in rng.choices([2, 3, 7, 11, 12, 15, 20], k=400):
        candidates = [
            [*gaps[:index], gap - length, *gaps[index + 1 :]]
            for index, gap in enumerate(gaps)
            if gap >= length
        ]
        sequence_id, offset = sequences.place(length)
        assert (sequence_id < len(gaps)) == bool(candidates)
        gaps += [20] * (sequence_id == len(gaps))
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert sum_of_squares(gaps) == min(map(sum_of_squares, candidates or [gaps]))


def test_sample_packing_is_near_optimal(spark, sample_dir):
    packed_rows = jobs.packed_pieces(spark, sample_dir).collect()
    expected = _pieces(
        jobs.read_table(spark, sample_dir, "documents").collect(),
        "word_bpe_49k.json",
        4096,
    )
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        _assert_gapless(packed_rows, 4096)
        <= math.ceil(sum(row.length for row in packed_rows) / 4096) + 1
    )


def test_multi_task_packing_handles_duplicate_and_null_ids_and_preserves_columns(spark):
    pieces_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, 7) AS doc_id", "1 + id * id % 61 AS length"
    )
    packed_rows = pack_pieces(
        with_conflicting_columns(pieces_df, "offset"), 128, pieces_per_task=500
    ).collect()
    assert len(packed_rows) == 3000
    assert (
        _assert_gapless(packed_rows, 128)
        <= 1.02 * sum(row.length for row in packed_rows) / 128
    )
    assert_conflicting_columns_preserved(packed_rows)


def test_assembled_sequences_contain_pieces_at_assigned_offsets(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, EDGE_CASE_DOCUMENTS[:7]),
            resolve_tokenizer_path("word_bpe_49k.json"),
            90,
            1,
        ),
        90,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_packing_preserves_token_ids_without_sending_them_to_python_workers(
    spark, monkeypatch
):
    pieces_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, NULL, 7) AS doc_id",
        "1 + id % 61 AS length",
        "binary(repeat(lpad(id % 450, 4), length)) AS ids",
    )
    pieces_df, sent_dtypes, original_map_in_arrow = (
        pieces_df.union(pieces_df),
        [],
        type(pieces_df).mapInArrow,
    )

    def spy_map_in_arrow(df, *args):
        sent_dtypes.extend(dtype for _, dtype in df.dtypes)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(pieces_df), "mapInArrow", spy_map_in_arrow)
    packed_rows = pack_pieces(pieces_df, 128, pieces_per_task=500).collect()
    assert Counter(row[:3] for row in packed_rows) == Counter(
        map(tuple, pieces_df.collect())
    )
    _assert_gapless(packed_rows, 128)
    assert set(sent_dtypes) == {"int", "bigint"}


def test_workers_release_word_cache_after_tokenization(spark):
    def count_word_caches(batches):
        for _ in batches:
            yield pa.record_batch(
                {"memos": [sum(type(obj) is WordCache for obj in gc.get_objects())]}
            )

    docs = spark.range(24, numPartitions=24).selectExpr(
        "id AS doc_id", "'a few words' AS text"
    )
    cache_counts_df = pin(jobs.tokenize_documents(docs)).mapInArrow(
        count_word_caches, "memos bigint"
    )
    assert [row.memos for row in cache_counts_df.collect()] == [0] * 24


def test_empty_input_produces_no_pieces_and_oversized_piece_raises(spark):
    assert jobs.build_packing_plan(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 9), (2, None), (3, 8)], "doc_id int, length int"
            ),
            8,
        )


def test_full_word_cache_evicts_later_words_and_returns_correct_values():
    cache_misses = []
    cache = WordCache(
        lambda words: [cache_misses.append(word) or word.encode() for word in words],
        budget=5000,
    )
    for start in range(0, 300, 20):
        words = ["the", *map(str, range(start, start + 20))]
        assert cache.look_up(pa.array(words)) == [word.encode() for word in words]
    cache.look_up(pa.array(["100"]))
    assert (cache_misses.count("the"), cache_misses.count("100")) == (1, 2)


def test_word_cache_does_not_retain_python_object_per_word():
    miss_counts = []
    cache = WordCache(
        lambda words: miss_counts.append(len(words))
        or [word.encode() + b"\0" for word in words]
    )
    words = pa.array([f"wörd{index}" for index in range(50_000)])
    cache.look_up(words[:10])
    blocks_before = sys.getallocatedblocks()
    for batch in (
        *(words[start : start + 10] for start in range(300)),
        words,
        words[::-1],
        words[:0],
    ):
        assert cache.look_up(batch) == [
            word.encode() + b"\0" for word in batch.to_pylist()
        ]
    assert sum(miss_counts) == len(words)
    assert sys.getallocatedblocks() - blocks_before < 5000

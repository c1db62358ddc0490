"""Tests for toxicity scoring. All insults are invented words."""

import tracemalloc
import zlib
from random import Random
from statistics import fmean

import pyarrow as pa
import pytest

from runlens.llm import jobs
from runlens.llm.toxicity import _count_terms, score_toxicity, train_toxicity_model
from runlens.llm.toxicity_features import Lexicon, extract_dense_features
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)


def _generate_toxic_text(
    seed: int, insults=("blorpid", "blorpish", "gnawfix"), length: int = 120
) -> str:
    rng = Random(seed)
    tokens = words(generate_text(seed, length))
    for position in rng.sample(range(length), length // 25):
        tokens[position] = rng.choice(insults)
    return " ".join(tokens)


def _make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            _generate_toxic_text(doc_id) if doc_id % 4 == 0 else generate_text(doc_id),
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
        *((row[0], 0) for row in EDGE_CASE_DOCUMENTS),
    ]
    return train_toxicity_model(
        with_conflicting_columns(make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)),
        _make_labels_df(spark, labels),
        trees=4,
    )


def test_dense_features_match_hand_computed_values():
    texts = [
        "You, BL0RPID! b.l.o.r.p.i.d gnaaaawfix",
        "",
        "blorpish " + "x " * 200 + "blorp you",
    ]
    features = extract_dense_features(pa.array(texts), Lexicon(["blorp"], ["gnawfix "]))
    expected = {
        "words": [4, 0, 203],
        "certain_hits": [2, 0, 2],
        "lexicon_density": [750, 0, 2000 / 203],
        "hits_in_densest_passage": [3, 0, 1],
        "hits_near_second_person": [3, 0, 1],
        "obfuscated_hits": [3, 0, 0],
        "shouted_word_rate": [250, 0, 0],
        "capital_rate": [7000 / 38, 0, 0],
        "exclamation_rate": [1000 / 38, 0, 0],
        "punctuation_rate": [8000 / 38, 0, 0],
    }
    for name, values in expected.items():
        assert features[name] == pytest.approx(values), name


def test_flags_unseen_obfuscated_and_inflected_insults_but_not_edge_case_rows(
    spark, model
):
    toxic_texts = [
        _generate_toxic_text(1000),
        _generate_toxic_text(1001, ["BL0RP1D!", "g.n.a.w.f.i.x"]),
        _generate_toxic_text(1002, ["blorpiest"]),
    ]
    toxic_texts.append(_generate_toxic_text(3, length=9000))
    rows = [
        *((1, text) for text in toxic_texts),
        *((0, generate_text(seed)) for seed in range(2000, 2050)),
        *EDGE_CASE_DOCUMENTS,
    ]
    scored_rows = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows), "score"), model
    ).collect()
    assert [row.predicted for row in scored_rows] == [int(row[0] == 1) for row in rows]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert_conflicting_columns_preserved(scored_rows)
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
    assert (
        score_toxicity(make_documents_df(spark, [(1, None)]), model).first().predicted
        == 0
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, _make_labels_df(spark, labels))
    )
    assert [row[-2:] for row in scored_df.collect()] == [(score, score)] * 2


def test_held_out_recall_precision_and_brier_score_meet_thresholds(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    rows = (
        jobs.toxicity_scores(spark, data_dir)
        .join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert fmean(row.predicted for row in held_out_rows if row.toxic) > 0.88
    assert fmean(row.toxic for row in held_out_rows if row.predicted) > 0.97
    assert fmean((row.score - row.toxic) ** 2 for row in held_out_rows) < 0.015


def test_counts_each_term_once_per_document_with_bounded_memory():
    texts = [" ".join(f"word{i % 100}" for i in range(1000))] * 250
    examples = pa.record_batch(
        {"fold": [0, 1, 2, 3, 4] * 50, "label": [0, 1] * 125, "text": texts}
    )
    tracemalloc.start()
    try:
        (counts,) = _count_terms(iter([examples]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected_terms = {
        f"word{i} "[:length] for i in range(100) for length in range(4, 9)
    }
    assert sorted(zip(*counts.to_pydict().values())) == [
        (term, [25] * 10) for term in sorted(expected_terms)
    ]
    assert peak_bytes < 5 * examples.nbytes

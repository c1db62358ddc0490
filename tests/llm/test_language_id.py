import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from runlens.llm import jobs
from runlens.llm.language_id import (
    Lattice,
    Vocabulary,
    identify_languages,
    train_language_model,
)
from runlens.llm.support.workers import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

_PIECES = [
    b" ",
    b"a",
    b"b",
    b"\xc3",
    b"\xa9",
    b" a",
    b"ab",
    b"aba",
    b" abab",
    b"\xc3\xa9",
    b"bbbb",
]


def _enumerate_segmentations(text: bytes) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(_PIECES)
        if text.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in _enumerate_segmentations(text[len(piece) :])
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )


def test_lattice_probabilities_and_expected_counts_match_brute_force():
    vocabulary = Vocabulary.of(_PIECES)
    words = ["a", "ababab", "béab", "bbbbbb"]
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(vocabulary.size), 2).T
    lattice = Lattice(words, vocabulary)
    expected_counts = np.zeros(vocabulary.size)
    for count, (word, log_probs) in enumerate(
        zip(words, lattice.log_probabilities(np.log(piece_probs))), 1
    ):
        segmentations = _enumerate_segmentations(f" {word}".encode())
        weights = np.array(
            [piece_probs[segmentation].prod(axis=0) for segmentation in segmentations]
        )
        assert log_probs == pytest.approx(np.log(weights.sum(axis=0)))
        for segmentation, weight in zip(segmentations, weights[:, 0]):
            np.add.at(
                expected_counts, segmentation, count * weight / weights[:, 0].sum()
            )
    assert lattice.expected_counts(
        np.log(piece_probs[:, 0]), np.arange(1, 5)
    ) == pytest.approx(expected_counts)


def test_predicts_language_of_held_out_documents(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    docs = jobs.read_table(spark, data_dir, "documents")
    rows = jobs.predicted_languages(spark, data_dir).join(docs, "doc_id").collect()
    assert fmean(row.lang_pred == row.lang for row in rows if row.held_out) > 0.98
    assert all(0.25 <= row.score <= 1 for row in rows)


def test_handles_edge_case_texts_and_does_not_truncate_long_ones(spark, vocabulary):
    examples = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for doc_id in range(40)
        for lang in ("aa", "bb")
    ]
    model = train_language_model(
        with_conflicting_columns(
            make_documents_df(spark, examples + EDGE_CASE_DOCUMENTS[:7])
        ),
        vocabulary,
        20,
    )
    assert model.languages == ["aa", "bb"]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "12 + 3 ́"),
        (2, generate_text(1, 5000) + generate_text(2, 20_000, "bb")),
    ]
    predictions = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows), "score"), model
    ).collect()
    expected = ["und", "und", "und", "aa", "aa", "aa", "bb", "aa", "und", "bb"]
    assert [
        row.lang_pred for row in predictions if row.doc_id not in (-9008, 9009)
    ] == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )
    assert Counter(row.lang_pred for row in predictions)["und"] == 4
    assert_conflicting_columns_preserved(predictions)


def test_training_ignores_duplicates_and_null_texts(spark, vocabulary):
    examples = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for doc_id in range(40)
        for lang in ("aa", "bb")
    ]
    noisy_examples = examples + 3000 * [
        examples[0],
        (None, None, "bb"),
        (None, None, "cc"),
    ]
    baseline_model, model = (
        train_language_model(make_documents_df(spark, rows), vocabulary, 20, 1)
        for rows in (examples, noisy_examples)
    )
    assert np.allclose(model.log_pieces[:, :2], baseline_model.log_pieces)
    assert model.languages == ["aa", "bb"]


def test_ties_pick_first_language_and_untrained_model_predicts_undetermined(
    spark, vocabulary
):
    docs = make_documents_df(spark, [(1, "same", "b"), (2, "same", "a")])
    prediction = identify_languages(
        docs, train_language_model(docs, vocabulary, iterations=1)
    ).first()
    assert prediction.lang_pred == "a" and math.isclose(prediction.score, 0.5)
    untrained_model = train_language_model(make_documents_df(spark, []), vocabulary)
    assert identify_languages(docs, untrained_model).first()[-2:] == ("und", 0)
    assert (
        identify_languages(make_documents_df(spark, []), untrained_model).collect()
        == []
    )

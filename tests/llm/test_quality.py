import math
import re
from collections import Counter

import pytest

from runlens.llm import jobs
from runlens.llm.quality import (
    COUNT_COLUMNS,
    LanguageReference,
    QualityRules,
    evaluate_quality,
    fit_language_references,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)


def _counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def _jensen_shannon_distance(counts: list[int], reference_shares: list[float]) -> float:
    shares = [count / sum(counts) for count in counts]
    pairs = [*zip(shares, reference_shares), *zip(reference_shares, shares)]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (doc_id, generate_text(doc_id, 300, lang), lang)
        for doc_id in range(30)
        for lang in ("aa", "bb")
    ]
    return fit_language_references(
        with_conflicting_columns(make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS))
    )


def test_counts_match_python_implementation_on_edge_cases(spark, references):
    texts = ["a", "a a", "a a a", "a a a a", "a b c x a b c", "ab c d a bc d"]
    texts += ["a\n \na\n \na\r\n\n<|>\n<|>", "a b " * 9000]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]),
        "kept",
        "n_words",
    )
    results = evaluate_quality(docs_df, references).collect()
    assert len(results) == len(EDGE_CASE_DOCUMENTS) + len(texts)
    for row in results:
        assert (*(row[name] for name in COUNT_COLUMNS), row.base_failed) == _counts(
            row.text
        )
        assert row.kept is False if row.base_failed else row.kept is True
    assert_conflicting_columns_preserved(results)


def test_distances_match_jensen_shannon_definition(spark):
    reference = LanguageReference(
        "aa", [0.2, 0.7, 0.05, 0.05, 0.0, 0.0], ["the", "of"], [0.25, 0.25, 0.5]
    )
    row = evaluate_quality(
        make_documents_df(spark, [(1, "the Cat, 7! the #ö " * 20, "aa")]), [reference]
    ).first()
    assert row.character_distance == pytest.approx(
        _jensen_shannon_distance([5, 9, 1, 2, 1, 1], reference.class_shares)
    )
    assert row.word_distance == pytest.approx(
        _jensen_shannon_distance([2, 0, 3], reference.word_shares)
    )


def test_rejects_low_quality_text_and_keeps_prose_regardless_of_language_tag(
    spark, references
):
    assert [ref.lang for ref in references] == ["aa", "bb"]
    common_words = {word for ref in references for word in ref.common_words}
    # The low-quality texts are synthetic.
    keywords = " ".join(
        word for word in words(generate_text(1, 400)) if word not in common_words
    )
    low_quality_texts = [
        generate_text(2).upper(),
        " | ".join(words(generate_text(3))),
        "$$$ ".join(words(generate_text(4))),
        keywords,
    ]
    clean_rows = [
        (generate_text(100 + n, 50 + n, "bb"), lang)
        for n in range(60)
        for lang in ("aa", "bb", None)
    ]
    rows = [(0, text, "aa") for text in low_quality_texts] + [
        (1, *row) for row in [*clean_rows, (keywords, "no reference")]
    ]
    results = (
        evaluate_quality(make_documents_df(spark, rows), references)
        .drop("text")
        .collect()
    )
    assert [row for row in results if row.kept != bool(row.doc_id)] == []


def test_rejects_keyword_lists_of_any_length(spark, sample_root):
    docs_df = jobs.read_table(spark, str(sample_root / "sf0.01"), "documents")
    references = fit_language_references(docs_df)
    reference = references[0]
    common_words = {word for ref in references for word in ref.common_words}
    language_words = (
        word
        for doc in docs_df.collect()
        if doc.lang == reference.lang
        for word in words(doc.text)
    )
    rare_words = [
        word
        for word in dict.fromkeys(language_words)
        if word.isalpha() and word.islower() and word not in common_words
    ]

    # Synthetic keyword lists, with either no common words or one common word in every fifty.
    rare_only_lists = [rare_words[:length] for length in (50, 60, 100, 200, 2000)]
    mixed_lists = [
        [
            word if n % 50 else reference.common_words[n // 50 % 8]
            for n, word in enumerate(keywords, 1)
        ]
        for keywords in rare_only_lists
    ]
    rows = [
        (len(keywords), " ".join(keywords), lang)
        for keywords in rare_only_lists + mixed_lists[1:]
        for lang in (reference.lang, None)
    ]
    results = evaluate_quality(
        make_documents_df(spark, rows),
        references,
        QualityRules(max_character_distance=1),
    ).collect()
    assert not any(row.base_failed for row in results)
    assert [row.doc_id for row in results if row.kept] == []


def test_sample_verdicts_match_labels_without_python_udfs_or_shuffles(
    spark, sample_root, capsys
):
    data_dir = str(sample_root / "sf0.01")
    verdicts_df = jobs.quality_verdicts(spark, data_dir)
    verdicts_df.where("kept").explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
    verdicts_by_id = {row.doc_id: row for row in verdicts_df.collect()}
    docs, labels = (
        jobs.read_table(spark, data_dir, table).collect()
        for table in ("documents", "labels")
    )
    assert all(verdicts_by_id[doc.doc_id][1:7] == _counts(doc.text) for doc in docs)
    labels = [label for label in labels if not verdicts_by_id[label.doc_id].base_failed]
    confusion_matrix = Counter(
        (label.quality, verdicts_by_id[label.doc_id].kept) for label in labels
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
    )


def test_empty_input_yields_no_references_and_only_base_rules_apply(spark):
    assert fit_language_references(make_documents_df(spark, [])) == []
    assert evaluate_quality(make_documents_df(spark, []), []).collect() == []
    assert (
        evaluate_quality(make_documents_df(spark, [(1, generate_text(1).upper())]), [])
        .first()
        .kept
    )

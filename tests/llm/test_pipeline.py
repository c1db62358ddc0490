from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from runlens.llm import jobs
from runlens.session import pin
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def data_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="module")
def after(spark, data_dir) -> dict[str, list]:
    """Return each stage's output rows for the sample data plus edge-case documents and conflicting columns."""
    edge_cases_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumn(
        "n_chars", F.length("text")
    )
    docs = with_conflicting_columns(
        jobs.read_table(spark, data_dir, "documents").unionByName(edge_cases_df),
        "score",
        "kept",
    )
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(results["input"][0].asDict())
        docs = pin(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def _collect_doc_ids(rows: list) -> set:
    return {row.doc_id for row in rows}


def test_filters_drop_toxic_and_low_quality_documents_and_leave_others_unchanged(
    spark, data_dir, after
):
    labels = jobs.read_table(spark, data_dir, "labels").collect()
    toxic_ids = _collect_doc_ids([label for label in labels if label.toxic])
    assert len(toxic_ids & _collect_doc_ids(after["toxicity"])) < 0.25 * len(toxic_ids)
    assert (
        len(_collect_doc_ids(labels) - toxic_ids - _collect_doc_ids(after["toxicity"]))
        <= 3
    )
    high_quality_ids = _collect_doc_ids(
        [label for label in labels if label.quality]
    ) & _collect_doc_ids(after["toxicity"])
    assert len(
        high_quality_ids & _collect_doc_ids(after["quality_rules"])
    ) > 0.93 * len(high_quality_ids)
    assert all(len(words(row.text)) >= 50 for row in after["quality_rules"])
    stage_outputs = [
        Counter(after[name])
        for name in ("near_duplicates", "quality_rules", "toxicity", "input")
    ]
    assert stage_outputs[0] < stage_outputs[1] < stage_outputs[2] < stage_outputs[3]


def test_removes_exact_duplicates(after):
    assert len({row.text for row in after["near_duplicates"]}) == len(
        after["near_duplicates"]
    )


def test_mixing_upsamples_words_by_50_percent_and_all_passages_are_packed(after):
    input_word_count, mixed_word_count = (
        sum(len(words(row.text)) for row in after[name])
        for name in ("near_duplicates", "mixing")
    )
    assert mixed_word_count == pytest.approx(1.5 * input_word_count, abs=15)
    assert all(
        row.n_chars == len(row.text) and row.score == "score" for row in after["mixing"]
    )
    assert_conflicting_columns_preserved(after["mixing"])
    first_piece_counts = Counter(
        row.doc_id for row in after["packing"] if row.piece == 0
    )
    assert first_piece_counts == Counter(row.doc_id for row in after["mixing"])


def test_passages_with_same_doc_id_are_packed_with_their_own_tokens(spark, data_dir):
    passages_df = make_documents_df(
        spark,
        [
            (7, generate_text(1, 40)),
            (7, generate_text(2, 40)),
            (7, generate_text(2, 40)),
            (7, generate_text(3, 5000)),
        ],
    )
    pieces_df = jobs.tokenize_documents(passages_df)
    packed_df = corpus_pipeline.pack_sequences(spark, passages_df, data_dir)
    assert Counter(packed_df.select(pieces_df.columns).collect()) == Counter(
        pieces_df.collect()
    )
    assert Counter(packed_df.drop("ids").collect()) == Counter(
        jobs.build_packing_plan(passages_df).collect()
    )


def test_empty_tables_produce_no_sequences(spark, data_dir, tmp_path):
    for table in ("documents", "labels"):
        jobs.read_table(spark, data_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_training_sequences_match_packing_plan_token_count(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    sequences = corpus_pipeline.training_sequences(spark, sample_dir).collect()
    assert all(len(row.ids) == 4 * row.length <= 4 * 4096 for row in sequences)
    plan_rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert sum(row.length for row in sequences) == sum(row.length for row in plan_rows)

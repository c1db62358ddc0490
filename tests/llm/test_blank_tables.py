"""Tests for non-empty tables that contain only null or blank values."""

import pytest
from pyspark.sql import functions as F

from runlens.llm import jobs
from runlens.llm.embedding_duplicates import find_embedding_duplicates
from runlens.llm.near_duplicates import cluster_near_duplicates
from runlens.llm.quality import evaluate_quality, fit_language_references
from runlens.llm.sharding import shuffle_into_shards
from runlens.llm.toxicity import score_toxicity, train_toxicity_model
from tests.builders import values
from tests.llm.corpus import make_documents_df

_ROW_COUNT = 12


@pytest.fixture
def nulls(spark):
    return make_documents_df(spark, [(None, None, None, None)] * _ROW_COUNT)


def test_null_rows_deduplicate_to_one_row(nulls):
    assert values(cluster_near_duplicates(nulls), "class_size", "kept") == [
        (_ROW_COUNT, False)
    ] * 11 + [(_ROW_COUNT, True)]


def test_null_rows_fail_quality_rules_and_add_no_words_to_mixture(nulls):
    assert (
        values(
            evaluate_quality(nulls, fit_language_references(nulls)), "n_words", "kept"
        )
        == [(0, False)] * _ROW_COUNT
    )
    assert (
        values(jobs.build_source_mixture(nulls).usage(), "target", "taken")
        == [(0, 0)] * _ROW_COUNT
    )


def test_null_rows_get_unique_offsets_and_shard_slots(nulls):
    assert values(jobs.build_packing_plan(nulls), "sequence_id", "offset") == [
        (0, offset) for offset in range(_ROW_COUNT)
    ]
    sharded_df = shuffle_into_shards(
        nulls.withColumn("tags", F.create_map(F.lit(1), F.lit(2))), 3
    )
    assert values(sharded_df, "shard", "slot") == [
        divmod(position, 4) for position in range(_ROW_COUNT)
    ]


def test_toxicity_model_trained_on_blank_texts_predicts_class_prior(spark):
    docs = make_documents_df(
        spark, [(doc_id, [None, "", " "][doc_id % 3]) for doc_id in range(_ROW_COUNT)]
    )
    model = train_toxicity_model(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"), trees=1
    )
    assert values(score_toxicity(docs, model), "score") == [0.5] * _ROW_COUNT


def test_null_vectors_with_null_ids_are_all_kept(spark):
    vectors_df = spark.createDataFrame(
        [(None, None)] * 3, "vec_id bigint, embedding array<float>"
    )
    assert (
        values(find_embedding_duplicates(vectors_df), "n_links", "component_id", "kept")
        == [(0, None, True)] * 3
    )

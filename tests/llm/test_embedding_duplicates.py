import math

import numpy as np
import pyarrow as pa
import pytest

from runlens.llm import jobs, sql
from runlens.llm.embedding_duplicates import IndexSettings, find_embedding_duplicates
from runlens.llm.product_quantisation import Quantiser
from runlens.llm.support.arrays import to_list_array
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import find_connected_components, with_conflicting_columns


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _near(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    noise = _l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * noise


def _run_similarity_search(
    spark, vectors: np.ndarray, settings: IndexSettings
) -> tuple[list, np.ndarray]:
    """Return the operator's sorted output rows and the ground-truth adjacency matrix."""
    vectors_df = spark.createDataFrame(
        pa.table(
            {"vec_id": np.arange(len(vectors)), "embedding": to_list_array(vectors)}
        )
    )
    adjacency = (_l2_normalize(vectors) @ _l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    return (
        sorted(find_embedding_duplicates(vectors_df, 0.9, settings).collect()),
        adjacency,
    )


def test_approximate_distances_are_within_quantisation_error():
    vectors = _l2_normalize(np.random.default_rng(1).standard_normal((2000, 20)))
    quantiser = Quantiser.fit(vectors, 10, 8, 0.9, 0.98)
    list_ids, codes, errors = quantiser.encode(vectors)
    in_list = list_ids[:, 0] == 3
    exact_distances = np.linalg.norm(vectors[in_list, None] - vectors[:50], axis=2)
    assert (
        np.abs(quantiser.distances(vectors[:50], 3, codes[in_list]) - exact_distances)
        <= errors[in_list, None] + 1e-3
    ).all()
    assert errors.mean() < 0.5


def test_large_cluster_is_assigned_to_one_inverted_list():
    rng = np.random.default_rng(4)
    background = _l2_normalize(rng.standard_normal((4000, 64)))
    cluster = _near(
        np.repeat(background[:1], 2000, axis=0), rng.uniform(0.95, 1, 2000), rng
    )
    quantiser = Quantiser.fit(np.vstack([background, cluster]), 77, 8, 0.9, 0.98)
    assert (
        len(set(quantiser.encode(cluster)[0][:, 0])) == 1
        and len(quantiser.centres) > 40
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    originals = _l2_normalize(rng.standard_normal((2500, 64)))
    vectors = np.vstack(
        [originals, 3 * _near(originals, rng.uniform(0.89, 0.92, 2500), rng)]
    )
    rows, adjacency = _run_similarity_search(
        spark, vectors, IndexSettings(sample_size=2000)
    )
    link_counts = np.array([row.n_links for row in rows])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.96 * adjacency.sum()


def test_recall_when_small_sample_splits_cluster_across_inverted_lists(spark):
    rng = np.random.default_rng(5)
    background = _l2_normalize(rng.standard_normal((1000, 64)))
    cluster = _near(np.repeat(background[:1], 5000, axis=0), np.full(5000, 0.95), rng)
    rows, adjacency = _run_similarity_search(
        spark, np.vstack([background, cluster]), IndexSettings(sample_size=616)
    )
    link_counts = np.array([row.n_links for row in rows])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() / adjacency.sum() >= 0.97


def test_recall_on_anisotropic_vectors(spark):
    rng = np.random.default_rng(6)
    originals, noise = rng.standard_normal((2, 3000, 384)) / np.sqrt(np.arange(1, 385))
    originals = _l2_normalize(originals)
    noise = _l2_normalize(
        noise - (noise * originals).sum(axis=1, keepdims=True) * originals
    )
    vectors = np.vstack(
        [originals, 0.901 * originals + math.sqrt(1 - 0.901**2) * noise]
    )

    # Fit without any duplicate pairs, as happens when duplicates are too rare to appear in the training sample.
    original_lists, duplicate_lists = np.split(
        Quantiser.fit(originals, 77, 8, 0.9, 0.98).encode(vectors)[0], 2
    )
    assert (
        (original_lists == duplicate_lists[:, :1])
        | (duplicate_lists == original_lists[:, :1])
    ).any(axis=1).mean() >= 0.97

    rows, adjacency = _run_similarity_search(spark, vectors, IndexSettings())
    link_counts = np.array([row.n_links for row in rows])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() / adjacency.sum() >= 0.97


@pytest.mark.usefixtures("as_if_large")
def test_skewed_inverted_list_has_exact_link_counts_across_tiles(spark):
    rng = np.random.default_rng(3)
    background = _l2_normalize(rng.standard_normal((300, 16)))
    cluster = _near(
        np.repeat(background[:1], 300, axis=0), rng.uniform(0.9, 1, 300), rng
    )
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[:40], cluster[:5]])
    )
    rows, adjacency = _run_similarity_search(
        spark, vectors, IndexSettings(sample_size=16, recall=1, block_size=60)
    )
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in rows] == find_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )


def test_invalid_vectors_are_unlinked_and_null_or_duplicate_ids_are_counted(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None, 1.0],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [*enumerate(2 * invalid_vectors), (20, [1.0, 1.0, 0.0])]
    rows += [
        (30, [1.0, 1.0]),
        (30, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (31, [1e-300, 1.1e-300]),
        (32, [-1.0, -1.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "n_links"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 32)]
    expected += [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (None, 3, 30, False),
        (31, 3, 30, False),
    ]
    assert_same_rows(find_embedding_duplicates(vectors_df).collect(), expected)
    assert find_embedding_duplicates(vectors_df.limit(0)).collect() == []


def test_sample_components_match_brute_force_sql(spark, sample_dir):
    _, expected = run_sql(sql.EMBEDDING_COMPONENTS, sample_dir)
    assert_same_rows(jobs.embedding_components(spark, sample_dir).collect(), expected)

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from runlens.llm import jobs, near_duplicates, sql
from runlens.llm.bag_minhash import Bags
from runlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from runlens.llm.support import keys
from runlens.llm.support.components import with_connected_components
from runlens.llm.support.scratch import Scratch
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
    words,
)


def _count_shingles(text: str) -> Counter:
    tokens = words(text.lower())
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def _similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def _apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    tokens = words(text)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.random()}"
    return " ".join(tokens)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        (
            generate_text(1, 300),
            _apply_random_edits(generate_text(1, 300), 7, Random(1)),
        ),
        (generate_text(1, 90) + " a b c" * 40, generate_text(1, 90) + " a b c" * 11),
        ("w " * 1004, "w " * 704),
        ("w " * 7, "w " * 6),
        (generate_text(1), generate_text(2)),
    ],
    ids=["edits", "repeated line", "heavy weights", "light weights", "unrelated"],
)
def test_minhash_signatures_estimate_weighted_jaccard_similarity(one, other):
    signatures = Bags.of(pa.array([one, other])).signatures(20_000)
    exact_similarity = _similarity(_count_shingles(one), _count_shingles(other))
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        exact_similarity, abs=0.013
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["one", "", generate_text(1), "w " * 500, " "]
    batch_signatures = Bags.of(pa.array(texts)).signatures(125)
    assert all(
        np.array_equal(Bags.of(pa.array([text])).signatures(125)[0], signature)
        for text, signature in zip(texts, batch_signatures)
    )


def test_sample_clusters_match_brute_force_sql(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    assert_same_rows(
        jobs.document_classes(spark, data_dir).collect(),
        run_sql(sql.DOCUMENT_CLASSES, data_dir)[1],
    )


@pytest.mark.usefixtures("as_if_large")
def test_no_false_negatives_in_skewed_buckets_or_at_threshold(spark, monkeypatch):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 0)
    rng = Random(5)
    numbers = [str(number) for number in range(104)]
    texts = [
        generate_text(1, 200),
        *(
            _apply_random_edits(generate_text(1, 200), rng.randint(1, 7), rng)
            for _ in range(70)
        ),
    ]
    texts += [
        f"{generate_text(2, 100)} {generate_text(100 + seed, rng.randint(5, 30))}"
        for seed in range(70)
    ]
    texts += [" ".join(numbers[:count]) for count in (104, 84, 67)] + [
        generate_text(3) + " a b c" * repeats for repeats in (9, 40)
    ]
    for _ in range(25):
        texts.append(_apply_random_edits(texts[-1], 3, rng))
    rng.shuffle(texts)
    shingle_counts = list(map(_count_shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if _similarity(shingle_counts[a], shingle_counts[b]) >= 0.8
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, list(enumerate(texts))),
        SimilarityConfig(block_nodes=4),
    )
    assert [
        row.class_id for row in sorted(clusters_df.collect())
    ] == find_connected_components(len(texts), edges)


def test_shared_passage_does_not_create_duplicates_or_large_buckets(spark, monkeypatch):
    bucket_sizes = []
    original_bucket_tiles = near_duplicates._bucket_tiles

    def spy_bucket_tiles(df):
        bucket_sizes.extend(
            row["count"] for row in df.groupBy("bucket").count().collect()
        )
        return original_bucket_tiles(df)

    monkeypatch.setattr(near_duplicates, "_bucket_tiles", spy_bucket_tiles)
    docs = make_documents_df(
        spark,
        [
            (seed, f"{generate_text(0, 100)} {generate_text(seed, 35)}")
            for seed in range(1, 400)
        ],
    )
    assert all(
        row.kept
        for row in cluster_near_duplicates(
            docs, SimilarityConfig(block_nodes=2)
        ).collect()
    )
    assert max(bucket_sizes, default=0) <= 17


def test_keeps_one_row_per_cluster_for_edge_case_documents(spark):
    extra_rows = [
        (1, "Too  short"),
        (2, "too\nSHORT"),
        (3, "too short too"),
        (9100, EDGE_CASE_DOCUMENTS[3][1]),
        (9101, EDGE_CASE_DOCUMENTS[7][1] + " end"),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, EDGE_CASE_DOCUMENTS + extra_rows), "kept"
        )
    ).collect()
    assert sorted(row.doc_id for row in deduplicated) == [
        -9008,
        1,
        3,
        9001,
        9005,
        9005,
        9007,
        9009,
        9100,
    ]
    assert_conflicting_columns_preserved(deduplicated)


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(300)] + [
        (400, leaf) for leaf in range(350, 450)
    ]
    with Scratch.open(spark, "test") as scratch:
        components_df = with_connected_components(
            spark.range(460).toDF("node"),
            spark.createDataFrame(edges, "a long, b long"),
            scratch,
        )
        components = [
            component
            for _, component in sorted(
                components_df.select("node", "component").collect()
            )
        ]
    assert [
        components.index(component) for component in components
    ] == find_connected_components(460, edges)

"""Near-duplicate embedding detection using an inverted index with product quantisation (IVF-PQ).

Identical vectors are deduplicated into one *node*. Each node is stored in one inverted list and probes several.
A task processes one *tile*: a block of a list's nodes paired with a block of the nodes that probe it, which
spreads a skewed list over many tasks. Within a tile, PQ distance lookups prune most pairs and exact cosine
similarity verifies the rest. Tasks emit only link counts and one edge per node, never the full set of pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.product_quantisation import Quantiser
from runlens.llm.support.arrays import to_list_array
from runlens.llm.support.columns import pick
from runlens.llm.support.components import with_connected_components
from runlens.llm.support.keys import content_hash
from runlens.llm.support.scratch import Scratch
from runlens.llm.support.workers import distribute_library
from runlens.operators.joins import join_lookup
from runlens.session import pin

_MATCH_SCHEMA = "node bigint, links bigint, anchor bigint"
_ROUNDING_TOLERANCE = 0.01
_COSINES_PER_BATCH = 1 << 21
_MIN_QUERIES = 1024


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the index, which is trained on at most ``sample_size`` distinct vectors and then indexes all.

    The number of inverted lists is the square root of the distinct vector count, limited so that there are at
    least eight training samples per list. Increase ``sample_size`` above roughly ten million vectors. The probe
    count is raised until it reaches ``recall`` both on trial pairs at exactly the threshold and on the true
    neighbours of sampled queries, found by scanning the whole table. ``block_size`` does not affect results.
    """

    sample_size: int = 32_768
    subspace_size: int = 8
    recall: float = 0.98
    block_size: int = 1536


def find_embedding_duplicates(
    df: DataFrame,
    min_cosine: float = 0.9,
    settings: IndexSettings = IndexSettings(),
    id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Candidate pairs from the index are linked if their double-precision cosine similarity is at least
    ``min_cosine``. ``n_links`` is the number of other rows linked to a row. ``component_id`` is the smallest id
    in the row's connected component, and ``kept`` is true for rows with that id.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never linked. Neither
    are vectors of different dimensions. Rows with null or duplicate ids are included; ``component_id`` is null
    only if the component has no non-null id. Empty input gives empty output, and other columns are ignored.
    """
    vectors_df = pick(df, vec_id=id, vector=embedding)
    vectors_df = vectors_df.withColumn(
        "key", F.when(_is_finite_nonzero("vector"), content_hash("vector"))
    )
    with Scratch.open(df.sparkSession, "embedding-duplicates") as scratch:
        by_vector = vectors_df.dropna(subset=["key"]).groupBy("key", "vector")
        distinct_df = by_vector.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
        )
        nodes = scratch.store(
            distinct_df.withColumn("node", F.monotonically_increasing_id())
        )
        matches = scratch.store(
            _search_neighbours(nodes, min_cosine, settings, scratch)
        )

        link_counts = nodes.drop("vector").join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        components = scratch.store(
            with_connected_components(
                link_counts, matches.selectExpr("node AS a", "anchor AS b"), scratch
            )
        )
        component_ids = components.groupBy("component").agg(
            F.min("least_id").alias("component_id")
        )
        joined_df = join_lookup(
            vectors_df.select("vec_id", "key"),
            join_lookup(components, component_ids, ["component"]),
            ["key"],
        )
        n_links = (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
            "n_links"
        )
        result_df = joined_df.select(
            "vec_id",
            n_links,
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        return pin(result_df.withColumn("kept", F.equal_null("vec_id", "component_id")))


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = F.forall(
        vector_col, lambda value: F.abs(value.cast("double")) < math.inf
    )
    return F.coalesce(
        is_finite & F.exists(vector_col, lambda value: value != 0), F.lit(False)
    )


def _search_neighbours(
    nodes: DataFrame, min_cosine: float, settings: IndexSettings, scratch: Scratch
) -> DataFrame:
    """Return, per tile and linked node, the number of linked rows and an ``anchor`` node in the same component."""
    spark = nodes.sparkSession
    num_nodes, dim = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if num_nodes < 2:
        return spark.createDataFrame([], _MATCH_SCHEMA)
    sampled_df = nodes.where(
        F.pmod("key.low", F.lit(max(num_nodes // (2 * settings.sample_size), 1))) == 0
    )
    sample = _normalize_vectors(
        sampled_df.orderBy("key.high").limit(settings.sample_size).toArrow()["vector"],
        dim,
    )
    quantiser = Quantiser.fit(
        sample,
        math.isqrt(num_nodes),
        settings.subspace_size,
        min_cosine,
        settings.recall,
    )
    num_probes = _tune_probe_count(
        nodes, num_nodes, quantiser, min_cosine, settings.recall
    )
    quantiser_bc = spark.sparkContext.broadcast(
        replace(quantiser, probes=max(num_probes, quantiser.probes))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, codes, errors = quantiser_bc.value.encode(
                _normalize_vectors(batch["vector"], dim)
            )
            pq_cols = {
                "lists": to_list_array(lists),
                "codes": pa.array(map(bytes, codes), pa.binary()),
                "error": errors,
            }
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | pq_cols
            )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, quantiser_bc.value, min_cosine)

    distribute_library(spark)
    input_df = nodes.select("node", "copies", "vector")
    encoded_df = input_df.mapInArrow(
        encode_batches,
        f"{input_df.schema.toDDL()}, lists array<int>, codes binary, error float",
    )
    tiles = _assign_tiles(scratch.store(encoded_df), settings.block_size)
    return tiles.groupBy("list", "stored_block", "probing_block").applyInArrow(
        search_tile, _MATCH_SCHEMA
    )


def _tune_probe_count(
    nodes: DataFrame,
    num_nodes: int,
    quantiser: Quantiser,
    min_cosine: float,
    recall: float,
) -> int:
    """Return the probe count needed to reach ``recall`` against a brute-force search for sampled query nodes.

    Queries are sampled independently of the training sample, at least as many as there are lists, so a cluster
    that spans many lists contributes many queries. They are bucketed by link count and every bucket must reach
    the target recall; otherwise the links of one large cluster could mask missing all the isolated pairs.
    """
    num_lists, dim = quantiser.centres.shape
    num_queries = max(num_lists, _MIN_QUERIES)
    sample_hash = F.xxhash64("key")
    sampled_df = nodes.where(
        F.pmod(sample_hash, F.lit(max(num_nodes // (2 * num_queries), 1))) == 0
    )
    queries = sampled_df.orderBy(sample_hash).limit(num_queries).toArrow()
    search_bc = nodes.sparkSession.sparkContext.broadcast(
        (quantiser, queries.select(["node", "vector"]))
    )
    # Round probe counts up to one of these levels to keep each task's histogram small.
    levels = np.unique(np.rint(np.geomspace(1, num_lists, 64)).astype(np.int32))

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_counts = _count_links_by_probe_level(
            batches, *search_bc.value, min_cosine, levels
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(link_counts), "links": link_counts[link_counts > 0]}
        )

    distribute_library(nodes.sparkSession)
    partial_counts = nodes.select("node", "vector").mapInArrow(
        count_links, "cell bigint, links bigint"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("links").alias("links")).toArrow()
    )
    link_counts = np.zeros((len(queries), len(levels)), np.int64)
    link_counts.flat[total_counts["cell"].to_numpy()] = total_counts["links"].to_numpy()

    cumulative_links = link_counts[link_counts.any(axis=1)].cumsum(axis=1)
    degree_buckets = np.log2(cumulative_links[:, -1]) // 2
    bucket_hits = (
        cumulative_links[degree_buckets == bucket].sum(axis=0)
        for bucket in np.unique(degree_buckets)
    )
    return int(
        max(
            (levels[np.argmax(hits >= recall * hits[-1])] for hits in bucket_hits),
            default=1,
        )
    )


def _count_links_by_probe_level(
    batches: Iterator[pa.RecordBatch],
    quantiser: Quantiser,
    queries: pa.Table,
    min_cosine: float,
    levels: np.ndarray,
) -> np.ndarray:
    """Count the links from each query (rows) into the batches by the first probe level (columns) to find them."""
    num_lists, dim = quantiser.centres.shape
    probes_to_level = np.searchsorted(levels, np.arange(num_lists + 1)).astype(np.uint8)
    query_vectors = _normalize_vectors(queries["vector"], dim)
    query_nodes = queries["node"].to_numpy()
    query_lengths = pc.list_value_length(queries["vector"]).to_numpy()
    query_home_lists, query_ranks = quantiser.ranks(query_vectors)
    link_counts = np.zeros(len(query_vectors) * len(levels), np.int64)
    chunk_size = max(_COSINES_PER_BATCH // len(query_vectors), 1)
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        vectors = _normalize_vectors(chunk["vector"], dim)
        is_match = vectors @ query_vectors.T >= min_cosine
        is_match &= chunk["node"].to_numpy()[:, None] != query_nodes
        is_match &= (
            pc.list_value_length(chunk["vector"]).to_numpy()[:, None] == query_lengths
        )
        has_match = is_match.any(axis=1)
        home_lists, ranks = quantiser.ranks(vectors[has_match])
        row_idx, query_idx = np.nonzero(is_match[has_match])
        min_probes = np.minimum(
            ranks[row_idx, query_home_lists[query_idx]],
            query_ranks[query_idx, home_lists[row_idx]],
        )
        link_counts += np.bincount(
            query_idx * len(levels) + probes_to_level[min_probes],
            minlength=len(link_counts),
        )
    return link_counts.reshape(len(query_vectors), len(levels))


def _assign_tiles(encoded_df: DataFrame, block_size: int) -> DataFrame:
    """Replicate each node to every tile in which it is ``stored``, ``probing`` or both."""
    probes_df = encoded_df.select("*", F.posexplode("lists").alias("rank", "list"))
    block_counts = probes_df.groupBy("list").agg(
        F.ceil(F.count_if(F.col("rank") == 0) / block_size).alias("stored_blocks"),
        F.ceil(F.count("*") / block_size).alias("probing_blocks"),
    )
    # Safe to broadcast: there is one row per list, and the sample size bounds the number of lists.
    probes_df = probes_df.join(
        F.broadcast(block_counts.where(F.col("stored_blocks") > 0)), "list"
    )
    stored_salt, probing_salt = (
        F.pmod(F.xxhash64("node"), blocks)
        for blocks in ("stored_blocks", "probing_blocks")
    )

    def make_tile(stored_block: Column, probing_block: Column) -> Column:
        return F.struct(
            stored_block.alias("stored_block"), probing_block.alias("probing_block")
        )

    probing_tiles = F.transform(
        F.sequence(F.lit(0), F.col("stored_blocks") - 1),
        lambda block: make_tile(block, probing_salt),
    )
    stored_tiles = F.transform(
        F.sequence(F.lit(0), F.col("probing_blocks") - 1),
        lambda block: make_tile(stored_salt, block),
    )
    is_home_list = F.col("rank") == 0
    tiles = probes_df.select(
        "*",
        F.inline(
            F.when(is_home_list, F.array_union(probing_tiles, stored_tiles)).otherwise(
                probing_tiles
            )
        ),
    )
    is_stored = is_home_list & (F.col("stored_block") == stored_salt)
    is_probing = F.col("probing_block") == probing_salt
    # A node can probe hundreds of lists, so shuffle that array only with the stored nodes.
    role_cols = {
        "stored": is_stored,
        "probing": is_probing,
        "home": F.col("lists")[0],
        "lists": F.when(is_stored, F.col("lists")),
    }
    return tiles.withColumns(role_cols).drop("rank", "stored_blocks", "probing_blocks")


def _find_links_in_tile(
    tile: pa.Table, quantiser: Quantiser, min_cosine: float
) -> pa.Table:
    stored, probing = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("stored", "probing")
    )
    nodes, copies, errors = (
        tile[name].to_numpy() for name in ("node", "copies", "error")
    )
    vectors = _normalize_vectors(tile["vector"], quantiser.centres.shape[1])
    codes = np.frombuffer(b"".join(tile["codes"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )

    # By the triangle inequality, this bound never prunes a pair that passes the exact cosine check.
    max_distance = math.sqrt(2 - 2 * min_cosine) + errors[stored] + _ROUNDING_TOLERANCE
    is_match = (
        quantiser.distances(vectors[probing], tile["list"][0].as_py(), codes[stored])
        <= max_distance[:, None]
    )
    is_match &= stored[:, None] != probing
    stored_mask = is_match.any(axis=1)
    probing_mask = is_match.any(axis=0)
    stored = stored[stored_mask]
    probing = probing[probing_mask]
    is_match = is_match[stored_mask][:, probing_mask]
    is_match &= vectors[stored] @ vectors[probing].T >= min_cosine
    lengths = pc.list_value_length(tile["vector"]).to_numpy()
    is_match &= lengths[stored, None] == lengths[probing]

    # Nodes that probe each other's lists are compared twice. Count the pair only where the smaller id is stored.
    probed_lists = (
        pc.list_flatten(tile["lists"].take(stored))
        .to_numpy()
        .reshape(len(stored), quantiser.probes)
    )
    is_probed = np.zeros((len(stored), len(quantiser.centres)), bool)
    np.put_along_axis(is_probed, probed_lists, True, axis=1)
    is_mutual = is_probed[:, tile["home"].to_numpy()[probing]]
    is_match &= ~is_mutual | (nodes[stored, None] < nodes[probing])

    link_counts = np.zeros(len(tile), np.int64)
    link_counts[stored] += is_match @ copies[probing]
    link_counts[probing] += copies[stored] @ is_match
    anchors = _label_local_components(is_match, stored, probing, len(tile))
    return pa.table(
        {"node": nodes, "links": link_counts, "anchor": nodes[anchors]}
    ).filter(link_counts > 0)


def _label_local_components(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest index in its component, given edges between ``rows`` and ``columns``."""
    labels = np.arange(num_nodes, dtype=np.int32)
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels.copy()
        np.minimum.at(
            labels,
            labels[rows],
            np.where(adjacency, labels[columns], num_nodes).min(
                axis=1, initial=num_nodes
            ),
        )
        np.minimum.at(
            labels,
            labels[columns],
            np.where(adjacency.T, labels[rows], num_nodes).min(
                axis=1, initial=num_nodes
            ),
        )
        labels = labels[labels]
    return labels


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Zero-pad vectors to ``dim`` and L2-normalize in double precision. Rescaling first keeps the norm finite."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

"""Near-duplicate document clustering using BagMinHash with LSH banding. Every edge is verified against the texts.

Documents with identical shingle multisets collapse into one *node*. Nodes whose signatures match in a band
share an LSH *bucket*. Candidate pairs within a bucket are never materialised. Edges are found in two passes:

1. Each node is compared with one *leader*, the most central node that it shares several buckets with. This
   connects a group of near-duplicates of any size in linear time.
2. In buckets that still contain multiple cluster labels, all unconnected pairs are compared, so no candidate is
   missed. Large buckets are split into blocks, and each task processes one *tile*: a pair of blocks.

A passage quoted by many documents creates hot buckets of dissimilar nodes. Before the second pass, nodes with too
many unique shingles to match any other node are pruned from these buckets. Pruning does not change the result.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.bag_minhash import Bags
from runlens.llm.support.arrays import offsets, splitmix64, to_list_array, to_matrix
from runlens.llm.support.columns import (
    ColumnAliaser,
    pick,
    integer_divide,
    text_or_empty,
)
from runlens.llm.support.components import with_connected_components
from runlens.llm.support.keys import KeyList, content_hash
from runlens.llm.support.scratch import Scratch
from runlens.llm.support.workers import apply_text_udf, iter_chunk_slices
from runlens.operators.joins import join_lookup
from runlens.session import pin

_SKETCH_SCHEMA = "fingerprint binary, weight bigint, buckets array<bigint>"
_TILE_KEY_COLUMNS = ("group", "left", "right")
_BAND_SHIFT = 56
_MIN_LEADER_BUCKETS = 3
# At roughly this many blocks, pruning a bucket by its shingles becomes cheaper than pairwise comparison.
_HOT_BUCKET_BLOCKS = 8
_PREFILTER_STDDEVS = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Two texts match if the weighted Jaccard similarity of their shingles reaches ``threshold``.

    A pair with similarity s shares no band with probability (1 - s ** rows) ** bands: by default 5 in 100,000
    at 0.8, and 2 in ten billion at 0.9. A block holds about ``block_nodes`` nodes or ``block_shingles``
    shingles; these limits bound task memory and do not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5
    block_nodes: int = 256
    block_shingles: int = 1 << 20

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 1 <= self.rows <= 7 and 1 <= self.bands <= 127
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, with 1 to 127 bands of 1 to 7 rows."
            )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute the fingerprint, total shingle weight and LSH bucket keys of each text.

        A bucket key is eight bytes: one per signature component in the band, with the band index in the last byte.
        """
        bags = Bags.of(texts, self.shingle_words)
        components = splitmix64(
            bags.signatures(self.bands * self.rows).view(np.uint64), 0
        ).astype(np.uint8)
        buckets = np.zeros((len(bags), self.bands, 8), np.uint8)
        buckets[:, :, : self.rows] = components.reshape(
            len(bags), self.bands, self.rows
        )
        buckets[:, :, -1] = np.arange(self.bands)
        fingerprints = pa.array([bag.fingerprint() for bag in bags.each()], pa.binary())
        fields = [
            fingerprints,
            bags.totals(),
            to_list_array(buckets.view("<i8")[:, :, 0]),
        ]
        return pa.StructArray.from_arrays(fields, ["fingerprint", "weight", "buckets"])

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return the shingle hashes of each text, with one entry per occurrence."""
        bags = Bags.of(texts, self.shingle_words)
        return pa.ListArray.from_arrays(
            offsets(bags.totals()),
            np.repeat(bags.shingles.view(np.int64), bags.weights),
        )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows that belong to at least one candidate pair."""
        return tile.take(np.unique(np.concatenate(self._candidates(tile))))

    def verify(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs and return edges (a, b), skipping pairs that are already connected."""
        left_indices, right_indices = self._candidates(tile)
        texts = tile["text"].combine_chunks()
        bags = [
            bag
            for chunk in iter_chunk_slices(texts)
            for bag in Bags.of(texts[chunk], self.shingle_words).each()
        ]
        weights = tile["weight"].to_pylist()
        labels = tile["label"].to_numpy().copy()
        edges = []
        for i, j in zip(left_indices.tolist(), right_indices.tolist()):
            if labels[i] != labels[j]:
                intersection = bags[i].shared_with(bags[j])
                if (
                    intersection / (weights[i] + weights[j] - intersection)
                    >= self.threshold
                ):
                    labels[labels == labels[j]] = labels[i]
                    edges.append((i, j))
        endpoints = tile["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    def _candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices of candidate pairs across the tile's blocks, by descending estimated similarity.

        Excludes pairs with the same label, pairs whose weights or signatures differ too much, and pairs that
        also collide in an earlier band.
        """
        blocks, labels, weights = (
            tile[name].to_numpy() for name in ("block", "label", "weight")
        )
        left, right, band = (
            tile[name][0].as_py() for name in ("left", "right", "band")
        )
        pair_mask = (
            (blocks == left)[:, None] & (blocks == right) & (labels[:, None] != labels)
        )
        left_idx, right_idx = np.nonzero(
            np.triu(pair_mask) if left == right else pair_mask
        )

        components = (
            to_matrix(tile["buckets"])
            .view(np.uint8)
            .reshape(len(tile), self.bands, 8)[:, :, : self.rows]
        )
        components = np.ascontiguousarray(components.transpose(0, 2, 1))
        matches = components[left_idx] == components[right_idx]
        estimates = matches.mean(axis=(1, 2), dtype=np.float32)
        stddev = math.sqrt(
            self.threshold * (1 - self.threshold) / (self.bands * self.rows)
        )
        upper_bound = np.minimum(weights[left_idx], weights[right_idx]) / np.maximum(
            weights[left_idx], weights[right_idx]
        )
        is_candidate = (upper_bound >= self.threshold) & (
            estimates >= self.threshold - _PREFILTER_STDDEVS * stddev
        )
        selected = np.flatnonzero(is_candidate)
        selected = selected[~matches[selected, :, :band].all(axis=1).any(axis=1)]
        selected = selected[np.argsort(-estimates[selected])]
        return left_idx[selected], right_idx[selected]

    def load(self) -> Column:
        """Return the block capacity that a node consumes, in shingles."""
        return F.greatest("weight", F.lit(self.block_shingles // self.block_nodes))

    def blocks_for(self, load: Column) -> Column:
        return integer_divide(load + self.block_shingles - 1, self.block_shingles)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each document.

    A cluster is a connected component of the similarity graph, identified by its smallest id. Exactly one row per
    cluster is marked ``kept``: the one with that id. Null ids sort last, and if rows share that id only one is kept.

    Matching ignores case and whitespace. A text shorter than one shingle matches only its exact duplicates, and
    null texts and texts without words form a single cluster. Long texts are not truncated. Empty input gives empty
    output, and other columns are ignored.
    """
    return _compute_clusters(pick(docs, doc_id=id, text=text), similarity).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the row that ``cluster_near_duplicates`` keeps for each cluster, with all of its columns."""
    aliaser = ColumnAliaser(docs, doc_id=id, text=text)
    clusters = _compute_clusters(aliaser.rows.select("doc_id", "text"), similarity)
    dropped_keys = KeyList(
        clusters.groupBy("key").agg(F.max("kept").alias("kept")).where(~F.col("kept"))
    )
    rows = dropped_keys.without(
        aliaser.rows.select(
            *aliaser.carried, content_hash("doc_id", "text").alias("key")
        )
    )
    return aliaser.restore(KeyList.repeated_in(clusters).once_each(rows))


def _compute_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    spark = docs.sparkSession
    docs = docs.withColumn("key", content_hash("doc_id", "text"))
    with Scratch.open(spark, "near-duplicates") as scratch:
        sketch = apply_text_udf(spark, similarity.sketch, _SKETCH_SCHEMA, "text")
        sketches = docs.select("doc_id", "key", sketch.alias("sketch"))
        rows = scratch.store(
            sketches.select(
                "doc_id",
                "key",
                "sketch.*",
                F.monotonically_increasing_id().alias("row"),
            )
        )
        node_ids = rows.groupBy("fingerprint").agg(F.min("row").alias("node"))
        members = scratch.store(
            join_lookup(rows, node_ids, ["fingerprint"]).select(
                "doc_id", "key", "row", "node"
            )
        )
        first_rows = members.where(F.col("row") == F.col("node")).select("node")
        nodes = rows.selectExpr("row AS node", "key", "weight", "buckets").join(
            first_rows, "node", "left_semi"
        )

        search = _LinkSearch(scratch.store(nodes), docs, similarity, scratch)
        members = scratch.store(
            with_connected_components(members, search.links(), scratch)
        )

        representative = F.min(
            F.struct(F.isnull("doc_id"), "doc_id", "key", "row")
        ).alias("first")
        clusters = members.groupBy("component").agg(
            representative, F.count("*").alias("class_size")
        )
        is_kept = (F.col("row") == F.col("first.row")).alias("kept")
        clustered = join_lookup(members, clusters, ["component"])
        return pin(
            clustered.select(
                "doc_id",
                F.col("first.doc_id").alias("class_id"),
                "class_size",
                is_kept,
                "key",
            )
        )


class _LinkSearch:
    """Two-pass search for similarity edges between the nodes (node, key, weight, buckets) of documents (key, text)."""

    def __init__(
        self,
        nodes: DataFrame,
        docs: DataFrame,
        similarity: SimilarityConfig,
        scratch: Scratch,
    ):
        self._docs = docs
        self._similarity = similarity
        self._scratch = scratch
        memberships = nodes.where(F.col("weight") > 0).select(
            "node", F.explode("buckets").alias("bucket")
        )
        shared_buckets = memberships.groupBy("bucket").count().where(F.col("count") > 1)
        self._seats = scratch.store(
            join_lookup(memberships, shared_buckets, ["bucket"], "inner")
        )
        centrality = self._seats.groupBy("node").agg(F.sum("count").alias("reach"))
        self._nodes = scratch.store(nodes.join(centrality, "node"))

    def links(self) -> DataFrame:
        leader_edges = self._verified(self._leader_tiles())
        labels = leader_edges.select(
            F.col("b").alias("node"), F.col("a").alias("label")
        )
        labelled = self._nodes.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
        nodes = self._scratch.store(labelled)
        memberships = self._seats.select("bucket", "node")
        mixed_buckets = self._mixed_buckets(memberships, nodes)
        hot_buckets = mixed_buckets.where(
            F.col("other_blocks") >= _HOT_BUCKET_BLOCKS
        ).select("bucket")
        if not hot_buckets.isEmpty():
            pruned = self._without_loners(
                memberships.join(hot_buckets, "bucket", "left_semi"), nodes
            )
            memberships = self._scratch.store(
                memberships.join(hot_buckets, "bucket", "left_anti").unionByName(pruned)
            )
            mixed_buckets = self._mixed_buckets(memberships, nodes)
        tiles = _bucket_tiles(
            memberships.join(mixed_buckets, "bucket").join(nodes, "node")
        )
        candidates = tiles.groupBy(*_TILE_KEY_COLUMNS).applyInArrow(
            self._task(SimilarityConfig.screen), tiles.schema
        )
        return leader_edges.union(self._verified(candidates))

    def _leader_tiles(self) -> DataFrame:
        """Build tiles that pair each leader (block -1) with one block of its followers."""
        most_central = F.max_by("node", F.struct("reach", "node")).alias("leader")
        leaders = (
            self._seats.join(self._nodes.select("node", "reach"), "node")
            .groupBy("bucket")
            .agg(most_central)
        )
        votes = (
            join_lookup(self._seats, leaders, ["bucket"], "inner")
            .groupBy("node", "leader")
            .count()
        )
        top_leader = F.max_by("leader", F.struct("count", "leader")).alias("group")
        assignments = (
            votes.where(F.col("count") >= _MIN_LEADER_BUCKETS)
            .groupBy("node")
            .agg(top_leader)
        )
        followers = self._scratch.store(
            self._nodes.join(assignments.where(F.col("group") != F.col("node")), "node")
        )

        num_blocks = self._similarity.blocks_for(F.sum(self._similarity.load())).alias(
            "blocks"
        )
        groups = followers.groupBy("group").agg(num_blocks)
        block = F.pmod(F.xxhash64("node"), "blocks")
        follower_rows = join_lookup(followers, groups, ["group"]).withColumns(
            {"right": block, "block": block}
        )
        leader_rows = self._nodes.join(
            groups, F.col("node") == F.col("group")
        ).withColumns(
            {
                "right": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
                "block": F.lit(-1),
            }
        )
        tiles = follower_rows.unionByName(leader_rows)
        return _select_tile_columns(
            tiles.withColumns(
                {"left": F.lit(-1), "band": F.lit(0), "label": F.col("node")}
            )
        )

    def _mixed_buckets(self, memberships: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the buckets that contain multiple labels, with their block counts.

        A large bucket gets separate blocks for its dominant label, ``main``.
        """
        similarity = self._similarity
        node_loads = memberships.join(
            nodes.select("node", "label", similarity.load().alias("load")), "node"
        )
        label_loads = (
            node_loads.groupBy("bucket", "label")
            .agg(F.sum("load").alias("load"))
            .groupBy("bucket")
        )
        buckets = label_loads.agg(
            F.max(F.struct("load", "label")).alias("main"), F.sum("load").alias("all")
        )
        is_large = F.col("all") > similarity.block_shingles
        mixed_buckets = buckets.where(F.col("main.load") < F.col("all")).select(
            "bucket",
            F.when(is_large, F.col("main.label")).alias("main"),
            F.when(is_large, similarity.blocks_for(F.col("main.load")))
            .otherwise(0)
            .alias("main_blocks"),
            similarity.blocks_for(F.col("all") - F.col("main.load")).alias(
                "other_blocks"
            ),
        )
        return self._scratch.store(mixed_buckets)

    def _without_loners(self, memberships: DataFrame, nodes: DataFrame) -> DataFrame:
        """Drop the bucket memberships of nodes that share too few shingles with all other labels combined to match."""
        hot_nodes = self._scratch.store(
            nodes.select("node", "label", "key", "weight").join(
                memberships, "node", "left_semi"
            )
        )
        hashes = apply_text_udf(
            hot_nodes.sparkSession, self._similarity.shingles, "array<bigint>", "text"
        )
        node_hashes = self._with_texts(hot_nodes).select(
            "node", "label", hashes.alias("hashes")
        )
        shingles = self._scratch.store(node_hashes).select(
            "node", "label", F.explode("hashes").alias("shingle")
        )
        shared = (
            shingles.groupBy("shingle")
            .agg((F.min("label") < F.max("label")).alias("common"))
            .where("common")
        )
        overlap = (
            join_lookup(shingles, shared, ["shingle"], "inner")
            .groupBy("node")
            .count()
            .join(hot_nodes, "node")
        )
        candidates = overlap.where(
            F.col("count") / F.col("weight") >= self._similarity.threshold
        )
        return memberships.join(candidates, "node", "left_semi")

    def _verified(self, tiles: DataFrame) -> DataFrame:
        grouped = self._with_texts(self._scratch.store(tiles)).groupBy(
            *_TILE_KEY_COLUMNS
        )
        return self._scratch.store(
            grouped.applyInArrow(
                self._task(SimilarityConfig.verify), "a bigint, b bigint"
            )
        )

    def _with_texts(self, rows: DataFrame) -> DataFrame:
        """Join document texts onto materialised rows, fetching only the texts they reference."""
        matched_docs = KeyList(rows.select("key").distinct()).only(self._docs)
        return rows.join(
            matched_docs.select(
                "key", text_or_empty("text").alias("text")
            ).dropDuplicates(["key"]),
            "key",
        )

    def _task(self, method):
        """Wrap a ``SimilarityConfig`` method as a plain function of one tile, as ``applyInArrow`` requires."""
        similarity = self._similarity
        return lambda tile: method(similarity, tile)


def _bucket_tiles(seated: DataFrame) -> DataFrame:
    """Build tiles covering every pair of nodes with different labels in a bucket.

    Blocks of the bucket's dominant label are never paired with each other.
    """
    is_main = F.col("label") == F.col("main")
    other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_main, other_blocks + F.pmod(node_hash, "main_blocks")).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    num_partners = F.when(is_main, other_blocks).otherwise(
        other_blocks + F.col("main_blocks")
    )
    paired = seated.withColumns(
        {"block": block, "partner": F.explode(F.sequence(F.lit(0), num_partners - 1))}
    )
    tile_key = {
        "group": F.col("bucket"),
        "left": F.least("block", "partner"),
        "right": F.greatest("block", "partner"),
    }
    return _select_tile_columns(
        paired.withColumns({**tile_key, "band": F.shiftright("bucket", _BAND_SHIFT)})
    )


def _select_tile_columns(tiles: DataFrame) -> DataFrame:
    return tiles.select(
        *_TILE_KEY_COLUMNS, "band", "block", "node", "label", "key", "weight", "buckets"
    )

"""Traverse graphs of arbitrary depth using iterative joins.

Each iteration is checkpointed as a table in the shared folder and read back. This keeps query plans
short and their size estimates accurate, and losing an executor costs at most one iteration.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from runlens.session import pin
from runlens.sources.folders import Folder

_EDGE_BUCKETS = 1024
_PRUNE_INTERVAL_HOPS = 8


class _IterationStore:
    """Parquet checkpoints for the iterations of one traversal, starting with ``initial_df``."""

    def __init__(self, path: str, initial_df: DataFrame, *metrics: Column):
        self._path = path
        self._reader = initial_df.sparkSession.read.schema(initial_df.schema)
        self._written: list[str] = []
        self.write(initial_df, *metrics)

    def write(self, df: DataFrame, *metrics: Column) -> None:
        """Checkpoint an iteration, recording its ``rows`` count and any extra ``metrics`` in ``self.figures``."""
        observation = Observation()
        self._written.append(f"{self._path}/{len(self._written)}")
        df.observe(observation, F.count("*").alias("rows"), *metrics).write.parquet(
            self._written[-1]
        )
        self.figures = observation.get

    def last(self, count: int = 1) -> DataFrame:
        return self._reader.parquet(*self._written[-count:])

    def all(self) -> DataFrame:
        return self._reader.parquet(*self._written)


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each ``node``'s ``root`` and ``depth``, given one ``parent`` per node. Nodes leading into a cycle are omitted.

    Uses pointer jumping: each iteration advances a node to its ancestor's ancestor, so depth d takes about log2(d)
    iterations. Each iteration doubles the maximum resolved depth; if it resolves no nodes, only cycles remain.
    """
    with Folder.temporary(parents.sparkSession, "roots") as folder:
        initial_df = parents.selectExpr(
            "node", "parent AS root", "bigint(1) AS depth", "false AS settled"
        )
        iterations = _IterationStore(folder.path, initial_df)
        should_continue = iterations.figures["rows"] > 0
        while should_continue:
            unresolved = iterations.last().where("NOT settled")
            all_nodes = iterations.all().where("settled").union(unresolved)
            iterations.write(
                _jump_pointers(unresolved, all_nodes),
                F.count_if("settled").alias("settled"),
            )
            should_continue = (
                0 < iterations.figures["settled"] < iterations.figures["rows"]
            )
        return pin(iterations.all().where("settled").drop("settled"))


def _jump_pointers(unresolved: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """Advance each node to its ancestor's ancestor, summing the depths. An ancestor without a row is the root."""
    joined = unresolved.alias("own").join(
        all_nodes.alias("next"), F.col("own.root") == F.col("next.node"), "left"
    )
    return joined.select(
        "own.node",
        F.coalesce("next.root", "own.root").alias("root"),
        (F.col("own.depth") + F.zeroifnull("next.depth")).alias("depth"),
        F.coalesce("next.settled", F.lit(True)).alias("settled"),
    )


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``origins`` along ``tail`` to ``head`` edges, including the origins.

    Each node has its minimum ``hops`` from any origin, and the smallest ``origin`` at that distance.
    Uses multi-source breadth-first search, so each edge is traversed once. Edges are stored sorted by a hash of
    their tail, so a small frontier skips most of them. Edges into visited nodes are pruned every few hops, so the
    visited check only needs to read the iterations since the last pruning.
    """
    with Folder.temporary(edges.sparkSession, "reach") as folder:
        bucketed = edges.select(_bucket("tail").alias("bucket"), "tail", "head")
        edge_store = _IterationStore(f"{folder.path}/edges", bucketed.orderBy("bucket"))
        frontier_buckets = F.array_join(
            F.collect_set(_bucket("node").cast("string")), ","
        ).alias("buckets")
        frontiers = _IterationStore(
            f"{folder.path}/reached",
            origins.selectExpr("node", "node AS origin", "0 AS hops"),
            frontier_buckets,
        )
        lookback_hops = 1
        while frontiers.figures["rows"]:
            if lookback_hops > _PRUNE_INTERVAL_HOPS:
                remaining_edges = edge_store.last().join(
                    frontiers.last(lookback_hops),
                    F.col("head") == F.col("node"),
                    "left_anti",
                )
                edge_store.write(remaining_edges.orderBy("bucket"))
                lookback_hops = 1
            candidate_edges = edge_store.last().where(
                f"bucket IN ({frontiers.figures['buckets']})"
            )
            outgoing_edges = candidate_edges.join(
                frontiers.last(), F.col("tail") == F.col("node")
            )
            neighbours = outgoing_edges.groupBy(F.col("head").alias("node")).agg(
                F.min("origin").alias("origin"), (F.min("hops") + 1).alias("hops")
            )
            frontiers.write(
                neighbours.join(frontiers.last(lookback_hops), "node", "left_anti"),
                frontier_buckets,
            )
            lookback_hops += 1
        return pin(frontiers.all())


def _bucket(node_column: str) -> Column:
    return F.pmod(F.hash(F.col(node_column).cast("string")), F.lit(_EDGE_BUCKETS))

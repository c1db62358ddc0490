"""Lineage reports: parent-child relationships between runs, and copy dependencies between datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.evaluation import with_pushdown_barrier
from runlens.functions.json_text import extract_string
from runlens.functions.statuses import is_failure, is_success
from runlens.functions.text import fold
from runlens.operators.graphs import find_roots, find_nearest_origins
from runlens.operators.joins import join_lookup
from runlens.session import pin

_COPY_EDGE_FIELDS = {"tail": "source.dataset", "head": "sink.dataset"}


def build_call_tree(events: DataFrame) -> DataFrame:
    """Return each run with its parent run, root run, depth, and the number of runs in its tree.

    The child run ID is read from the calling event's output. If a run has several parents, the smallest ID is used.
    A run whose ancestors lead into a cycle has a null root.
    """
    calls = events.dropna(subset=["pipeline_run_id"]).select(
        fold("pipeline_run_id").alias("run"),
        fold(extract_string(F.col("output_json"), "pipelineRunId")).alias("child"),
    )
    run_id, child_id = F.col("run"), F.col("child")
    node_parent_pairs = F.array(
        F.struct(run_id.alias("node"), F.lit(None).cast("string").alias("parent")),
        F.struct(child_id.alias("node"), F.nullif(run_id, child_id).alias("parent")),
    )
    parent_candidates = calls.select(F.inline(node_parent_pairs)).dropna(
        subset=["node"]
    )
    nodes = pin(parent_candidates.groupBy("node").agg(F.min("parent").alias("parent")))

    descendants = find_roots(nodes.dropna(subset=["parent"]))
    descendant_counts = descendants.groupBy("root").agg(
        F.count("*").alias("descendants")
    )
    is_root = F.col("parent").isNull()
    nodes_with_roots = nodes.join(descendants, "node", "left").withColumns(
        {
            "root": F.when(is_root, F.col("node")).otherwise(F.col("root")),
            "depth": F.when(is_root, 0).otherwise(F.col("depth")),
        }
    )
    return join_lookup(nodes_with_roots, descendant_counts, ["root"]).select(
        F.col("node").alias("pipeline_run_id"),
        F.col("parent").alias("parent_run_id"),
        F.col("root").alias("root_run_id"),
        F.col("depth").cast("int"),
        F.when(F.col("root").isNotNull(), F.zeroifnull("descendants") + 1).alias(
            "tree_runs"
        ),
    )


def find_stale_datasets(attempts: DataFrame) -> DataFrame:
    """Find datasets whose latest inbound copy failed, and all datasets transitively downstream of them.

    Only copies that succeeded or failed are considered when picking the latest.
    """
    endpoints = {
        name: fold(extract_string(F.col("input_json"), path))
        for name, path in _COPY_EDGE_FIELDS.items()
    }
    copy_attempts = with_pushdown_barrier(
        attempts.withColumns(endpoints), endpoints
    ).dropna(subset=list(endpoints))
    outcome = F.when(
        is_success() | is_failure(),
        F.struct("event_time_utc", "raw_id", is_failure().alias("failed")),
    )
    edges = pin(
        copy_attempts.groupBy("tail", "head").agg(F.max(outcome).alias("outcome"))
    )
    sink_outcomes = edges.groupBy(F.col("head").alias("node")).agg(
        F.max("outcome").alias("outcome")
    )
    return find_nearest_origins(edges, sink_outcomes.where("outcome.failed")).select(
        F.col("node").alias("dataset"), "hops", F.col("origin").alias("broken_dataset")
    )
